"""Declared schemas of the input tables the jobs read.

Reading with a declared schema (instead of inferring one) costs no extra scan and makes a
changed upstream type fail loudly at read time.
"""

from __future__ import annotations

from pyspark.sql import types as T

STATIONS = T.StructType([
    T.StructField("station_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("long", T.DoubleType()),
    T.StructField("dockcount", T.IntegerType()),
    T.StructField("landmark", T.StringType()),
    T.StructField("installation", T.StringType()),
])

BIKE_TRIPS = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("duration", T.LongType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("start_station", T.StringType()),
    T.StructField("start_terminal", T.IntegerType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("end_station", T.StringType()),
    T.StructField("end_terminal", T.IntegerType()),
    T.StructField("bike_no", T.IntegerType()),
    T.StructField("subscriber_type", T.StringType()),
    T.StructField("zip_code", T.StringType()),
])

AIRPORTS = T.StructType([
    T.StructField("airport_code", T.StringType()),
    T.StructField("airport_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("coordinates", T.StringType()),
    T.StructField("timezone", T.StringType()),
])

AIRCRAFTS = T.StructType([
    T.StructField("aircraft_code", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("range", T.IntegerType()),
])

FLIGHTS = T.StructType([
    T.StructField("flight_id", T.LongType()),
    T.StructField("flight_no", T.StringType()),
    T.StructField("scheduled_departure", T.TimestampType()),
    T.StructField("scheduled_arrival", T.TimestampType()),
    T.StructField("departure_airport", T.StringType()),
    T.StructField("arrival_airport", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("aircraft_code", T.StringType()),
    T.StructField("actual_departure", T.TimestampType()),
    T.StructField("actual_arrival", T.TimestampType()),
])

TICKETS = T.StructType([
    T.StructField("ticket_no", T.StringType()),
    T.StructField("book_ref", T.StringType()),
    T.StructField("passenger_id", T.StringType()),
    T.StructField("passenger_name", T.StringType()),
    T.StructField("contact_data", T.StringType()),
])

BOARDING_PASSES = T.StructType([
    T.StructField("ticket_no", T.StringType()),
    T.StructField("flight_id", T.LongType()),
    T.StructField("boarding_no", T.IntegerType()),
    T.StructField("seat_no", T.StringType()),
    T.StructField("fare_conditions", T.StringType()),
    T.StructField("amount", T.DecimalType(10, 2)),
])

TOPIC_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

AUTOS = T.StructType([
    T.StructField("car_id", T.LongType()),
    T.StructField("car_name", T.StringType()),
    T.StructField("mpg", T.DoubleType()),
    T.StructField("cylinders", T.IntegerType()),
    T.StructField("displacement", T.DoubleType()),
    T.StructField("horsepower", T.DoubleType()),
    T.StructField("weight", T.IntegerType()),
    T.StructField("acceleration", T.DoubleType()),
    T.StructField("model_year", T.IntegerType()),
    T.StructField("origin", T.IntegerType()),
])

LAB_SAMPLES = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("lab", T.StringType()),
    T.StructField("color", T.StringType()),
    T.StructField("value1", T.IntegerType()),
    T.StructField("value2", T.DoubleType()),
])

STAFF = T.StructType([
    T.StructField("employee_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("office_id", T.StringType()),
    T.StructField("phone_numbers", T.ArrayType(T.StringType())),
    T.StructField("supervisor_name", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

EMBEDDINGS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])

TABLES = {
    "stations": STATIONS,
    "bike_trips": BIKE_TRIPS,
    "airports": AIRPORTS,
    "aircrafts": AIRCRAFTS,
    "flights": FLIGHTS,
    "tickets": TICKETS,
    "boarding_passes": BOARDING_PASSES,
    "topic_records": TOPIC_RECORDS,
    "text_lines": TEXT_LINES,
    "autos": AUTOS,
    "lab_samples": LAB_SAMPLES,
    "staff": STAFF,
    "embeddings": EMBEDDINGS,
}
