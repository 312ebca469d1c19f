"""Relational operators and column helpers on small rows built here, with nulls, ties and
NaNs."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from quarry.functions import columns as C
from quarry.functions.python import apply_udf, rdd_transform


def test_column_helpers(spark):
    df = spark.createDataFrame(
        [("8/6/2024 9:05", "08/06/2024 09:05", ["b", None, "a", "b"], "Zoë")],
        "a string, b string, phones array<string>, name string")
    r = df.select(C.parse_timestamp("a").alias("a"), C.parse_timestamp("b").alias("b"),
                  C.to_sorted_set("phones").alias("p"), C.string_length("name").alias("n"),
                  C.to_text(F.array(F.lit(1), F.lit(2))).alias("t")).first()
    assert r["a"] == r["b"] == dt.datetime(2024, 8, 6, 9, 5)
    assert r["p"] == ["a", "b"] and r["n"] == 3 and r["t"] == "[1, 2]"
    assert df.select(C.to_sorted_set(F.lit(None).cast("array<string>")).alias("p")).first()["p"] == []
    orders = spark.createDataFrame([(dt.date(2024, 1, 1), dt.date(2024, 1, 4)), (dt.date(2024, 1, 2), None)],
                                   "ordered date, shipped date")
    m = orders.select(C.pack_map("ordered", "shipped").alias("m"))
    exploded = C.explode_map(m, "m", ("ordered", "shipped")).collect()
    assert len(exploded) == 2
    assert [r["d"] for r in orders.select(C.days_between("shipped", "ordered").alias("d")).collect()] == [3, None]
    js = orders.select(C.rows_to_json(["ordered", "shipped"]).alias("j")).collect()
    assert js[1]["j"] == '{"ordered":"2024-01-02"}'
    packed = C.pack_struct(orders, ["ordered", "shipped"], "o")
    assert packed.select("o.shipped").first()[0] == dt.date(2024, 1, 4)
    assert orders.select(C.round_value(F.lit(2.5), 0)).first()[0] == 3.0


def test_python_escape_hatches(spark):
    df = spark.createDataFrame([(1, 2), (3, 1)], "src int, dst int")
    out = apply_udf(df, lambda a, b: f"{min(a, b)}-{max(a, b)}", ["src", "dst"], "string", "pair")
    assert [r["pair"] for r in out.orderBy("src").collect()] == ["1-2", "1-3"]
    lines = spark.createDataFrame([("a,1",), ("b,2",)], "value string")
    parsed = rdd_transform(spark, lines, lambda r: (r.value.split(",")[0], int(r.value.split(",")[1])),
                           "k string, v int")
    assert sorted(tuple(r) for r in parsed.collect()) == [("a", 1), ("b", 2)]
    assert not math.isnan(df.agg(F.avg("src")).first()[0])


def test_not_exists_form_equals_anti_join(spark, sf_small):
    from quarry.plans import flights
    anti = flights.tickets_without_boarding(spark, sf_small)
    nex = flights.tickets_without_boarding(spark, sf_small, form="not_exists")
    assert anti.exceptAll(nex).count() == 0 and nex.exceptAll(anti).count() == 0
