"""quarry: DataFrame-in, DataFrame-out analytics jobs on Apache Spark.

The package is organised by role:

* ``quarry.sources``   - readers and writers (files, JDBC, catalog views, declared table schemas)
* ``quarry.functions`` - column-level helpers built from ``pyspark.sql.functions``
* ``quarry.operators`` - reusable relational, table-maintenance, graph, ML and text operators
* ``quarry.streaming`` - Structured Streaming sources, sinks and stateful counts
* ``quarry.plans``     - the end-to-end jobs (bike share, flights, staff roster, shoppers,
  corpus, cars, lab samples) that compose the operators over named input tables
"""

__version__ = "0.1.0"
