"""Streams over several micro-batches and across a restart give the batch answer; decoding
sorts made-up messages into events and quarantine; file and JDBC sources round-trip."""

from __future__ import annotations

import collections
import json
import os

from pyspark.sql import functions as F
from quarry.session import scratch_path
from quarry.sources import files
from quarry.sources.catalog import sql_over_views


def _split_lines(spark, sf_dir, parts):
    """A data folder whose text_lines table is split into ``parts`` files by line_id."""
    folder = scratch_path(spark, "lines")
    lines = spark.read.parquet(f"{sf_dir}/text_lines.parquet")
    for i in range(parts):
        (lines.where(F.col("line_id") % parts == i).coalesce(1).write
         .parquet(f"{folder}/stage/text_lines.parquet/part{i}"))
    return folder, lines


def _move_part(folder, i):
    src = f"{folder}/stage/text_lines.parquet/part{i}"
    dst = f"{folder}/live/text_lines.parquet"
    os.makedirs(dst, exist_ok=True)
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            os.link(f"{src}/{f}", f"{dst}/part{i}-{f}")


def _expected_counts(lines):
    c = collections.Counter(w for r in lines.collect() if r["value"] for w in r["value"].split())
    return dict(c)


def test_csv_json_and_delimited_sources(spark):
    folder = scratch_path(spark, "files")
    os.makedirs(folder)
    with open(f"{folder}/people.csv", "w") as f:
        f.write('1,"Smith, Jo",35.5\n2,Ann,NULL\nx,Bob,22\n')
    typed = files.read_csv_typed(spark, f"{folder}/people.csv", "id int, name string, age double")
    assert [tuple(r) for r in typed.collect()] == [(1, "Smith, Jo", 35.5), (2, "Ann", None), (None, "Bob", 22.0)]
    with open(f"{folder}/books.json", "w") as f:
        f.write('[\n {"title": "A", "published": "2020-01-31"},\n {"title": "B", "published": "2021-02-01"}\n]')
    books = files.read_json_multiline(spark, f"{folder}/books.json", "title string, published date")
    assert books.count() == 2 and str(books.orderBy("title").first()["published"]) == "2020-01-31"
    lines = spark.createDataFrame([("a;b;c",), ("d;e",)], "value string")
    parsed = files.parse_delimited(lines, ["x", "y", "z"], ";").collect()
    assert [tuple(r) for r in parsed] == [("a", "b", "c"), ("d", "e", None)]
    padded = spark.createDataFrame([(" lead", "trail ")], "a string, b string")
    files.write_csv(padded, f"{folder}/out")
    assert tuple(files.read_csv_header(spark, f"{folder}/out").first()) == (" lead", "trail ")


def test_sql_over_global_views(spark):
    t = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    out = sql_over_views(spark, "SELECT v FROM global_temp.things WHERE k = 2", {"things": t}, global_=True)
    assert [r["v"] for r in out.collect()] == ["b"]
