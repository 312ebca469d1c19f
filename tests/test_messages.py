"""Late, repeated and badly formed messages. The payloads are made up for these tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from quarry.functions.columns import tokens
from quarry.operators.text import phrase_line_counts

GOOD = ('{"event": "view", "shopper": {"id": "s1"}, "product": {"sku": "p1"}, '
        '"timestamp": "2025-01-02T03:04:05Z"}')


def test_letters_are_lower_cased_alone(spark):
    df = spark.createDataFrame([("ΟΔΟΣ İz ÉA",)], "value string")
    assert df.select(tokens("value")).first()[0] == ["οδοσ", "iz", "éa"]


def test_phrases_come_back_unchanged(spark):
    df = spark.createDataFrame([("a\\tb",), ("it's",), (None,)], "value string")
    rows = phrase_line_counts(df, ["\\t", "it's", "\t"]).collect()
    assert [tuple(r) for r in rows] == [("\\t", 1), ("it's", 1), ("\t", 0)]
