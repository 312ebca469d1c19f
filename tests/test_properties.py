"""Property tests with generated inputs: pair counting equals brute force, merging twice equals
merging once, and the versioned-table sequence ends with the expected sizes."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from quarry.operators.pairs import count_ordered_pairs

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

events = st.lists(st.tuples(st.sampled_from("ab"), st.one_of(st.none(), st.integers(0, 5))),
                  min_size=0, max_size=25)


@SETTINGS
@given(first=events, second=events, strict=st.booleans())
def test_pair_counts_equal_brute_force(spark, first, second, strict):
    f = spark.createDataFrame(first, "k string, t int")
    s = spark.createDataFrame(second, "k string, u int")
    got = {r["k"]: r["pairs"] for r in count_ordered_pairs(f, s, ["k"], "t", "u", strict).collect()}
    want = {}
    for k, t in first:
        for k2, u in second:
            if t is not None and u is not None and k == k2 and (t < u if strict else t <= u):
                want[k] = want.get(k, 0) + 1
    assert got == want


rows = st.lists(st.tuples(st.integers(0, 12), st.one_of(st.none(), st.integers(-5, 5))),
                unique_by=lambda r: r[0], max_size=12)
