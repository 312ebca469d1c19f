"""Runs of repeating words against a search of every start and period, on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm.periodic_runs import _runs_and_rest, collapse_runs, document_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and period of each run, by comparing words at every lag."""
    found: dict[tuple[int, int], int] = {}
    for lag in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - lag + 1):
            if i == len(words) - lag or words[i] != words[i + lag]:
                if i > start and i + lag - start >= max(6, 4 * lag):
                    found.setdefault((start, i + lag), lag)
                start = i + 1
    return sorted((a, b - a, lag) for (a, b), lag in found.items())


def without_repetitions(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for a, n, p in runs for i in range(a + p, a + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def looping_texts() -> list[str | None]:
    """Made-up texts that loop with short, long and nested periods, and odd ones."""
    rng = random.Random(7)
    texts: list[str | None] = [None, "", " \n\t ", "a", "a a a a a", "a a a a a a", " b  b" * 9,
                               "x y " * 4, "x y " * 3 + "x z", "é\n" * 30, "a b\x0b" * 40]
    for _ in range(150):
        letters = "abcdefghijklmnop"[:rng.choice([1, 2, 3, 16])]
        words = []
        for _ in range(rng.randint(1, 5)):
            unit = rng.choices(letters, k=rng.randint(1, rng.choice([3, 12, 90])))
            if rng.random() < 0.3:
                unit = unit[:2] * rng.randint(1, 20) + unit
            size = int(len(unit) * rng.choice([1, 2, 3.5, 3.99, 4, 4.2, 9]))
            words += (unit * 10)[:size]
        texts.append(rng.choice([" ", "  ", "\n"]).join(words))
    # Sums of polynomial hashes collide on the Thue-Morse sequence; its squares are not runs.
    bits = [bin(i).count("1") % 2 for i in range(2048)]
    texts.append(" ".join("ab"[b] for b in bits * 4))
    return texts


def test_runs_equal_a_search_of_every_lag():
    texts = looping_texts()
    runs, rest = _runs_and_rest(pa.array([t or "" for t in texts]))
    for text, found, kept in zip(texts, runs.to_pylist(), rest.to_pylist(), strict=True):
        words = WORD.findall(text or "")
        expected = all_runs(words)
        assert [(r["start"], r["length"], r["period"]) for r in found] == expected, text
        assert kept == without_repetitions(words, expected)


@pytest.mark.parametrize("period", [7, 8, 15, 16, 17, 31, 64, 100, 129])
def test_a_period_found_from_four_repetitions_on(period):
    rng = np.random.default_rng(period)
    unit = [str(x) for x in rng.integers(0, 4, period)] + ["end"]
    whole = " ".join((unit * 4))
    short = " ".join((unit * 4)[:-1])
    runs, _ = _runs_and_rest(pa.array([whole, short]))
    full = {"start": 0, "length": 4 * period + 4, "period": period + 1}
    assert full in runs[0].as_py()
    assert all(r["period"] < period + 1 for r in runs[1].as_py())


def test_collapse_keeps_other_columns(spark):
    docs = spark.createDataFrame([(1, "a b " * 6, "x", 5), (None, None, None, None), (1, "c", "y", 6)],
                                 "doc_id long, text string, lang string, runs int")
    rows = collapse_runs(docs).orderBy("lang").collect()
    assert [r.asDict(True) for r in rows] == [
        {"doc_id": None, "text": "", "lang": None, "runs": []},
        {"doc_id": 1, "text": "a b", "lang": "x", "runs": [{"start": 0, "length": 12, "period": 2}]},
        {"doc_id": 1, "text": "c", "lang": "y", "runs": []}]
    assert collapse_runs(docs.limit(0)).count() == 0


def test_summary_of_each_document(spark):
    texts = dict(enumerate([*looping_texts(), "a a a a a a b b b b b b"]))
    rows = document_runs(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = WORD.findall(texts[row.doc_id] or "")
        runs = all_runs(words)
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
        lines = "".join(f"{a},{n},{p}\n" for a, n, p in runs)
        assert row.n_runs == len(runs)
        assert (row.start, row.length, row.period) == best
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(without_repetitions(words, runs).encode()).hexdigest()
