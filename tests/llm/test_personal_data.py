"""Personal data found by anchors against plain patterns. All names, numbers, addresses and
passwords here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from quarry.llm.personal_data import document_personal_data, find_spans, passes_luhn, personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, text: str) -> bool:
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(x) <= 255 for x in text.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def by_patterns(text: str) -> list[tuple[str, int, int]]:
    return [(kind, *m.span()) for kind, pattern in PATTERNS.items()
            for m in re.finditer(pattern, text) if valid(kind, m[0])]


def random_texts(n: int) -> list[str]:
    rng = random.Random(11)
    parts = ["a", "é", "İ", " ", "-", ".", ".", "@", "+", "(", ")", "0", "1", "25", "255", "256", "12.3.4.5",
             "4111 1111 1111 1111", "4111111111111111", "+49 (30) 555-0199", "x@y.example", "token", "\n",
             "account ", "://", "000001", "%", "_"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(n)]


def test_basic_kinds_equal_plain_patterns():
    for text in random_texts(20_000):
        assert [s for s in find_spans(text) if s[0] in PATTERNS] == by_patterns(text), repr(text)


def test_luhn():
    assert passes_luhn("4111111111111111") and passes_luhn("79927398713")
    assert not passes_luhn("4111111111111112") and not passes_luhn("79927398710")


@pytest.mark.parametrize(("text", "kind", "value"), [
    ("my IBAN: DE89 3704 0044 0532 0130 00, thanks", "account", "DE89 3704 0044 0532 0130 00"),
    ("account number 12345678 was closed", "account", "12345678"),
    ("pay to 4417744280351548 now", "account", "4417744280351548"),
    ('TOKEN = "abc123def456"!!', "secret", "abc123def456"),
    ("password: hunter2hunter2 ok", "secret", "hunter2hunter2"),
    ("see ftp://joe:pw@files.example/x", "login", "ftp://joe:pw@files.example"),
])
def test_cues_and_schemes(text, kind, value):
    assert [text[a:b] for k, a, b in find_spans(text) if k == kind] == [value]


@pytest.mark.parametrize("text", [
    "", "the token was lost", "an account of the year 2020", "see https://example.org/a?b=1",
    "in 1999 - 2024, 3.14 and 1,000,000", "a@b", "1.2.3", "version 1.2.3.400"])
def test_clean_text_has_no_personal_data(text):
    assert find_spans(text) == []


def test_long_texts_take_time_in_proportion():
    for text in ("1" * 300_000, "1 " * 200_000, "a" * 300_000 + "@", "a@" * 200_000, "1." * 200_000,
                 "+1" * 200_000, "iban " * 100_000, "://a" * 100_000, "password=" * 50_000):
        find_spans(text)


def test_rows_and_columns_stay(spark):
    docs = spark.createDataFrame([(None, None, 1), (2, "x@y.example", None), (2, "x@y.example", None)],
                                 "doc_id long, text string, spans int")
    rows = personal_data(docs).orderBy("doc_id").collect()
    assert [r.asDict(True) for r in rows] == [{"doc_id": None, "spans": []}] + [
        {"doc_id": 2, "spans": [{"kind": "email", "start": 0, "stop": 11}]}] * 2
    assert personal_data(docs.limit(0)).count() == 0


def test_summary_of_each_document(spark, tmp_path):
    texts = dict(enumerate([None, *random_texts(300)]))
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    rows = document_personal_data(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = by_patterns(texts[row.doc_id] or "")
        basic = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert row.base_sha256 == hashlib.sha256(basic.encode()).hexdigest()
        assert [row[f"n_{k}"] for k in PATTERNS] == [sum(s[0] == k for s in spans) for k in PATTERNS]
        assert row.spans.startswith(basic)
