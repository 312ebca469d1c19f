"""Find personal data in texts by expanding anchors.

One pass of an Aho-Corasick automaton over a text finds the anchors: at-signs, plus signs, digits,
schemes of web addresses, and cues such as "iban" or "password". At each of them a small parser
reads as far as its kind of data goes to the left and right and checks what it found. Text without
anchors is never looked at twice, and every parser moves on behind what it has read.

Kinds, in the order in which spans are listed: ``email``; ``ip`` (four numbers up to 255);
``card`` (13 to 19 digits with a valid Luhn check digit); ``phone`` (international, 9 to 15
digits); ``account`` (a lone number of 12 to 19 digits that is no card, or what follows a cue such
as "account" or "iban"); ``secret`` (what follows a cue such as "token" or "password"); ``login``
(a web address with a user name in it).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from quarry.llm.batches import map_batches
from quarry.llm.chunks import text_slices
from quarry.llm.columns import read_documents, text_of

KINDS = ("email", "ip", "card", "phone", "account", "secret", "login")
#: Words that announce an account number or a secret, in lower case.
ACCOUNT_CUES = ("account", "acct", "iban", "passport", "ssn", "konto", "compte", "cuenta")
SECRET_CUES = ("token", "secret", "password", "passwd", "api key", "api_key", "apikey", "api-key")
SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()),
                              StructField("stop", IntegerType())]))

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_SCHEME = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+.-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGITS = re.compile(r"[0-9]++")
_IP = re.compile(r"[0-9]++\.([0-9]++\.)([0-9]++\.)[0-9]++")
_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_USER = re.compile(r"[^\s/?#@\"'<>]++@[^\s/?#@\"'<>]++")
# Between a cue and its value: a sign or a word that joins them.
_ACCOUNT = re.compile(r"(?: ?(?:number|no\.?|nr\.?))?[\"']?(?: ?[:=#] ?| (?:is )?)[\"']?"
                      r"([a-z]{0,4}[0-9][a-z0-9]*+(?:[ -][a-z]{0,4}[0-9][a-z0-9]*+)*+)")
_SECRET = re.compile(r"[\"']? ?[:=] ?(?:\"([^\"\n]{6,}+)\"|'([^'\n]{6,}+)'|([^\s\"']{6,}+))")
_TO_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


@cache
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in {"email": "@", "phone": "+", "number": "0123456789", "login": ["://"],
                        "account": ACCOUNT_CUES, "secret": SECRET_CUES}.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(map(int, reversed(digits))):
        total += digit if i % 2 == 0 else (2 * digit - 9 if digit > 4 else 2 * digit)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """``kind, start, stop`` in characters, by kind and then start; spans of one kind never overlap."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    lower = text.lower()
    if len(lower) != len(text):  # a letter that grows in lower case would shift places
        lower = text.translate(_TO_LOWER)
    email_from = ip_from = number_from = account_from = secret_from = 0
    for last, (kind, size) in _anchors().iter(lower):
        at = last + 1 - size
        if kind == "number":
            if at >= ip_from:
                if match := _IP.match(text, at):
                    ip_from = match.end()
                    if all(len(x.lstrip("0")) < 4 and int(x[-3:]) < 256 for x in match[0].split(".")):
                        found["ip"].append(match.span())
                else:
                    ip_from = _DIGITS.match(text, at).end()
            if at >= number_from:
                match = _NUMBER.match(text, at)
                number_from = match.end() if match else last + 1
                if match and 12 <= len(digits := _digits(match[0])) <= 19:
                    if len(digits) > 12 and passes_luhn(digits):
                        found["card"].append(match.span())
                    elif len(digits) == len(match[0]):
                        found["account"].append(match.span())
        elif kind == "email":
            if match := _DOMAIN.match(text, last + 1):
                start = at
                while start > email_from and text[start - 1] in _LOCAL:
                    start -= 1
                if start < at:
                    email_from = match.end()
                    found["email"].append((start, email_from))
        elif kind == "phone":
            if (match := _PHONE.match(text, at)) and 9 <= len(_digits(match[0])) <= 15:
                found["phone"].append(match.span())
        elif kind == "login":
            if match := _USER.match(text, last + 1):
                start = at
                while start and text[start - 1] in _SCHEME:
                    start -= 1
                found["login"].append((start, match.end()))
        elif kind == "account":
            if at >= account_from and (match := _ACCOUNT.match(lower, last + 1)):
                account_from = match.end()
                if 5 <= sum(map(str.isalnum, match[1])) <= 34:
                    found["account"].append(match.span(1))
        elif at >= secret_from and (match := _SECRET.match(text, last + 1)):
            secret_from = match.end()
            found["secret"].append(match.span(match.lastindex))
    cards = set(found["card"])
    return [(kind, start, stop) for kind in KINDS for start, stop in _apart(found[kind])
            if kind != "account" or (start, stop) not in cards]


def _apart(spans: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Spans in order, without those that overlap an earlier or longer one."""
    reach = 0
    for start, stop in sorted(spans, key=lambda s: (s[0], -s[1])):
        if start >= reach:
            yield start, stop
            reach = stop


def personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text`` and with ``spans``: kind, start and stop (exclusive, in characters)
    of all personal data in the text, by kind and then start.

    A null or empty text has no spans. Rows are handled one by one, so ids may be null or repeat;
    other columns stay, except one named ``spans``, which is replaced.
    """
    docs = docs.drop("spans").withColumn("text", text_of())
    place = docs.columns.index("text")
    schema = StructType([*(f for i, f in enumerate(docs.schema) if i != place),
                         StructField("spans", SPANS)])
    kind_type = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                spans = [[dict(zip(("kind", "start", "stop"), s, strict=True)) for s in find_spans(t)]
                         for t in part.column(place).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:place], *part.columns[place + 1:],
                     pa.array(spans, pa.list_(kind_type))], schema.names)

    return map_batches(docs, run, schema)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many e-mail and IP addresses, card and phone numbers it holds, a
    digest of their places, and the places of all personal data."""
    def listed(kinds: tuple[str, ...]) -> Column:
        chosen = F.filter("spans", lambda s: s["kind"].isin(*kinds))
        return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    basic = KINDS[:4]
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}")
              for k in basic]
    return personal_data(read_documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id", *counts, F.sha2(listed(basic).cast("binary"), 256).alias("base_sha256"),
        listed(KINDS).alias("spans"))
