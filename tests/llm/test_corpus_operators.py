"""Corpus operators against brute force, round trips and held-out rows, on small made-up texts."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter
from fractions import Fraction
from math import comb

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import (
    bpe,
    fingerprints,
    language_id,
    mixing,
    near_duplicates,
    repeated_text,
    sharding,
    token_blocks,
    toxicity,
    vector_search,
)
from quarry.llm.columns import tokenizer_path
from quarry.llm.example_copies import NEAR, CopyIndex, Vocabulary, hashes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, n: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


def corpus() -> list[tuple]:
    """Made-up documents with copies, near copies, a shared passage, and empty and null values."""
    rng = random.Random(3)
    base, passage = words(rng, 120), words(rng, 25)
    texts = [base, base, base.replace(" ", "\n").upper()]
    for edits in (1, 2, 3, 4, 6, 9, 15):
        tokens = base.split()
        for i in rng.sample(range(len(tokens)), edits):
            tokens[i] = "changed"
        texts.append(" ".join(tokens))
    texts += [f"{words(rng, 30)} {passage} {words(rng, 10)}" for _ in range(6)]
    texts += ["", None, " \n ", "one two", "One  TWO", "é" * 80, "x é" * 40, "a" * 4000, "7 8 9"]
    texts += [words(rng, rng.randint(1, 60)) for _ in range(25)]
    sources = ["s1", "s2", "s1", None, "s3", "s4"]
    return [(i, t, "aa" if i % 9 else None, sources[i % 6], len(t or ""))
            for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None) -> set:
    found = (text or "").encode().lower().split()
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_mix_meets_each_sources_target(docs, nothing):
    rows = mixing.mix_sources(docs).collect()
    assert sorted(r["doc_id"] for r in rows) == [r[0] for r in corpus()]
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        source = r["doc"]["source"]
        sizes[source] += r["size"]
        taken[source] += r["taken"]
        targets[source] = r["target"]
        assert r["size"] == len((r["doc"]["text"] or "").encode().split())
        assert 0 <= r["taken"] <= 2 * r["size"] and r["copies"] <= 2
    weight = dict(zip(["s1", "s2", "s3", "s4", None], [5, 2, 1, 5, 2]))
    want, left = dict.fromkeys(weight, 0.0), 1.5 * sum(sizes.values())
    while left > 1e-6:  # share what is left among the sources that have room
        room = {s: w for s, w in weight.items() if want[s] < 2 * sizes[s] - 1e-9}
        for s, w in room.items():
            want[s] += left * w / sum(room.values())
        left = sum(max(0, want[s] - 2 * sizes[s]) for s in room)
        want = {s: min(x, 2 * sizes[s]) for s, x in want.items()}
    for s in weight:
        assert targets[s] == pytest.approx(want[s])
        assert abs(taken[s] - want[s]) <= 1
    again = {r["doc_id"]: r["taken"] for r in mixing.mix_sources(docs).collect()}
    assert again == {r["doc_id"]: r["taken"] for r in rows}
    assert mixing.mix_sources(nothing).count() == 0


def test_fingerprints_estimate_likeness(spark):
    rng = random.Random(1)
    a = words(rng, 60)
    pairs = [(a, a), (a, words(rng, 20) + " " + a), (a, words(rng, 60)), ("", ""), (None, a),
             ("one two", "ONE\ttwo")]
    df = fingerprints.with_sketch(fingerprints.with_sketch(
        spark.createDataFrame(pairs, "a string, b string"), "a", "x"), "b", "y")
    rows = df.select("*", fingerprints.resemblance(F.col("x"), F.col("y")).alias("near"),
                     fingerprints.containment(F.col("x"), F.col("y")).alias("within"),
                     fingerprints.distinct_shingles(F.col("x")).alias("n"),
                     (fingerprints.as_text(F.col("x")) == fingerprints.as_text(F.col("y")))
                     .alias("same")).collect()
    for r in rows:  # these sets fit into a sketch, so the estimates are exact
        a, b = shingles(r["a"]), shingles(r["b"])
        assert r["near"] == pytest.approx(len(a & b) / len(a | b) if a | b else 1)
        assert r["within"] == pytest.approx(len(a & b) / len(a) if a else 1)
        assert r["n"] == len(a) and r["same"] == (a == b)


def test_sketches_of_parts_merge(spark):
    rng = random.Random(2)
    df = spark.createDataFrame([(words(rng, 400), words(rng, 300))], "a string, b string")
    df = fingerprints.with_sketch(fingerprints.with_sketch(df, "a", "x"), "b", "y")
    r = df.select("x", "y", fingerprints.merge(F.col("x"), F.col("y")).alias("m"),
                  fingerprints.distinct_shingles(F.col("x")).alias("n")).first()
    assert r["m"] == sorted({*r["x"], *r["y"]})[:fingerprints.K]
    assert r["n"] == pytest.approx(396, rel=0.35)


def test_shards_move_only_to_the_new_one(spark):
    ids = spark.range(6000).union(spark.createDataFrame([(None,), (5,)], "id long"))
    weights = [1.0, 2.0, 1.0]
    rows = ids.select("id", sharding.shard_of(F.col("id"), weights).alias("old"),
                      sharding.shard_of(F.col("id"), [*weights, 1.0]).alias("new")).collect()
    assert all(r["new"] in (r["old"], 3) for r in rows)
    assert len({(r["id"], r["old"]) for r in rows}) == 6001
    share = Counter(r["old"] for r in rows)
    assert share[1] / len(rows) == pytest.approx(0.5, abs=0.03)
    numbered = sharding.number_within(ids.select("id", sharding.shard_of(
        F.col("id"), weights).alias("shard")), "shard", [F.xxhash64("id")], "slot").collect()
    for shard, n in share.items():
        assert sorted(r["slot"] for r in numbered if r["shard"] == shard) == list(range(n))
    with pytest.raises(ValueError):
        sharding.shard_of(F.col("id"), [])


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(tokenizer_path(bpe.VOCABULARY))


ODD_TEXTS = ["", None, "ΟΔΟΣ İstanbul", "a<|endoftext|>b", "x\x1cy \x1f z", "It's we'LL 123 ½",
             "日本語 テスト", "Ça-va?! ÀÉß2 a_b 12ab.C don't ÿ=x² §9 a×b",
             "a\u0085b c", "\x00\x01", "😀👍🏽 ok", "a" * 3000, "'S 'T'"]


def test_encoding_equals_the_library(spark, library):
    texts = ODD_TEXTS + [r[1] for r in corpus()]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    path = tokenizer_path(bpe.VOCABULARY)
    rows = bpe.decode_texts(bpe.encode_texts(df, path), path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r["n"]] or "", add_special_tokens=False).ids
        assert r["ids"] == ids
        assert r["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_every_character_is_split_as_the_library_does(library):
    own = bpe.WordBpe(tokenizer_path(bpe.VOCABULARY))
    points = [*range(0xD800), *range(0xE000, 0x20000), *range(0x20000, 0x110000, 97)]
    texts = [f"a{chr(c)}b" for c in points]
    edges = bpe.PieceEncoder(lambda found: [np.array(own.encode_piece(x), np.int32).tobytes() for x in found])
    ids, ends = edges(pa.array(texts))
    for i, found in enumerate(library.encode_batch_fast(texts, add_special_tokens=False)):
        assert ids[ends[i]:ends[i + 1]].tolist() == found.ids, hex(points[i])


def test_token_blocks_round_trip(spark, library, tmp_path):
    texts = ODD_TEXTS + [r[1] for r in corpus()]
    rows = [(None, "no id"), *[(3 * i, t) for i, t in enumerate(texts)], (3, "again"), (3, "again")]
    random.Random(4).shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    path = tokenizer_path(token_blocks.VOCABULARY)
    token_blocks.write_token_blocks(df, path, str(tmp_path / "t"), partitions=3)
    got = token_blocks.read_token_blocks(spark, str(tmp_path / "t")).orderBy("start").collect()
    order = [-1 if r["doc_id"] is None else r["doc_id"] for r in got]
    assert order == sorted(-1 if i is None else i for i, _ in rows)
    start = 0
    for r in got:
        assert r["start"] == start
        start += r["n_tokens"]
    want = Counter((i, np.array([*library.encode(t or "", add_special_tokens=False).ids, 1],
                                "<u4").tobytes()) for i, t in rows)
    assert want == Counter((r["doc_id"], bytes(r["ids"])) for r in got)
    block = spark.read.parquet(str(tmp_path / "t" / "blocks")).first()
    assert block["checksum"] >= 0 and block["lanes"] >= 1


def test_rans_codes_any_length():
    rng = np.random.default_rng(0)
    ids = (rng.zipf(1.3, 70_000) % 40_000).astype(np.int32)
    found, counts = np.unique(ids, return_counts=True)
    f = token_blocks.Frequencies(found.astype(np.int64), counts)
    assert f.freq.sum() == 1 << token_blocks.PRECISION
    for n in (1, 2, 127, 300, 70_000):
        lanes, states, out = token_blocks.encode_ids(ids[:n], f)
        assert (token_blocks.decode_ids(n, lanes, states, out, f) == ids[:n]).all()


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATES", 40)
    rng = np.random.default_rng(5)
    vectors = rng.integers(-3, 4, (150, 6))
    vectors[100:120] = vectors[0]
    rows = [(i, [float(x) / 256 for x in v]) for i, v in enumerate(vectors.tolist())]
    odd = [(500, None), (501, [float("nan")] * 6), (502, [None] * 6), (None, [1.0] * 6)]
    df = spark.createDataFrame(rows + odd, "vec_id long, v array<float>").select(
        "vec_id", vector_search.quantized(F.col("v")).alias("vector"))
    got = vector_search.top_k(df.where("vec_id % 50 = 0"), df, 5).collect()
    want = []
    for q in (0, 50, 100):
        scores = sorted((-int(vectors[q] @ vectors[c]), c) for c in range(150) if c != q)[:5]
        want += [(q, n, c, -s) for n, (s, c) in enumerate(scores, 1)]
    assert sorted(map(tuple, got)) == want
    assert vector_search.top_k(df.limit(0), df, 5).count() == 0


def test_components_equal_brute_force(docs, nothing):
    texts = {r[0]: r[1] for r in corpus()}
    sets = {i: shingles(t) for i, t in texts.items()}
    component = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    rows = near_duplicates.near_duplicate_components(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == component
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)
    assert all(r["n_shingles"] == len(sets[r["doc_id"]]) for r in rows)
    assert near_duplicates.near_duplicate_components(nothing).count() == 0


def test_large_nodes_lose_no_link(docs, monkeypatch):
    want = {r["doc_id"]: r["component_id"]
            for r in near_duplicates.near_duplicate_components(docs).collect()}
    monkeypatch.setattr(near_duplicates, "NODE", 3)
    got = {r["doc_id"]: r["component_id"]
           for r in near_duplicates.near_duplicate_components(docs).collect()}
    assert got == want


def test_pipeline_drops_copies_that_share_four_fifths(spark):
    tokens = words(random.Random(11), 120).split()
    copy = [*tokens[:30], "changed", *tokens[31:80], "changed", *tokens[81:]]
    a, b = shingles(" ".join(tokens)), shingles(" ".join(copy))
    assert 80 <= 100 * len(a & b) / len(a | b) < 85
    docs = spark.createDataFrame([(i, " ".join(t), "aa", "s1", 0)
                                  for i, t in enumerate([tokens, copy])], SCHEMA)
    assert [r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()] == [0]
    assert near_duplicates.near_duplicate_components(docs).where("kept").count() == 2


def test_lone_pairs_among_texts_of_one_template_are_linked(spark, monkeypatch):
    rng = random.Random(12)
    template = words(rng, 160)
    rows = []
    for i in range(0, 400, 2):
        shared = f"{template} {words(rng, 25)}"
        rows += [(i + j, f"{shared} {words(rng, 15)}", None, None, 0) for j in range(2)]
    monkeypatch.setattr(near_duplicates, "NODE", 100)
    found = near_duplicates.near_duplicate_components(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i - i % 2 for i in range(400)}


def test_comparisons_grow_with_a_group_of_near_copies(spark, monkeypatch):
    """Made-up copies of one text with a word changed each: twice the copies, about twice the rows."""
    monkeypatch.setattr(near_duplicates, "NODE", 50)
    compared, seen = [], []
    for name in ("candidate_clusters", "remaining_clusters"):
        plain = getattr(near_duplicates, name)
        monkeypatch.setattr(near_duplicates, name, lambda rows, likeness, plain=plain: (
            compared.append(rows.count()), plain(rows, likeness))[1])
    tokens = words(random.Random(13), 300).split()
    for n in (400, 800):
        rows = [(i, " ".join([*tokens[:i % 290], f"new{i}", *tokens[i % 290 + 1:]]), None, None, 0) for i in range(n)]
        found = near_duplicates.near_duplicate_components(spark.createDataFrame(rows, SCHEMA)).collect()
        assert {r["component_id"] for r in found} == {0}
        seen.append(sum(compared))
        compared.clear()
    assert seen[1] < 2.5 * seen[0]


@pytest.mark.parametrize("likeness", [80, 85])
def test_sketches_miss_one_link_in_a_million_at_most(likeness):
    n, least = near_duplicates.COORDINATES, near_duplicates.least_agreement(likeness)
    chance = Fraction(likeness, 100)
    assert sum(comb(n, k) * chance ** k * (1 - chance) ** (n - k) for k in range(least)) <= 1e-6


def without_repeats(rows: list[tuple]) -> dict[int, bytes]:
    seen, out = set(), {}
    for i, text in sorted((r[0], (r[1] or "").encode()) for r in rows):
        windows = [text[p:p + 50] for p in range(len(text) - 49)]
        gone = {q for p, w in enumerate(windows) if w in seen for q in range(p, p + 50)}
        out[i] = bytes(b for q, b in enumerate(text) if q not in gone)
        seen.update(windows)
    return out


def test_repeats_equal_brute_force(spark, docs, nothing):
    rng = random.Random(8)
    few = [(i, "".join(rng.choices("ab", [9, 1], k=rng.randint(0, 400))), None, None, 0)
           for i in range(30)]
    for rows, df in ((corpus(), docs), (few, spark.createDataFrame(few, SCHEMA))):
        got = repeated_text.remove_repeats(df.select("doc_id", "text")).collect()
        assert {r["doc_id"]: bytes(r["kept"]) for r in got} == without_repeats(rows)
        for r in got:
            gone = sum(s["stop"] - s["start"] for s in r["spans"])
            assert gone + len(r["kept"]) == len((r["text"] or "").encode())
    assert repeated_text.remove_repeats(nothing).count() == 0


def test_cuts_remove_split_characters_only(spark):
    """A made-up replacement character stays, also beside a cut; halves of characters go."""
    passage = "".join(chr(0x4E00 + 7 * i) for i in range(40))
    rows = [(1, "ab" + passage + "\u00e9 end"), (2, "caf\ufffd start \u00e8" + passage + "\ufffd tail \ufffd")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert dict(map(tuple, repeated_text.documents_without_repeats(docs).collect())) == {
        1: rows[0][1], 2: "caf\ufffd start \u00e8\ufffd tail \ufffd"}
    shared = bytes(range(65, 91)) * 2
    halves = [(1, "\u00e9" + shared.decode() + "\u00e9"), (2, "x\u00c9" + shared.decode() + "\u00ea\ufffd")]
    docs = spark.createDataFrame(halves, "doc_id long, text string")
    # The first byte of the last accented letter is part of the repeated string.
    assert repeated_text.documents_without_repeats(docs).where("doc_id = 2").first()["text"] == "x\u00c9\ufffd"


def test_search_takes_large_components(spark):
    rows = [(0, [9e6, 1.0]), (50, [1.0, 0.5]), (1, [2.0, -9e6]), (2, [float("inf"), 1.0]), (3, None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select(
        "vec_id", vector_search.quantized(F.col("embedding")).alias("vector"))
    found = vector_search.top_k(vectors.where("vec_id % 50 = 0"), vectors, 1).orderBy("query_id").collect()
    score = 256 * 9_000_000 * 256 + 256 * 128
    assert [tuple(r) for r in found] == [(0, 1, 50, score), (50, 1, 0, score)]


def test_nearest_examples_equal_brute_force():
    rng = random.Random(6)
    vectors = []
    for _ in range(400):
        v = {t: rng.random() for t in rng.sample(range(12), rng.randint(0, 4))}
        n = sum(x * x for x in v.values()) ** 0.5
        vectors.append({t: x / n for t, x in v.items()})
    index = toxicity.ExampleIndex({}, [(i, i % 2, v) for i, v in enumerate(vectors)])
    for q in vectors[:40]:
        found, near = index.nearest(q)
        want = sorted((sum(x * v.get(t, 0) for t, x in q.items()) for v in vectors), reverse=True)
        want = [x for x in want[:toxicity.NEIGHBOURS] if x > 0]
        assert near.tolist() == pytest.approx(want) and len({*found.tolist()}) == len(found)


def test_toxicity_scores_are_observed_rates():
    """An invented word marks 100 examples, of which 80 are toxic, but not the nearest ones."""
    index = toxicity.ExampleIndex({b"zzgrk": 1.0}, [(i, int(i >= 20), {0: 1.0}) for i in range(100)]
                                  + [(i, 0, {}) for i in range(100, 300)])
    index.calibrate(np.array([index.judge("zzgrk" if i < 100 else "other", i)[0] for i in range(300)]),
                    np.array([int(20 <= i < 100) for i in range(300)]))
    assert index.score("zzgrk")[0] == pytest.approx(0.8)
    assert index.score("other")[0] == 0


def test_copies_of_examples_equal_brute_force():
    rng = random.Random(16)
    texts = [words(rng, rng.randint(0, 60)) for _ in range(150)]
    for i in range(150):
        kept = texts[i].split()
        for _ in range(rng.randint(0, 12)):
            kept and kept.pop(rng.randrange(len(kept)))
        texts.append(" ".join(kept))
    bags = [Counter(toxicity.words_of(t)) for t in texts]
    seen = Counter(w for b in bags[:200] for w in b)
    vocabulary = Vocabulary(hashes(seen), np.array(list(seen.values())), 200)
    vectors = [vocabulary.vector(b) for b in bags[:200]]
    index = CopyIndex(vocabulary, *(np.concatenate(x) for x in zip(*vectors, strict=True)),
                      np.array([len(t) for t, _ in vectors]))
    weigh = lambda b: {w: (1 + math.log(n)) * math.log(1 + 200 / seen.get(w, 1)) for w, n in b.items()}
    length = lambda v: math.sqrt(sum(x * x for x in v.values()))
    some = 0
    for bag in bags:
        v, found = weigh(bag), dict(zip(*(x.tolist() for x in index.copies(bag)), strict=True))
        want = {}
        for i, other in enumerate(map(weigh, bags[:200])):
            if v and other:
                want[i] = sum(x * other.get(w, 0) for w, x in v.items()) / length(v) / length(other)
        want = {i: x for i, x in want.items() if x >= NEAR}
        assert found == pytest.approx(want, abs=1e-5)
        some += len(want) > 1
    assert some > 50


def test_toxicity_knows_copies_of_examples_without_marking_words(spark):
    """Random words, in which nothing but the labels tells toxic texts from others."""
    rng = random.Random(17)
    rows = [(i, words(rng, 80), int(i % 4 == 0)) for i in range(200)]
    rows += [(1000 + i, text + " more", toxic) for i, text, toxic in rows]
    rows += [(2000 + i, text, None) for i, text, _ in rows[:200]]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = toxicity.learn_toxicity(df, df.select("doc_id", "toxic"))
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(df, index).collect()}
    assert all((got[2000 + i]["score"] >= toxicity.THRESHOLD) == (t == 1) for i, _, t in rows[:200])
    assert all(set(got[2000 + i]["evidence"][:2]) == {i, 1000 + i} for i in range(200))


def test_toxicity_on_held_out_rows(spark):
    """Two invented words mark the toxic rows; no real insult is needed."""
    rng = random.Random(7)
    rows = []
    for i in range(600):
        text = words(rng, 30).split()
        if toxic := int(i % 5 == 0):
            text[rng.randrange(30)] = rng.choice(["zzgrk", "zzplo"])
        rows.append((i, " ".join(text), toxic))
    df = spark.createDataFrame(rows + [(1000, None, None), (1001, "", 0)],
                               "doc_id long, text string, toxic int")
    index = toxicity.learn_toxicity(df, df.where("doc_id < 400").select("doc_id", "toxic"))
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(df, index).collect()}
    assert all((got[i]["score"] >= toxicity.THRESHOLD) == (t == 1) for i, _, t in rows[400:])
    assert got[1000]["score"] == got[1001]["score"] < 0.1 and got[400]["evidence"]
    empty = toxicity.learn_toxicity(df, df.limit(0).select("doc_id", "toxic"))
    assert {r["score"] for r in toxicity.score_toxicity(df, empty).collect()} == {0.0}


def test_language_with_a_large_alphabet_keeps_its_model(spark):
    """Made-up text of 600,000 random ideographs, in which hardly any 4-gram occurs twice."""
    rng = random.Random(10)
    many = "".join(chr(0x4E00 + rng.randrange(20_000)) for _ in range(600_000))
    df = spark.createDataFrame([(many, "many"), (words(rng, 200), "few")], "text string, lang string")
    models = language_id.learn_languages(df)
    names, _, rejected = models.predict([many[:500], words(rng, 50)])
    assert names == ["many", "few"] and not rejected.any()


def test_languages_on_held_out_rows(spark):
    rng = random.Random(9)
    rows = [(i, words(rng, 40, "abcde" if i % 2 else "defgé"), "odd" if i % 2 else "even")
            for i in range(120)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language_id.learn_languages(df.where("doc_id < 80"))
    odd = [(200, None, "x"), (201, "12 !", "x"), (202, "", None), (203, "ШЖЯ ЮЙЦ " * 30, None)]
    more = df.where("doc_id >= 80").union(spark.createDataFrame(odd, df.schema))
    got = {r["doc_id"]: r for r in language_id.identify_languages(more, models).collect()}
    assert all(got[i]["lang_pred"] == lang and not got[i]["rejected"] for i, _, lang in rows[80:])
    assert {got[i]["lang_pred"] for i in (200, 201, 202)} == {"und"}
    assert all(got[i]["rejected"] for i in (200, 201, 202, 203))
    assert language_id.learn_languages(df.limit(0)) is None
    assert language_id.identify_languages(df, None).where("not rejected").count() == 0


def test_language_models_are_distributions():
    chars, owner = language_id.characters(["abcab cabba", "bca"])
    gram, n = np.unique(language_id.grams(chars, owner), return_counts=True)
    models = language_id.LanguageModels(["x"], np.zeros(len(gram), int), gram, n)
    letters = np.unique(chars)
    for context in ("abc", "zzz", "cab"):
        c, o = language_id.characters([context])
        last = language_id.grams(c, o)[-1:] << np.uint64(16)
        assert np.exp(models.log_probability(last | letters)).sum() == pytest.approx(1, abs=1e-5)


def test_pipeline_stages(spark, tmp_path):
    """All stages over made-up rows, with an extra column whose name an operator uses too."""
    rows = [(*r, r[0]) for r in corpus()]
    spark.createDataFrame(rows, SCHEMA + ", rejected long").write.parquet(
        str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns, name
        kept.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.count() > 0
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.count() == docs.count() and out.where("n_tokens <> size(ids)").count() == 0


@pytest.mark.parametrize("job", [
    mixing.document_mix, sharding.document_shards, bpe.document_tokens,
    token_blocks.document_token_blocks, repeated_text.document_repeats,
    near_duplicates.document_components, language_id.document_languages,
    toxicity.document_toxicity])
def test_jobs_return_every_document(spark, odd_dir, job):
    assert job(spark, odd_dir).count() == spark.read.parquet(
        os.path.join(odd_dir, "documents.parquet")).count()


def test_digests_of_small_texts(spark, tmp_path):
    spark.createDataFrame([(1, "b" * 60, None, None, 0), (2, "b" * 60 + "é", None, None, 0)],
                          SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    r = repeated_text.document_repeats(spark, str(tmp_path)).orderBy("doc_id").collect()[1]
    assert r[1:] == (62, 60, 1, hashlib.sha256("é".encode()).hexdigest())
    s = sharding.document_shards(spark, str(tmp_path)).orderBy("doc_id").first()
    assert (s["size"], s["text_crc32"]) == (61, zlib.crc32(b"b" * 60))
