"""The filter audit against applying the filters one after another, on made-up documents."""

from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np

from quarry.llm.filter_audit import document_filter_audit, surviving


def failures(docs: list[tuple]) -> dict[int, set[str]]:
    found = {}
    for doc_id, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": any((t or "") == text and i < doc_id for i, t, _ in docs)}
        found[doc_id] = {f for f, failed in fails.items() if failed}
    return found


def applied_in_turn(docs: list[tuple], labels: dict[int, tuple]) -> set[tuple]:
    failed, rows = failures(docs), []
    for part in {lang or "" for _, _, lang in docs}:
        ids = [i for i, _, lang in docs if (lang or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = ids
            for step, letter in enumerate(order, 1):
                out = [i for i in left if letter in failed[i]]
                left = [i for i in left if letter not in failed[i]]
                total[letter] += len(out)
                rows.append([part, "".join(order), step, len(left), len(out),
                             sum(letter in failed[i] for i in ids) - len(out),
                             sum(failed[i] == {letter} for i in ids),
                             sum(labels.get(i, (0, 0))[0] == 1 for i in out),
                             sum(labels.get(i, (0, 0))[1] == 1 for i in out)])
        for row in rows[-600:]:
            row.append(total[row[1][row[2] - 1]])
    return set(map(tuple, rows))


def test_survivors_of_every_subset():
    cells = np.random.default_rng(5).integers(0, 9, (32, 2))
    for subset, sums in enumerate(surviving(cells)):
        assert sums.tolist() == cells[(np.arange(32) & subset) == 0].sum(axis=0).tolist()


def test_steps_equal_filters_applied_in_turn(spark, tmp_path):
    rng = random.Random(2)
    texts = [None, "", "", " \n", "one", "É" * 300, "A b\x0b" * 150]
    for _ in range(60):
        words = ["".join(rng.choices("abcdefghij", k=4)) for _ in range(rng.choice([150, 199, 200, 260]))]
        words = words[:rng.choice([40, 300])] * rng.choice([1, 5])
        text = rng.choice([" ", "  ", "\t"]).join(words)
        texts += [rng.choice([str, str.upper, str.title])(text) + rng.choice(["", "", " 5%"])] * rng.choice([1, 1, 4])
    rng.shuffle(texts)
    docs = [(i, t, rng.choice(["aa", "bb", "", None])) for i, t in enumerate(texts, -3)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i, *_ in docs[::2]}
    spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, *x) for i, x in labels.items()] * 2, "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    rows = document_filter_audit(spark, str(tmp_path)).collect()
    assert len(rows) == 3 * 600
    assert set(map(tuple, rows)) == applied_in_turn(docs, labels)


def test_no_documents_and_null_ids(spark, tmp_path):
    schema = "doc_id long, text string, lang string, part int, good string"
    for name, rows in {"none": [], "odd": [(None, None, None, 1, "x"), (None, "a", "bb", 2, None), (1, "a", "bb", None, None)]}.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame([(None, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(
            f"{tmp_path}/{name}/labels.parquet")
        steps = document_filter_audit(spark, f"{tmp_path}/{name}").where("filter_order = 'EABCD' and step = 1")
        assert {r.part: (r.kept, r.removed, r.good_lost) for r in steps.collect()} == (
            {"": (1, 0, 0), "bb": (1, 1, 0)} if rows else {})
