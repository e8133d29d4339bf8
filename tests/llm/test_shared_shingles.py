"""Near duplicates by shared shingles, against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.llm import cells, minhash_dedup


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\x0b", " ").split(" ")
    words = [w for w in " ".join(words).replace("\t", " ").replace("\n", " ").split(" ") if w]
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def expected_groups(rows):
    sets = {i: shingles(text) for i, text in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if group[a] != group[b] and both and 100 * both >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def edited_texts(seed, bases=4, copies=14, edits=5):
    """Texts with copies that differ in a few words, around the limit of similarity."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(900)]
    opening = rng.sample(words, 40)
    texts = []
    for _ in range(bases):
        base = opening + rng.sample(words, rng.randint(60, 160))
        for _ in range(copies):
            copy = list(base)
            for _ in range(rng.randint(0, edits)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    return texts


def found_groups(frame):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in frame.collect()}


def test_groups_are_those_of_all_pairs(spark):
    texts = edited_texts(5) + ["A b", "a\tB", "a b c", "A b\nc", "a", None, "", " \n", "é b c d", "É b c d"]
    texts += [texts[3]] * 3 + ["same words again " * 400]
    random.Random(1).shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, part string, n int")
    assert found_groups(minhash_dedup.similar_groups(docs)) == expected_groups(rows)


def test_groups_too_large_for_one_task_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "LIST_ROWS", 5)
    monkeypatch.setattr(minhash_dedup, "GROUP_SHINGLES", 900)
    rows = list(enumerate(edited_texts(8, bases=2, copies=16)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found_groups(minhash_dedup.similar_groups(docs)) == expected_groups(rows)


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (None, "other words stand here")], "doc_id long, text string")
    found = {(r.doc_id, r.component_id, r.kept) for r in minhash_dedup.similar_groups(docs).collect()}
    assert found == {(None, 4, False), (4, 4, True), (None, None, True)}
    assert minhash_dedup.similar_groups(docs.limit(0)).count() == 0


def test_any_two_rows_of_a_key_meet_in_a_cell(spark):
    rows = spark.range(60).select((F.col("id") % 2 * F.col("id") % 3).alias("key"), "id")
    dealt = cells.meeting_cells(rows, "key", "id", 10).collect()
    held = {}
    for r in dealt:
        held.setdefault(r.cell, set()).add((r.key, r.id))
    keys = {r.id: r.key for r in rows.collect()}
    together = {(a, b) for cell in held.values() for _, a in cell for _, b in cell}
    assert all((a, b) in together for a in keys for b in keys if keys[a] == keys[b])
    assert max(map(len, held.values())) < 25


@pytest.mark.parametrize("share", [0.2, 0.85])
def test_sketches_agree_as_often_as_sets_are_similar(share):
    rng = np.random.default_rng(2)
    agreed = []
    for _ in range(60):
        values = rng.integers(0, 2**63, 1000, dtype=np.uint64)
        size = int(1000 * share)
        a, b = np.sort(values[: size + (1000 - size) // 2]), np.sort(np.concatenate([values[:size], values[size + (1000 - size) // 2 :]]))
        agreed.append(np.mean(minhash_dedup.sketch(a) == minhash_dedup.sketch(b)))
    assert abs(np.mean(agreed) - share) < 0.03


def test_least_matches_leave_out_few_similar_sets():
    assert minhash_dedup.least_matches(16, 85) == 5
    assert minhash_dedup.least_matches(64, 100) == 64
