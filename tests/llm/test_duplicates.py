"""Near-duplicate operators against comparisons of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from tickwise.llm import simhash_dedup
from tickwise.llm.components import connected_components


def plain_groups(nodes, linked):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if group[a] != group[b] and linked(a, b):
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (None, 3), (7, 3), (3, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)}
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_fingerprint_counts_every_shingle():
    text = "A b\tc d\x0b e é a b c"
    words = ["a", "b", "c", "d", "e", "é", "a", "b", "c"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(7)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash_dedup.text_fingerprint(text) == bits
    assert simhash_dedup.text_fingerprint("B a") == xxhash.xxh64_intdigest("b a", 42)
    assert simhash_dedup.text_fingerprint(None) == simhash_dedup.text_fingerprint(" \n") == 0


@pytest.mark.parametrize("groups", [4, 5, 7])
def test_links_connect_what_all_pairs_connect(spark, groups):
    rng = random.Random(groups)
    values = {0, 2**64 - 1}
    for _ in range(12):
        x = rng.getrandbits(64)
        for _ in range(12):
            values.add(x)
            for _ in range(rng.randint(1, 4)):
                x ^= 1 << rng.randrange(64)
    signed = [int(v) for v in np.array(sorted(values), np.uint64).view(np.int64)]
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    found = {r.node: r.component for r in connected_components(simhash_dedup.linked_fingerprints(frame, groups=groups)).collect()}
    expected = plain_groups(signed, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 3)
    assert {v: found.get(v, v) for v in signed} == expected


def test_one_document_of_each_group_stays(spark):
    rows = [(5, "a b c d", 1), (3, "A b c d", 2), (8, "other words are here", 3), (9, None, 4), (10, "", 5), (3, "A b c d", 2), (None, "a b c d", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    kept = simhash_dedup.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1) for r in kept.collect()) == [-1, 3, 3, 8, 9]
    assert simhash_dedup.keep_one_per_group(docs.limit(0)).count() == 0


def word_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]
