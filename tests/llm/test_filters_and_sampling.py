"""The filter audit and importance sampling, against plain loops."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import permutations

from tickwise.llm import filter_audit, importance_sampling


def plain_audit(docs, labels):
    marks = {i: (q == 1, t == 1) for i, q, t in labels}
    fails = []
    for i, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": any((other or "") == text and j < i for j, other, _ in docs),
        }
        fails.append((lang or "", {k for k, v in failed.items() if v}, *marks.get(i, (False, False))))
    rows = {}
    for part in {p for p, *_ in fails}:
        own = [x[1:] for x in fails if x[0] == part]
        shapley = Counter()
        for order in permutations("ABCDE"):
            for step, letter in enumerate(order, 1):
                before = set(order[: step - 1])
                gone = [x for x in own if letter in x[0] and not x[0] & before]
                shapley[letter] += len(gone)
                rows[part, "".join(order), step] = [
                    sum(not x[0] & {*before, letter} for x in own),
                    len(gone),
                    sum(letter in x[0] and bool(x[0] & before) for x in own),
                    sum(x[0] == {letter} for x in own),
                    sum(x[1] for x in gone),
                    sum(x[2] for x in gone),
                ]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return rows


def test_audit_equals_running_the_filters_in_every_order(spark):
    rng = random.Random(4)
    words = [f"word{i}" for i in range(400)]
    docs = []
    for i in range(60):
        size = rng.choice([3, 99, 100, 101, 180])
        text = " ".join(rng.choices(words[: rng.choice([60, 400])], k=size))
        text = text.upper() if rng.random() < 0.2 else text
        text += rng.choice(["", "", " 50%", "\x0b#", " é"])
        docs.append((i, text, rng.choice(["en", "de", None])))
    docs += [(60 + i, docs[i % 7][1], "en") for i in range(20)] + [(80, None, "en"), (81, "", ""), (82, "A", "fr")]
    labels = [(i, rng.randint(0, 1), rng.choice([0, 1, None])) for i in range(0, 90, 2)]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, lang string, failed int")
    found = filter_audit.audit_filters(frame, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {tuple(r[:3]): list(r[3:]) for r in found.collect()} == plain_audit(docs, labels)


def test_audit_of_repeated_rows_and_of_nothing(spark):
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(1, "x", "en"), (1, "x", "en"), (2, "x", "de"), (None, "x", "en")], "doc_id long, text string, lang string")
    found = {(r.part, r.filter_order, r.step): r for r in filter_audit.audit_filters(docs, labels).collect()}
    first = found["en", "EABCD", 1]
    assert (first.kept, first.removed, first.good_lost) == (2, 1, 0) and found["de", "EABCD", 1].removed == 1
    assert found["en", "ABCDE", 1].good_lost == found["en", "ABCDE", 1].toxic_lost == 2
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [zlib.crc32(x.encode()) % 10_000 for x in words + [" ".join(p) for p in zip(words, words[1:])]], len(words)


def plain_sample(docs, target):
    source, wanted = Counter(), Counter()
    for _, text in docs:
        source.update(features(text)[0])
    for text in target:
        wanted.update(features(text)[0])
    s_all, t_all = sum(source.values()) + 10_000, sum(wanted.values()) + 10_000
    rows, able = {}, []
    for i, text in docs:
        found, n_words = features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows[i] = [len(found), weight, score, None]
        if n_words >= 20:
            able.append((-score, i))
    for rank, (_, i) in enumerate(sorted(able)[: 25 * len(able) // 100], 1):
        rows[i][3] = rank
    return rows


def test_sample_equals_weights_summed_feature_by_feature(spark):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(50)] + ["É", "don't", "A-b", "x\x7fy", "日本"]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([0, 1, 19, 20, 21, 80, 300])))) for i in range(120)]
    docs += [(200, None), (201, ""), (202, "w1 " * 30_000), (203, "w1 " * 20), (204, "w1 " * 20)]
    target = [" ".join(rng.choices(words[:12], k=60)) for _ in range(9)] + [None]
    frame = spark.createDataFrame([(*d, 5) for d in docs], "doc_id long, text string, weight int")
    found = importance_sampling.resample(frame, spark.createDataFrame([(t,) for t in target], "text string"))
    assert found.dtypes == [("doc_id", "bigint"), ("n_features", "bigint"), ("weight", "bigint"), ("score", "bigint"), ("rank", "bigint")]
    assert {r.doc_id: list(r[1:]) for r in found.collect()} == plain_sample(docs, target)


def test_sample_of_odd_tables(spark):
    text = " ".join(f"w{i}" for i in range(25))
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text)], "doc_id long, text string")
    found = importance_sampling.resample(docs, docs.limit(0)).collect()
    assert len(found) == 4 and [r.rank for r in found if r.rank] == [1]
    assert importance_sampling.resample(docs.limit(0), docs).count() == 0
