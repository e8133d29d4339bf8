"""Operators on single texts and vectors against plain versions of the same rules."""

from __future__ import annotations

import math
import os
import random
import struct
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tickwise.llm import bpe, decontaminate, maxscore, preferences, quality, token_counts, toxicity, warc_derivatives

DOCS = "doc_id long, text string, lang string, ids string, line string"


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "en", "x", "y") for i, t in enumerate(texts)], DOCS)


def test_token_ids_equal_the_tokenizers_library(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(3)
    parts = ["a", "the", " ", "  ", "\n", "é", "12", "'s", "!?", "<|endoftext|>", "aaaa", "漢", "🙂", "ing"]
    texts = [None, "", "ab" * 20_000] + ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(200)]
    rows = {r.doc_id: r for r in bpe.encode_documents(docs_of(spark, texts), bpe.read_vocabulary()).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert bytes(rows[i].ids) == struct.pack(f"<{len(ids)}I", *ids)
        assert rows[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_documents_that_cross_blocks_keep_their_length(spark, scratch_dir):
    files = [[5, 5, 9, 9, 1, 2, 3, 4, 5, 6, 7, 8, 9, 1], [9], [], [1, 2, 3]]
    for i, ids in enumerate(files):
        np.array(ids, "<u2").tofile(f"{scratch_dir}/{i}.bin")
    for block in (1, 2, 3, 100):
        rows = token_counts.count_document_tokens(spark, scratch_dir, 9, block_tokens=block).collect()
        found = sorted((r.file[-5], r.first_token, r.n_tokens) for r in rows)
        assert found == [("0", 0, 2), ("0", 3, 0), ("0", 4, 8), ("0", 13, 1), ("1", 0, 0), ("3", 0, 3)]


def test_token_files_over_two_gigabytes_are_read_in_parts(spark, scratch_dir):
    ids, path = (1 << 30) + (1 << 21), f"{scratch_dir}/large.bin"
    with open(path, "wb") as file:  # zeros that take no disk, with three separators
        file.truncate(2 * ids)
        for at in (3, 1 << 30, ids - 1):
            file.seek(2 * at)
            file.write(b"\x09\x00")
    assert token_counts.separator_blocks(spark, scratch_dir, 9).rdd.getNumPartitions() > 1
    rows = token_counts.count_document_tokens(spark, scratch_dir, 9).collect()
    assert sorted((r.first_token, r.n_tokens) for r in rows) == [(0, 3), (4, (1 << 30) - 4), ((1 << 30) + 1, ids - (1 << 30) - 2)]


def test_shared_turns_are_rendered_once(spark):
    # invented conversations
    turns = [
        ("p", "chosen", 0, "user", "hi"), ("p", "chosen", 1, "assistant", "good"), ("p", "chosen", 1, "assistant", "good"),
        ("p", "rejected", 0, "user", "hi"), ("p", "rejected", 1, "assistant", "bad"), ("p", "rejected", 2, None, None),
        ("same", "chosen", 0, "user", "x"), ("same", "rejected", 0, "user", "x"), ("one", "chosen", 0, "user", "x"), (None, "chosen", 0, "user", "x"),
    ]
    frame = spark.createDataFrame(turns, "pair_id string, side string, turn int, role string, text string")
    rows = {r.pair_id: r for r in preferences.format_preferences(frame).collect()}
    assert set(rows) == {"p", "same", "one"}
    assert rows["p"].prompt == "<|im_start|>user\nhi<|im_end|>\n" and rows["p"].n_shared == 1
    assert [tuple(s) for s in rows["p"].chosen] == [("<|im_start|>assistant\n", False), ("good<|im_end|>\n", True)]
    assert [s.text for s in rows["p"].rejected][1:] == ["bad<|im_end|>\n", "<|im_start|>user\n", "<|im_end|>\n"]
    assert rows["same"].n_shared == 1 and rows["same"].chosen == rows["same"].rejected == []
    assert rows["one"].n_shared == 0 and rows["one"].rejected == []


def test_derived_records_refer_to_their_response(spark):
    body = b"<html><head><script>no()</script></head><p>One &amp; <b>two</b></p><p>three</p></html>"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-A: 1\r\n\r\n" + body
    head = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://a.example/\r\nWARC-Payload-Digest: sha1:ABC\r\nContent-Length: %d\r\n\r\n"
    records = [head % len(block) + block + b"\r\n\r\n", None, b"", b"junk", b"WARC/1.0\r\nWARC-Type: request\r\n\r\n"]
    rows = warc_derivatives.build_derivatives(spark.createDataFrame([(r,) for r in records], "record binary")).collect()
    assert [(r.warc_type, r.refers_to) for r in rows] == [("metadata", "<urn:uuid:1>"), ("conversion", "<urn:uuid:1>")]
    _, headers, block = warc_derivatives.split_head(bytes(rows[1].record))
    assert block == b"One & two\nthree\r\n\r\n" and warc_derivatives.header(headers, "content-length") == "15"
    assert rows[1].block_digest == warc_derivatives.sha1_digest(b"One & two\nthree")
    assert b"http-x-a: 1\r\nsource-warc-payload-digest: sha1:ABC\r\n" in bytes(rows[0].record)


@pytest.mark.parametrize("at_once", [3, 4096])
def test_top_k_equals_all_inner_products(spark, at_once):
    rng = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in rng.normal(size=8).round(2)]) for i in range(3000)]
    vectors += [(3000 + i, vectors[5][1]) for i in range(20)]
    odd = [(9001, None), (9002, [1.0, None]), (9003, [float("nan")] * 8), (9004, [float("inf")] * 8)]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>").repartition(4)
    terms = maxscore.quantised_vectors(frame)
    rows = maxscore.search_top_k(terms.where("vec_id % 500 = 5 or vec_id = 3001"), terms, queries_at_once=at_once).collect()
    whole = {i: np.floor(np.float32(v).astype(float) * 1024).astype(int) for i, v in vectors}
    for query in {r.query_id for r in rows}:
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:10]
        assert sorted((r.rank, r.vec_id, r.score) for r in rows if r.query_id == query) == [(n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert len(rows) == 8 * 10
    assert maxscore.search_top_k(terms.limit(0), terms).count() == 0


@pytest.mark.parametrize("shift", [0, -30, 30])
def test_search_in_several_runs_keeps_the_best(shift):
    rng = np.random.default_rng(3)
    postings = rng.integers(-20, 20, (900, 40)) + shift
    queries = np.concatenate([rng.integers(-9, 9, (6, 40)), np.zeros((1, 40), np.int64), np.full((1, 40), -5), np.full((1, 40), 5)])
    shard = maxscore.ShardSearch(np.arange(9), queries, 10)
    for start in range(0, 900, 100):
        shard.add(np.arange(start, start + 100), postings[start : start + 100])
    for q, (ids, scores) in enumerate(shard.best):
        best = sorted((-int(queries[q] @ v), i) for i, v in enumerate(postings) if i != q)[:10]
        assert list(zip(-scores, ids)) == best


def plain_hits(words, items, window):
    hit, found = set(), set()
    for name, item in items:
        width = min(window, len(item))
        for i in range(len(item) - width + 1 if item else 0):
            for at in range(len(words) - width + 1):
                if words[at : at + width] == item[i : i + width]:
                    hit |= {*range(at, at + width)}
                    found.add(name)
    return len(hit), sorted(found)


@pytest.mark.parametrize("per_automaton", [10, 10**6])
def test_benchmark_hits_equal_a_plain_search(spark, per_automaton):
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choices("ab", k=n))
    items = [(i, text(rng.choice([2, 5, 9, 12]))) for i in range(6)] + [(90, ""), (91, None), (92, "C,d")]
    texts = [None, "", "x", "A c. D b"] + [text(rng.randint(0, 40)) for _ in range(60)]
    frame = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_benchmark_text(docs_of(spark, texts), frame, window=6, words_per_automaton=per_automaton)
    words = [(str(i), decontaminate.normalised_words(t)) for i, t in items]
    for row in found.collect():
        n, names = plain_hits(decontaminate.normalised_words(row.text), words, 6)
        assert (row.benchmark.n_hit, row.benchmark.item_ids) == (n, names)
    clean = decontaminate.remove_benchmark_spans(found).where("doc_id = 3").first().clean_text
    assert clean == "A  b"


def test_quality_rejects_junk_and_keeps_odd_rows(spark):
    rng = random.Random(2)
    words = "the of and price market trade closed higher after early losses in heavy volume".split()
    good = [" ".join(rng.choices(words, k=40)) for _ in range(300)]
    texts = good + ["###$$$ %%% @@@ QXZ!! " * 10, None, "", "market"]
    ids = spark.range(300).withColumnRenamed("id", "doc_id")
    rows = {r.doc_id: r for r in quality.score_quality(docs_of(spark, texts), ids).collect()}
    assert not rows[300].accepted and all(rows[i].accepted for i in (301, 302, 303))
    # the threshold is the highest of about 60 held-out texts, so about one good text in 60 lies above it
    assert sum(not rows[i].accepted for i in range(300)) <= 3 * 300 / 60
    assert all(r.accepted for r in quality.score_quality(docs_of(spark, texts), ids.limit(0)).collect())


def kneser_ney(texts):
    """Probability of a character after a run of others, from plain counts of these texts."""
    seen = [Counter(("\n" * 3 + t)[i : i + 4] for t in texts for i in range(len(t)))]
    for _ in range(3):
        seen.insert(0, Counter(run[1:] for run in seen[0]))

    def off(size, n):
        times = Counter(seen[size - 1].values())
        return quality.discounts(*(times[k] for k in range(1, 5)))[min(n, 3) - 1]

    def p(run):
        size, counts = len(run), seen[len(run) - 1]
        after = {r: n for r, n in counts.items() if r[:-1] == run[:-1]}
        lower = p(run[1:]) if size > 1 else 1 / (len(seen[0]) + 1)
        if not after:
            return lower
        kept = counts[run] - off(size, counts[run]) if run in counts else 0
        return (kept + sum(off(size, n) for n in after.values()) * lower) / sum(after.values())

    return p


def test_perplexity_is_that_of_the_other_half(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices("ab c漢", weights=[9, 6, 4, 2, 1], k=rng.randint(1, 90))) for _ in range(40)] + ["ab x字", "abab c"]
    docs = docs_of(spark, texts)
    half = {r.doc_id: r.v % 2 for r in docs.select("doc_id", quality._version().alias("v")).collect()}
    models = {h: kneser_ney([texts[i] for i in range(40) if half[i] != h]) for h in (0, 1)}

    def cost(i):
        text = "\n" * 3 + texts[i]
        return -sum(math.log(models[half[i]](text[at : at + 4])) for at in range(len(texts[i])))

    average = sum(map(cost, range(40))) / sum(len(texts[i]) for i in range(40))
    rows = quality.score_quality(docs, spark.range(40).withColumnRenamed("id", "doc_id")).collect()
    assert len(rows) == 42
    for r in rows:
        expected = math.exp((cost(r.doc_id) + quality.AVERAGE_CHARACTERS * average) / (len(r.text) + quality.AVERAGE_CHARACTERS))
        assert math.isclose(r.perplexity, expected, rel_tol=1e-5)


def test_discounts_take_off_less_than_the_count():
    assert quality.discounts(0, 0, 0, 0) == quality.USUAL_DISCOUNTS
    one, two, more = quality.discounts(1000, 400, 220, 140)
    assert 0 < one < two < more < 3


def test_long_chunks_take_little_memory():
    texts = ["".join(random.Random(i).choices("abcde \n", k=50_000)) for i in range(60)]
    chunk = pa.table({"chunk": [0] * 60, "half": pa.array([0] * 60, pa.int32()), "text": texts})
    tracemalloc.start()
    assert quality.chunk_runs(chunk).num_rows > 7**4
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20_000_000


def test_each_language_has_its_own_threshold(spark):
    rows = [(i, f"market price {i}", "en") for i in range(20)] + [(20, "цена рынка", "ru"), (21, "рынок", "ru"), (22, "prix", "fr"), (23, "prix", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in quality.score_quality(docs, spark.range(22).withColumnRenamed("id", "doc_id")).collect()}
    highest = lambda ids: max(found[i].perplexity for i in ids)
    assert found[0].threshold == highest(range(20)) < found[20].threshold == highest((20, 21))
    assert found[22].threshold == found[23].threshold == highest(range(22))


def test_quality_tells_scrambled_text_in_any_script(spark):
    # invented text, and the same letters in another order
    rng = random.Random(5)
    words = "рынок цена торги закрылись выше после ранних потерь при большом объёме".split()
    good = [" ".join(rng.choices(words, k=40)) for _ in range(100)]
    scrambled = " ".join("".join(rng.sample(w, len(w))) for w in good[0].split())
    ids = spark.range(99).withColumnRenamed("id", "doc_id")
    rows = {r.doc_id: r for r in quality.score_quality(docs_of(spark, [*good, scrambled]), ids).collect()}
    assert rows[99].accepted and not rows[100].accepted


def test_toxicity_on_held_out_documents(spark):
    # invented insults in invented text
    rng = random.Random(4)
    words = "price market trade closed higher early losses heavy volume".split()
    rows = []
    for i in range(900):
        toxic = i % 4 == 0
        rows.append((i, " ".join(rng.choices(words, k=30) + rng.choices(["blarg", "snork"], k=3 * toxic)), int(toxic)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.ToxicityModel(frame.where("doc_id % 3 <> 0"))
    scores = {r.doc_id: r.score for r in model.score(frame.unionByName(spark.createDataFrame([(-1, None, 0), (-2, "", 0)], frame.schema))).collect()}
    assert all((scores[i] >= 0.7) == bool(label) for i, _, label in rows if i % 3 == 0)
    assert scores[-1] == scores[-2] < 0.7
    assert toxicity.ToxicityModel(frame.limit(0)).score(frame).where("score <> 0").count() == 0
