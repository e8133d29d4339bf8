"""Quality filter: perplexity under a Kneser-Ney model of the characters of trusted text.

The model is interpolated over runs of one to four characters, with three
discounts for each length. It grows with the trusted text, so it stays a table.
Documents are dealt into chunks, and each chunk's different runs are joined
with the table. There are two such models, each of one half of the trusted
documents, and no document is scored by the half that it belongs to.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.joins import id_side
from tickwise.session import materialize

ORDER = 4
QUANTILE = 0.999
AVERAGE_CHARACTERS = 100
CHUNK_CHARACTERS = 1 << 24
CHARACTERS_AT_ONCE = 1 << 18
USUAL_DISCOUNTS = (0.5, 1.0, 1.5)


def text_runs(text: str | None) -> np.ndarray:
    """The run of ``ORDER`` characters that ends at each character, 16 bits each, the last one lowest.

    The text begins after line ends. Characters beyond 16 bits share the codes
    of the private-use area, and 0 means that a run has no further character.
    """
    if not text:
        return np.empty(0, np.uint64)
    codes = np.frombuffer(("\n" * (ORDER - 1) + text).encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    codes[codes == 0] = 32
    far = codes > 0xFFFF
    codes[far] = 0xE000 + codes[far] % 6400
    size = len(codes) - ORDER + 1
    return sum(codes[ORDER - 1 - k : ORDER - 1 - k + size] << np.uint64(16 * k) for k in range(ORDER))


def shorter(runs: np.ndarray, size: int) -> np.ndarray:
    """The last ``size`` characters of each run."""
    return runs & np.uint64((1 << 16 * size) - 1)


def text_batches(texts: pa.Array, characters: int = CHARACTERS_AT_ONCE) -> Iterator[np.ndarray]:
    """The runs of all texts, some texts at a time so that memory doesn't grow with the batch."""
    found, n = [], 0
    for text in texts:
        found.append(text_runs(text.as_py()))
        n += len(found[-1])
        if n >= characters:
            yield np.concatenate(found)
            found, n = [], 0
    if n:
        yield np.concatenate(found)


def numbered_batches(texts: dict[int, pa.StringScalar], characters: int = CHARACTERS_AT_ONCE) -> Iterator[tuple[list[int], list[int], np.ndarray]]:
    """Keys of some texts at a time, where each text starts, and the runs of them all."""
    keys, starts, found, n = [], [], [], 0
    for key, text in texts.items():
        keys.append(key)
        starts.append(n)
        found.append(text_runs(text.as_py()))
        n += len(found[-1])
        if n >= characters:
            yield keys, starts, np.concatenate(found)
            keys, starts, found, n = [], [], [], 0
    if n:
        yield keys, starts, np.concatenate(found)


def _version() -> Column:
    return F.xxhash64("doc_id", "text").alias("_version")


def count_runs(trusted: DataFrame) -> DataFrame:
    """How often (``n``) each ``run`` of ``ORDER`` characters occurs in the trusted text of each ``half``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            halves = batch["half"].to_numpy()
            for half in np.unique(halves):
                for runs in text_batches(batch["text"].filter(pa.array(halves == half))):
                    different, n = np.unique(runs, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), half, np.int32)), pa.array(different.view(np.int64)), pa.array(n)], ["half", "run", "n"])

    return trusted.select("half", "text").mapInArrow(count, "half int, run long, n long").groupBy("half", "run").agg(F.sum("n").alias("n"))


def discounts(ones: int, twos: int, threes: int, fours: int) -> tuple[float, float, float]:
    """What is taken off runs seen once, twice and more often, from how many runs were seen one to four times."""
    if not all((ones, twos, threes, fours)):
        return USUAL_DISCOUNTS
    y = ones / (ones + 2 * twos)
    found = (1 - 2 * y * twos / ones, 2 - 3 * y * threes / twos, 3 - 4 * y * fours / threes)
    return found if all(0 < d < n for n, d in enumerate(found, 1)) else USUAL_DISCOUNTS


def character_model(trusted: DataFrame) -> tuple[DataFrame, dict[int, tuple[float, float]]]:
    """The model of each ``half`` as one row per ``run``, and its probability of an unseen and weight of any character.

    ``kept`` is the run's count less its discount, ``total`` the count of all
    runs that go on from it by a character, and ``spare`` what was taken off
    these. Only the longest runs are counted as they occur. A shorter one
    counts the different characters that stand before it.
    """
    levels = [materialize(count_runs(trusted))]
    for size in range(ORDER - 1, 0, -1):
        ending = F.col("run").bitwiseAND((1 << 16 * size) - 1)
        levels.append(levels[-1].groupBy("half", ending.alias("run")).agg(F.count("*").alias("n")))
    parts, ground = [], {}
    for size, level in zip(range(ORDER, 0, -1), levels):
        seen = {r.half: r for r in level.groupBy("half").agg(*[F.count(F.when(F.col("n") == k, 1)).alias(f"n{k}") for k in range(1, 5)], F.sum("n").alias("total"), F.count("*").alias("runs")).collect()}
        off = F.lit(0.0)
        for half, r in seen.items():
            one, two, more = discounts(r.n1, r.n2, r.n3, r.n4)
            off = F.when(F.col("half") == half, F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)).otherwise(off)
            if size == 1:
                spare = one * r.n1 + two * r.n2 + more * (r.runs - r.n1 - r.n2)
                ground[half] = (spare / r.total / (r.runs + 1), 1 / r.total)
        counted = level.select("half", "run", (F.col("n") - off).alias("kept"), "n", off.alias("off"))
        parts.append(counted.select("half", "run", "kept", F.lit(0.0).alias("total"), F.lit(0.0).alias("spare")))
        if size > 1:
            begun = counted.groupBy("half", F.shiftrightunsigned("run", 16).alias("run")).agg(F.sum("n").cast("double").alias("total"), F.sum("off").alias("spare"))
            parts.append(begun.select("half", "run", F.lit(0.0).alias("kept"), "total", "spare"))
    both = reduce(DataFrame.unionByName, parts).groupBy("half", "run").agg(*[F.sum(c).cast("float").alias(c) for c in ("kept", "total", "spare")])
    return both, ground


def chunk_runs(chunk: pa.Table) -> pa.Table:
    """The different runs, of all lengths, in the texts of a chunk."""
    found = np.empty(0, np.uint64)
    for runs in text_batches(chunk["text"]):
        found = pd.unique(np.concatenate([found, runs]))
    starts = [sum(10 << 16 * k for k in range(size)) for size in range(1, ORDER)]  # the line ends before each text
    found = pd.unique(np.concatenate([found, np.array(starts, np.uint64), *(pd.unique(shorter(found, size)) for size in range(1, ORDER))]))
    first = {c: chunk[c][0].as_py() for c in ("chunk", "half")}
    return pa.table({"chunk": pa.array(np.full(len(found), first["chunk"])), "half": pa.array(np.full(len(found), first["half"], np.int32)), "run": pa.array(found.view(np.int64))})


def log_probabilities(runs: np.ndarray, model: pd.DataFrame, unseen: float, weight: float) -> np.ndarray:
    """Of each character after those before it; ``model`` has the rows of a half, by ``run``."""
    kept, total, spare = (np.append(model[c].to_numpy(float), 0.0) for c in ("kept", "total", "spare"))
    find = lambda x: model.index.get_indexer(x.view(np.int64))
    p = kept[find(shorter(runs, 1))] * weight + unseen
    for size in range(2, ORDER + 1):
        run = shorter(runs, size)
        before = find(run >> np.uint64(16))
        n = total[before]
        p = np.where(n > 0, (kept[find(run)] + spare[before] * p) / np.maximum(n, 1), p)
    return np.log(p)


def text_surprise(texts: DataFrame) -> DataFrame:
    """``surprise`` (negative log-probability) and ``characters`` of every different text, by ``_version``."""
    half = F.pmod("_version", F.lit(2)).cast("int")
    model, ground = character_model(texts.where("trusted").withColumn("half", half))

    def score(chunk: pa.Table, rows: pa.Table) -> pa.Table:
        known = rows.select(["run", "kept", "total", "spare"]).to_pandas().set_index("run")
        found: dict[int, list[float]] = {}
        if (half := chunk["half"][0].as_py()) in ground:
            different = {v: text for v, text in zip(chunk["_version"].to_pylist(), chunk["text"]) if text.as_py()}
            for versions, starts, runs in numbered_batches(different):
                # most runs repeat: their probability is worked out once a batch
                codes, once = pd.factorize(runs)
                surprise = np.add.reduceat(-log_probabilities(once, known, *ground[half])[codes], starts)
                for version, x, n in zip(versions, surprise.tolist(), np.diff([*starts, len(runs)]).tolist()):
                    found[version] = [x, n]
        return pa.table({"_version": pa.array(list(found), pa.int64()), "surprise": pa.array([x for x, _ in found.values()], pa.float64()), "characters": pa.array([n for _, n in found.values()], pa.int64())})

    characters = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    chunks = 2 * (characters // (2 * CHUNK_CHARACTERS) + 1)
    # the other half's model scores a text; a chunk's texts all have the same one
    dealt = texts.select(F.pmod("_version", F.lit(chunks)).alias("chunk"), (1 - half).alias("half"), "_version", "text")
    runs = dealt.groupBy("chunk").applyInArrow(chunk_runs, "chunk long, half int, run long")
    found = runs.join(model, ["half", "run"]).select("chunk", "run", "kept", "total", "spare")
    return dealt.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(score, "_version long, surprise double, characters long")


def score_quality(docs: DataFrame, trusted_ids: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """Add ``perplexity``, its language's ``threshold`` and ``accepted`` to every document.

    ``trusted_ids`` holds the ``doc_id`` of documents known to be good. All of
    them train a model, but none the one that scores it. The ``quantile`` of
    their perplexities is each language's threshold. Documents without a
    language, or in one without trusted documents, have the threshold of all.
    Columns of these names in the input are replaced; all others are kept.

    Perplexity is per character. Each text counts as followed by
    ``AVERAGE_CHARACTERS`` of the trusted texts' mean surprise, so that a text
    of a few words needs more than one odd word to stand out. An empty document
    has none and is accepted, as is any document where there is no trusted text.
    """
    known = id_side(trusted_ids.select("doc_id").distinct()).withColumn("trusted", F.lit(True))
    texts = docs.select("doc_id", "text", "lang", _version()).join(known, "doc_id", "left").withColumn("trusted", F.col("trusted").isNotNull())
    scores = materialize(text_surprise(texts))
    trusted = materialize(texts.where("trusted").select("_version", "lang").join(scores, "_version"))
    average = trusted.agg(F.sum("surprise") / F.sum("characters")).first()[0] or 0.0
    perplexity = F.exp((F.col("surprise") + AVERAGE_CHARACTERS * average) / (F.col("characters") + AVERAGE_CHARACTERS)).alias("perplexity")
    # one row for each language with trusted documents, and one for all together
    limits = trusted.select("lang", perplexity).rollup("lang").agg(F.percentile_approx("perplexity", quantile, 10_000).alias("limit"), F.grouping("lang").alias("all"))
    limits = limits.where((F.col("all") == 1) | F.col("lang").isNotNull()).collect()
    threshold = F.lit(next((r.limit for r in limits if r["all"]), None)).cast("double")
    if by_language := [F.lit(x) for r in limits if not r["all"] for x in (r.lang, r.limit)]:
        threshold = F.coalesce(F.element_at(F.create_map(*by_language), F.col("lang")), threshold)
    found = id_side(scores.select("_version", perplexity))
    scored = docs.drop("perplexity").withColumn("_version", _version()).join(found, "_version", "left").drop("_version").withColumn("threshold", threshold)
    return scored.withColumn("accepted", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)))


def trusted_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ids of the documents that reviewers marked as good."""
    return spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1").select("doc_id")


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality filter accepts, unchanged."""
    return score_quality(docs, trusted_ids(spark, sf_dir)).where("accepted").select(docs.columns)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Perplexity of every document and whether its language's threshold accepts it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    return score_quality(docs, trusted_ids(spark, sf_dir)).select("doc_id", "lang", "perplexity", "threshold", "accepted")
