"""Draw documents that resemble a target text, by importance weights of hashed word features.

A document's feature counts in 10,000 buckets are stored as bit planes: plane i
holds bit i of every count. The buckets' gains are bit planes too. The weight is
then a sum of powers of two times the number of bits that two planes share,
which is exact and needs no multiplication per bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.decontaminate import normalised_words
from tickwise.operators.calendar import global_positions
from tickwise.session import materialize

BUCKETS = 10_000
MIN_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7


def feature_counts(text: str | None) -> np.ndarray:
    """How many words and pairs of neighbouring words of the whole text fall in each bucket."""
    words = normalised_words(text)
    single = list(map(crc32, words))
    # a checksum can be carried on over the next word
    pairs = map(crc32, [b" " + w for w in words[1:]], single)
    hashes = np.concatenate([np.array(single, np.uint32), np.fromiter(pairs, np.uint32, max(0, len(words) - 1))])
    return np.bincount(hashes % BUCKETS, minlength=BUCKETS)


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """The lowest ``planes`` bits of each value, one packed row per bit."""
    bits = (values >> np.arange(planes)[:, None]) & 1
    return np.packbits(np.pad(bits.astype(np.uint8), ((0, 0), (0, -len(values) % 64))), axis=1).view(np.uint64)


class GainPlanes:
    """The gains of all buckets as bit planes; the highest plane counts as negative."""

    def __init__(self, gains: np.ndarray):
        size = int(np.abs(gains).max()).bit_length() + 1
        self.planes = bit_planes(gains, size)
        self.worth = 1 << np.arange(size)
        self.worth[-1] *= -1

    def weight(self, counts: np.ndarray) -> int:
        """The mean gain of the features in ``counts``, rounded down; 0 without features."""
        features = int(counts.sum())
        if not features:
            return 0
        planes = bit_planes(counts, int(counts.max()).bit_length())
        shared = np.bitwise_count(planes[:, None] & self.planes).sum(axis=2, dtype=np.int64)
        return int((1 << np.arange(len(planes))) @ shared @ self.worth) // features


def bucket_totals(texts: DataFrame) -> np.ndarray:
    """Features of all texts in each bucket, summed in the tasks first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += feature_counts(text.as_py())
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    sums = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    total = np.zeros(BUCKETS, np.int64)
    for bucket, n in sums:
        total[bucket] = n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much more common each bucket is in the target: 1,000 times the log ratio, rounded down."""
    s_all, t_all = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(source.tolist(), target.tolist())])


def weigh_documents(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_features`` and ``weight`` of every document."""
    sent = docs.sparkSession.sparkContext.broadcast(GainPlanes(gains))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = sent.value
        for batch in batches:
            rows = [(int(c.sum()), planes.weight(c)) for c in (feature_counts(t.as_py()) for t in batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([n for n, _ in rows], pa.int64()), pa.array([w for _, w in rows], pa.int64())], ["doc_id", "n_features", "weight"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {doc_id}, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents without replacement, those like ``target`` more likely.

    Returns every document's ``doc_id``, ``n_features``, ``weight``, ``score``
    and ``rank``; documents that weren't drawn have no rank. Only documents of
    ``min_words`` or more words can be drawn. The score adds random noise to
    the weight (Gumbel noise from a hash of ``seed`` and id), so that the
    highest scores are a weighted random sample which a rerun repeats.

    Null and empty texts have no features and weight 0. Equal scores go to the
    smaller id. Rows that repeat an id are ranked one by one, and a null id is
    hashed as an empty one. Other columns aren't read, and an empty table
    gives no rows.
    """
    gains = bucket_gains(bucket_totals(docs), bucket_totals(target))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(key.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))
    scored = materialize(weigh_documents(docs, gains).withColumn("score", F.col("weight") + noise))
    # n words have n - 1 neighbouring pairs
    able = F.col("n_features") >= 2 * min_words - 1
    drawn = scored.where(able).count() * percent // 100
    placed = global_positions(scored.where(able), [F.desc("score"), F.asc("doc_id"), F.asc("n_features"), F.asc("weight")])
    ranked = placed.withColumn("rank", F.when(F.col("position") < drawn, F.col("position") + 1)).drop("position")
    return ranked.unionByName(scored.where(~able).withColumn("rank", F.lit(None).cast("long"))).select("doc_id", "n_features", "weight", "score", "rank")


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quarter of the documents, drawn for their likeness to the benchmark's texts."""
    return resample(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
