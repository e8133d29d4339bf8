"""Exact top-k search by inner product with the MaxScore method.

Each vector component is a query term with a posting for every vector. Terms
whose score bounds cannot lift a vector into the current top k, even taken
together, are non-essential: they are looked up only for the vectors that
still compete after the essential terms. Each task searches its shard of the
vectors for a whole block of queries; the shards' winners are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.session import job_folder

SCALE = 1024
TOP_K = 10
QUERIES_AT_ONCE = 4096
EXACT_FLOAT = 2**53
NO_SCORE = np.iinfo(np.int64).min


def quantised_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``terms``: each component as the whole number below ``scale`` times it.

    Vectors that are null or hold a null, infinite or NaN component are left
    out, as are rows without an id.
    """
    usable = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    terms = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return vectors.where(F.coalesce(usable, F.lit(False))).select(F.col("vec_id").cast("long").alias("vec_id"), terms.alias("terms"))


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """The rows as one matrix of ``width`` columns; shorter vectors lack the last terms."""
    sizes = np.diff(lists.offsets.to_numpy())
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    if len(sizes) and (sizes == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(sizes), width), np.int64)
    rows, at = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inside = at < width
    out[rows[inside], at[inside]] = flat[inside]
    return out


class ShardSearch:
    """Keeps the k best vectors of a shard for each query of a block."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in ids]

    def add(self, ids: np.ndarray, postings: np.ndarray) -> None:
        """Search one run of postings, all terms of ``ids``, for every query."""
        if not len(ids):
            return
        largest = max(1, int(np.abs(postings.astype(np.float64)).max())) * max(1, int(np.abs(self.queries.astype(np.float64)).max()))
        if largest * max(1, postings.shape[1]) < EXACT_FLOAT:
            postings, queries = postings.astype(np.float64), self.queries.astype(np.float64)
        else:
            queries = self.queries
        high, low = postings.max(axis=0), postings.min(axis=0)
        for q, query in enumerate(queries):
            bounds = np.maximum(query * high, query * low)
            found, scores = self._competitive(postings, query, bounds, self._to_beat(q))
            self._keep(q, ids[found], scores)

    def _to_beat(self, q: int) -> int:
        scores = self.best[q][1]
        return int(scores[-1]) if len(scores) == self.k else NO_SCORE

    @staticmethod
    def _competitive(postings: np.ndarray, query: np.ndarray, bounds: np.ndarray, to_beat: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows that reach ``to_beat``, with their full scores."""
        rows = np.arange(len(postings))
        if to_beat == NO_SCORE:
            return rows, postings @ query
        order = np.argsort(-bounds, kind="stable")
        # what the terms from each place on can still add
        rest = np.concatenate([np.cumsum(bounds[order][::-1])[::-1], [0]])
        # bounds can be negative, so look for the first place from which no vector gets there
        hopeless = np.flatnonzero(rest < to_beat)
        essential = min(len(order), max(int(hopeless[0]) if len(hopeless) else len(order), len(order) // 4))
        scores = postings[:, order[:essential]] @ query[order[:essential]]
        at = essential
        while True:
            alive = scores + rest[at] >= to_beat
            rows, scores = rows[alive], scores[alive]
            if at == len(order) or not len(rows):
                return rows, scores
            probe = order[at : at + 16]
            scores = scores + postings[np.ix_(rows, probe)] @ query[probe]
            at += len(probe)

    def _keep(self, q: int, ids: np.ndarray, scores: np.ndarray) -> None:
        other = ids != self.ids[q]
        ids = np.concatenate([self.best[q][0], ids[other]])
        scores = np.concatenate([self.best[q][1], scores[other].astype(np.int64)])
        if len(ids) > 8 * self.k:
            least = np.partition(scores, len(scores) - self.k)[len(scores) - self.k]
            ids, scores = ids[scores >= least], scores[scores >= least]
        order = np.lexsort((ids, -scores))[: self.k]
        self.best[q] = ids[order], scores[order]

    def winners(self) -> pa.RecordBatch:
        counts = [len(ids) for ids, _ in self.best]
        columns = [np.repeat(self.ids, counts), *(np.concatenate([b[i] for b in self.best]) for i in (0, 1))]
        return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["query_id", "vec_id", "score"])


def search_top_k(queries: DataFrame, vectors: DataFrame, k: int = TOP_K, queries_at_once: int = QUERIES_AT_ONCE) -> DataFrame:
    """The ``k`` vectors of highest inner product with each query, ties to the smaller id.

    Both tables come from ``quantised_vectors``. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; a query's own id is no
    candidate, and a query with fewer candidates has fewer rows. Vectors of
    different lengths are compared over the components that both have. Scores
    are 64-bit integers. Ids are taken to be unique; a repeated id may take
    several ranks.

    Queries run in blocks of ``queries_at_once``, so each broadcast has a
    fixed size; every block searches the whole vector table, and its winners
    are written to the shared folder before the next block starts.
    """
    spark = vectors.sparkSession
    folder = job_folder(spark, "top-k-search")
    rows = queries.select("vec_id", "terms").toLocalIterator()
    schema = "query_id long, vec_id long, score long"
    spark.createDataFrame([], schema).write.parquet(f"{folder}/block=0")
    number = 0
    while block := list(islice(rows, queries_at_once)):
        number += 1
        sent = spark.sparkContext.broadcast((np.array([r.vec_id for r in block]), _matrix(pa.array([r.terms for r in block], pa.list_(pa.int64())), max(len(r.terms) for r in block))))
        vectors.select("vec_id", "terms").mapInArrow(_searcher(sent, k), schema).write.parquet(f"{folder}/block={number}")
        sent.unpersist()
    found = spark.read.schema(f"{schema}, block int").parquet(folder)
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _searcher(sent, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries = sent.value
        shard = ShardSearch(ids, queries, k)
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                part = batch.slice(start, 2048)
                shard.add(part["vec_id"].to_numpy(), _matrix(part["terms"], queries.shape[1]))
        yield shard.winners()

    return search


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten embeddings most similar to each embedding whose id is a multiple of 100."""
    vectors = quantised_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return search_top_k(vectors.where("vec_id % 100 = 0"), vectors)
