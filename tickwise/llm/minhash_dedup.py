"""Near-duplicate documents by the word shingles that they share.

Each document's shingle set is sketched by the smallest value under each of 64
hash functions. An inverted index lists the documents under the coordinates
that they have in a few of these functions. Documents meet in its lists, and
those whose sketches agree often enough form a candidate group. Groups are then
compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.cells import meeting_cells
from tickwise.llm.components import connected_components
from tickwise.llm.joins import id_side
from tickwise.session import materialize

SHINGLE_WORDS = 3
SIMILAR_PERCENT = 85
COORDINATES = 64
POSTED = 16
MISSED = 1e-6
RANK_CELLS = 1 << 16
LIST_ROWS = 50_000
GROUP_SHINGLES = 4_000_000
MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def text_shingles(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the different runs of ``width`` words in a text.

    Words are split at ASCII white space and A-Z become lower case. A text of
    fewer words is one run; one without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = max(1, len(words) - width + 1) if words else 0
    mixed = np.zeros(runs, np.uint64)
    for k in range(min(width, len(words))):
        mixed = (mixed + hashes[k : k + runs]) * MIX[0]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed * MIX[1])


@lru_cache(maxsize=1)
def _factors() -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(str(k)) | 1 for k in range(COORDINATES)], np.uint64)[:, None]


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each hash function. Two sets agree in as large a share as they are similar."""
    smallest = np.full(COORDINATES, ~np.uint64(0))
    for start in range(0, len(shingles), 4096):
        smallest = np.minimum(smallest, (shingles[start : start + 4096] * _factors()).min(axis=1))
    return smallest


def least_matches(coordinates: int, percent: int, missed: float = MISSED) -> int:
    """In how many coordinates similar sets agree, but for a share ``missed`` of them."""
    p, below = percent / 100, 0.0
    for matches in range(coordinates + 1):
        below += comb(coordinates, matches) * p**matches * (1 - p) ** (coordinates - matches)
        if below > missed:
            return matches
    return coordinates


def sketch_documents(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, set size ``n``, ``digest`` of the set, its ``posted`` coordinates and one byte of each as ``signs``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.arange(POSTED, dtype=np.uint64) << np.uint64(56)
        for batch in batches:
            sizes, digests, posted, signs = [], [], [], []
            for text in batch["text"]:
                shingles = text_shingles(text.as_py(), width)
                found = sketch(shingles)
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                posted.append((found[:POSTED] >> np.uint64(8) | place).view(np.int64))
                signs.append(found.astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(posted, pa.list_(pa.int64())), pa.array(signs, pa.binary())],
                ["doc_id", "n", "digest", "posted", "signs"],
            )

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {doc_id}, n long, digest binary, posted array<long>, signs binary")


def postings(sets: DataFrame, percent: int) -> DataFrame:
    """List every set under its rarest coordinates: ``coordinate``, ``node``, ``n`` and ``signs``.

    Similar sets agree in some number m of the posted coordinates at least. Of
    each set, all but m - 1 are listed, so two similar sets share a list
    whichever are left out. The most common ones are, as far as hashed counts
    tell, which keeps shared passages from filling long lists.
    """
    listed = POSTED - least_matches(POSTED, percent) + 1
    counts = sets.select(F.explode(F.transform("posted", lambda c: F.pmod(c, F.lit(RANK_CELLS)))).alias("cell")).groupBy("cell").count().collect()
    common = np.zeros(RANK_CELLS, np.int64)
    for cell, n in counts:
        common[cell] = n
    sent = sets.sparkSession.sparkContext.broadcast(common)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            posted = batch["posted"].flatten().to_numpy().reshape(batch.num_rows, POSTED)
            rarest = np.argsort(sent.value[posted % RANK_CELLS], axis=1, kind="stable")[:, :listed]
            rows = pa.array(np.repeat(np.arange(batch.num_rows), listed))
            yield pa.RecordBatch.from_arrays([pa.array(np.take_along_axis(posted, rarest, axis=1).ravel()), *(batch[c].take(rows) for c in ("node", "n", "signs"))], ["coordinate", "node", "n", "signs"])

    node = sets.schema["node"].dataType.simpleString()
    return sets.select("node", "n", "posted", "signs").mapInArrow(post, f"coordinate long, node {node}, n long, signs binary")


def spanning_links(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> tuple[list[int], list[np.ndarray]]:
    """Links that connect the same members as all links do, found without comparing all pairs.

    ``near(i, others)`` tells which ``others`` are linked with member i. Once a
    member is reached, nothing is compared with it again but what is not.
    """
    left, sources, found = np.arange(size), [], []
    while len(left) > 1:
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            member = reached.pop()
            linked = near(member, left)
            if linked.any():
                sources.append(member)
                found.append(left[linked])
                reached += left[linked].tolist()
                left = left[~linked]
    return sources, found


def _edges(nodes: pa.Array | pa.ChunkedArray, sources: list[int], found: list[np.ndarray]) -> list[pa.Array]:
    at = np.repeat(np.array(sources, np.int64), [len(x) for x in found])
    to = np.concatenate(found) if found else np.empty(0, np.int64)
    return [nodes.take(pa.array(at)), nodes.take(pa.array(to))]


def candidate_links(lists: DataFrame, percent: int) -> DataFrame:
    """Edges (``src``, ``dst``) between sets that share a list and agree in enough of all coordinates."""
    least = least_matches(COORDINATES, percent)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_lists(batches):
            cells, n = rows["cell"].to_numpy(), rows["n"].to_numpy()
            signs = np.frombuffer(b"".join(rows["signs"].to_pylist()), np.uint8).reshape(-1, COORDINATES)
            starts = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]]))
            sources, found = [], []
            for start, end in zip(starts, [*starts[1:], len(cells)]):
                if end - start < 2:
                    continue
                own, sizes = signs[start:end], n[start:end]

                def near(i: int, others: np.ndarray) -> np.ndarray:
                    # lists go by size: skip the sets that are too small or too large
                    low, high = np.searchsorted(sizes[others], [-(-percent * sizes[i] // 100), 100 * sizes[i] // percent + 1])
                    linked = np.zeros(len(others), bool)
                    linked[low:high] = np.count_nonzero(own[others[low:high]] == own[i], axis=1) >= least
                    return linked

                a, b = spanning_links(end - start, near)
                sources += [x + start for x in a]
                found += [x + start for x in b]
            yield pa.RecordBatch.from_arrays([x.combine_chunks() if isinstance(x, pa.ChunkedArray) else x for x in _edges(rows["node"], sources, found)], ["src", "dst"])

    node = lists.schema["node"].dataType.simpleString()
    dealt = meeting_cells(lists, "coordinate", "node", LIST_ROWS).select("cell", "node", "n", "signs")
    return dealt.repartition("cell").sortWithinPartitions("cell", "n").mapInArrow(link, f"src {node}, dst {node}").distinct()


def whole_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows in order of ``cell``, cut only between cells."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cells = batch["cell"].to_numpy()
        if kept and kept[-1]["cell"][-1].as_py() != cells[0]:
            yield pa.Table.from_batches(kept)
            kept = []
        cut = int(np.searchsorted(cells, cells[-1]))
        if cut:
            yield pa.Table.from_batches([*kept, batch.slice(0, cut)])
            kept = []
        kept.append(batch.slice(cut))
    if kept:
        yield pa.Table.from_batches(kept)


def exact_links(group: pa.Table, percent: int) -> tuple[list[int], list[np.ndarray]]:
    """Links between the members of a group whose ``shingles`` are similar, counted on the full sets."""
    sizes = group["n"].to_numpy()
    values = np.frombuffer(b"".join(group["shingles"].to_pylist()), np.uint64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(values, kind="stable")
    holders, new = owner[order], np.concatenate([[True], np.diff(values[order]) != 0])
    starts = np.flatnonzero(new)
    lengths = np.diff(np.append(starts, len(values)))
    of = np.empty(len(values), np.int64)
    of[order] = np.cumsum(new) - 1
    ends = np.cumsum(sizes)

    def near(i: int, others: np.ndarray) -> np.ndarray:
        lists = of[ends[i] - sizes[i] : ends[i]]
        n = lengths[lists]
        at = np.arange(n.sum()) + np.repeat(starts[lists] - (np.cumsum(n) - n), n)
        shared = np.bincount(holders[at], minlength=len(sizes))[others]
        return 100 * shared >= percent * (sizes[i] + sizes[others] - shared)

    return spanning_links(len(sizes), near)


def confirmed_links(docs: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Edges between the sets of each candidate group that are similar.

    ``members`` has the ``doc_id`` of each set's first document, its size ``n``
    and ``part``, the group. Their texts are read again, so that sets of
    documents without a candidate are never stored or shuffled.
    """
    node = docs.schema["doc_id"].dataType.simpleString()

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                rows = batch.slice(start, 200)
                sets = [text_shingles(text.as_py(), width) for text in rows["text"]]
                yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["part"], pa.array([len(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "part", "n", "shingles"])

    def link(group: pa.Table) -> pa.Table:
        return pa.table(_edges(group["node"], *exact_links(group, percent)), ["src", "dst"])

    cells = meeting_cells(members.withColumn("key", F.xxhash64("part")), "key", "doc_id", GROUP_SHINGLES, F.col("n"))
    cells = id_side(cells.select("doc_id", F.col("cell").alias("part")))
    sets = docs.select("doc_id", "text").join(cells, "doc_id").mapInArrow(shingle, f"node {node}, part long, n long, shingles binary")
    return sets.groupBy("part").applyInArrow(link, f"src {node}, dst {node}")


def similar_groups(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Label every document with its group of near duplicates.

    Two documents are linked if they share at least ``percent`` of the
    different ``width``-word shingles that either has. Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id that links reach) and
    ``kept`` (whether that is the document's own id), one row per input row.

    Documents with equal sets are one node, however many there are. Null and
    empty texts have no shingles and are linked with nothing. Ids are taken to
    be unique; texts that share an id may end up in one group. A row without an
    id has the group of its text, if another document has that text, and isn't
    kept then. Other columns aren't read.

    Two sets at the limit are missed with a probability of about one in a
    million; no other link is missed, and none is made up.
    """
    sketches = materialize(sketch_documents(docs, width))
    named = sketches.where("n > 0 and doc_id is not null")
    sets = materialize(named.groupBy("digest").agg(F.min("doc_id").alias("node"), *(F.first(c).alias(c) for c in ("n", "posted", "signs"))))
    candidates = connected_components(candidate_links(postings(sets, percent), percent))
    # each group's smallest node has no row of its own there
    groups = candidates.union(candidates.select(F.col("component").alias("node"), "component").distinct()).toDF("doc_id", "part")
    members = materialize(groups.join(sets.select(F.col("node").alias("doc_id"), "n"), "doc_id"))
    linked = connected_components(confirmed_links(docs, members, width, percent))
    labelled = sets.select("digest", "node").join(linked, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    found = sketches.select("doc_id", "n", "digest").join(labelled, "digest", "left")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return similar_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
