"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are embedded by their bit counts per two-bit segment. Two
fingerprints that differ in few bits also have counts that are close in
Manhattan distance, and so have equal counts in most groups of segments. Those
groups are the cells of a grid: candidates meet in a cell, the Manhattan
distance rules most of them out, and the fingerprints themselves decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.components import connected_components
from tickwise.llm.joins import id_side
from tickwise.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
HASHES_AT_ONCE = 50_000
LOW_BITS = np.uint64(0x5555555555555555)


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    Words are split at ASCII white space and A-Z become lower case. A text of
    fewer words than a shingle is one shingle; a text without words gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width))))
    ones, total = np.zeros(64, np.int64), len(words) - width + 1
    while hashes := [xxhash.xxh64_intdigest(s, SEED) for s in islice(shingles, HASHES_AT_ONCE)]:
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [text_fingerprint(text.as_py(), shingle_words) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(hashed, f"doc_id {doc_id}, fingerprint long")


def segment_counts(prints: np.ndarray) -> np.ndarray:
    """Bit counts of the 32 two-bit segments, each written as that many ones.

    Written so, the Manhattan distance of two count vectors is the number of
    bits in which they differ.
    """
    high, low = (prints >> np.uint64(1)) & LOW_BITS, prints & LOW_BITS
    return (high | low) | ((high & low) << np.uint64(1))


def grid_masks(max_bits: int, groups: int) -> list[int]:
    """Bit masks of the segment groups that make up one cell address each.

    The segments form ``groups`` groups. Counts within Manhattan distance
    ``max_bits`` differ in at most that many groups, so at least
    ``groups - max_bits`` groups agree, and one of the masks covers them.
    """
    if groups <= max_bits:
        raise ValueError("the grid needs more segment groups than bits that may differ")
    masks = [sum(3 << (2 * s) for s in range(g, 32, groups)) for g in range(groups)]
    return [sum(chosen) for chosen in combinations(masks, groups - max_bits)]


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, groups: int = 5) -> DataFrame:
    """Edges that connect all fingerprints within ``max_bits`` bits of each other.

    ``prints`` holds distinct values in ``fingerprint``. The edges (``src``,
    ``dst``) connect the same groups as the set of all links does, but each
    cell gives at most one edge per member: the one to the first member of
    its group. More ``groups`` make finer cells, for larger tables.
    """
    masks = grid_masks(max_bits, groups)

    def addressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy(zero_copy_only=False)
            counts = segment_counts(values.view(np.uint64))
            for i, mask in enumerate(masks):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), i, np.int32)), pa.array((counts & np.uint64(mask)).view(np.int64)), pa.array(values)], ["grid", "cell", "fingerprint"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grid, cell, values in _whole_cells(batches):
            src, dst = _links_within(grid, cell, values, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(src.view(np.int64)), pa.array(dst.view(np.int64))], ["src", "dst"])

    cells = prints.select("fingerprint").mapInArrow(addressed, "grid int, cell long, fingerprint long")
    return cells.repartition("grid", "cell").sortWithinPartitions("grid", "cell").mapInArrow(linked, "src long, dst long")


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Columns of sorted rows, cut only between cells."""
    kept: list[list[np.ndarray]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch[n].to_numpy(zero_copy_only=False) for n in ("grid", "cell", "fingerprint")]
        last = np.flatnonzero((columns[0] != columns[0][-1]) | (columns[1] != columns[1][-1]))
        cut = last[-1] + 1 if len(last) else 0
        if kept and (cut or kept[-1][0][-1] != columns[0][0] or kept[-1][1][-1] != columns[1][0]):
            kept.append([c[:cut] for c in columns])
            yield tuple(np.concatenate(c) for c in zip(*kept))
            kept = []
        elif cut:
            yield tuple(c[:cut] for c in columns)
        kept.append([c[cut:] for c in columns])
    if kept:
        yield tuple(np.concatenate(c) for c in zip(*kept))


def _links_within(grid: np.ndarray, cell: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare the members of each cell; one edge per member that has a link to an earlier group member."""
    values = values.view(np.uint64)
    counts, group = segment_counts(values), np.arange(len(values))
    same = np.flatnonzero((grid[1:] == grid[:-1]) & (cell[1:] == cell[:-1]))
    step = 1
    while len(same):
        near = same[np.bitwise_count(counts[same] ^ counts[same + step]) <= max_bits]
        near = near[np.bitwise_count(values[near] ^ values[near + step]) <= max_bits]
        _merge(group, near, near + step)
        step += 1
        same = same[same + step < len(values)]
        same = same[(grid[same] == grid[same + step]) & (cell[same] == cell[same + step])]
    moved = np.flatnonzero(group != np.arange(len(values)))
    return values[moved], values[group[moved]]


def _merge(group: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the groups of each left and right member; a group's label is its first member."""
    while len(left):
        a, b = group[left], group[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
        while len(left) and not np.array_equal(group, shorter := group[group]):
            group[:] = shorter


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, groups: int = 5) -> DataFrame:
    """Fingerprint every document and label it with its near-duplicate group.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``: the smallest id that links of at most ``max_bits``
    differing bits reach. One row per input row; rows that repeat an id stay.
    Null and empty texts have fingerprint zero and link like any other. A null
    id gets a row and is never a group's smallest id unless the group has no
    other. Documents with equal fingerprints are one node of the link graph,
    so large groups of copies cost one node.
    """
    prints = materialize(fingerprints(docs, shingle_words))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    parts = connected_components(linked_fingerprints(distinct, max_bits, groups))
    labelled = distinct.join(parts, distinct["fingerprint"] == parts["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    grouped = labelled.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(grouped, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, **options) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest id.

    Keeps the columns of ``docs``. Documents without an id stay, as do
    repeated rows of the id that is kept. ``options`` are those of
    ``near_duplicate_groups``.
    """
    groups = near_duplicate_groups(docs, **options)
    dropped = materialize(groups.where("doc_id <> component_id").select("doc_id").distinct())
    return docs.join(id_side(dropped), "doc_id", "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
