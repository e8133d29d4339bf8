"""Token counts of the documents in flat token files, found by their separators.

A flat token file is a run of fixed-width ids without any index; a separator
id ends each document. Files are searched block by block, and a prefix scan
over the blocks joins the documents that cross a block's border.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 1 << 20
BLOCKS_A_TASK = 64


def open_file(path: str) -> pa.NativeFile:
    """Open a file for reads at any place; ``path`` is local or a URI of a store that Arrow knows."""
    local = path.removeprefix("file:")
    store, name = (fs.LocalFileSystem(), local) if local.startswith("/") else fs.FileSystem.from_uri(path)
    return store.open_input_file(name)


def can_open(path: str) -> bool:
    try:
        open_file(path).close()
    except (OSError, ValueError):
        return False
    return True


def separator_blocks(spark: SparkSession, folder: str, separator: int, dtype: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per block of each file: ``file``, ``block``, its token count and where separators stand.

    ``ends`` counts tokens from the start of the file. ``dtype`` is the
    numpy type of an id. A file whose size is no multiple of the id width is
    an error. Blocks are dealt to tasks from the file sizes, and each task
    reads only its own. Where only Spark can open the store, a task gets
    whole files, of up to 2 GB each.
    """
    width = np.dtype(dtype).itemsize

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, length, block, content in zip(*(batch[c] for c in ("path", "length", "block", "content"))):
                path, length, block = path.as_py(), length.as_py(), block.as_py()
                if length % width:
                    raise ValueError(f"{path}: {length} bytes are not whole {width}-byte ids")
                first = block * block_tokens
                if content.is_valid:
                    data = content.as_buffer()
                else:
                    with open_file(path) as file:
                        data = file.read_at(min(block_tokens * width, length - first * width), first * width)
                ids = np.frombuffer(data, dtype)
                starts = range(0, len(ids), block_tokens)
                ends = [np.flatnonzero(ids[s : s + block_tokens] == separator) + s + first for s in starts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * len(ends), pa.string()), pa.array(range(block, block + len(ends)), pa.int64()), pa.array([min(block_tokens, len(ids) - s) for s in starts], pa.int64()), pa.array(ends, pa.list_(pa.int64()))],
                    ["file", "block", "n_tokens", "ends"],
                )

    files = spark.read.format("binaryFile").load(folder)
    sizes = files.select("path", "length").where("length > 0")
    largest = sizes.orderBy(F.desc("length")).first()
    if largest and can_open(largest.path):
        last = F.floor((F.col("length") - 1) / (block_tokens * width))
        blocks = sizes.select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"), F.lit(None).cast("binary").alias("content"))
        tasks = max(spark.sparkContext.defaultParallelism, blocks.count() // BLOCKS_A_TASK)
        parts = blocks.repartition(tasks)
    else:
        parts = files.select("path", "length", F.lit(0).cast("long").alias("block"), "content")
    return parts.mapInArrow(search, "file string, block long, n_tokens long, ends array<long>")


def document_lengths(blocks: DataFrame) -> DataFrame:
    """Stitch blocks together: one row per document with its place in the file and its token count.

    Returns ``file``, ``first_token`` and ``n_tokens``; the separator is not
    counted, and two separators in a row enclose a document of no tokens.
    Tokens after a file's last separator are a document too. Empty files have
    no documents.
    """
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    through = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)
    joined = blocks.select(
        "file",
        "ends",
        F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))).over(earlier), F.lit(-1)).alias("before"),
        F.sum("n_tokens").over(through).alias("to"),
        F.lead("block").over(Window.partitionBy("file").orderBy("block")).isNull().alias("last"),
    )
    cuts = F.concat(F.array("before"), "ends")
    tail = F.when(F.col("last") & (F.element_at(cuts, -1) < F.col("to") - 1), F.array("to")).otherwise(F.array().cast("array<bigint>"))
    pairs = F.arrays_zip(cuts.alias("start"), F.concat("ends", tail).alias("end"))
    documents = joined.select("file", F.inline(pairs)).where("end is not null")
    return documents.select("file", (F.col("start") + 1).alias("first_token"), (F.col("end") - F.col("start") - 1).alias("n_tokens"))


def count_document_tokens(spark: SparkSession, folder: str, separator: int, dtype: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Token count of every document in the flat token files of ``folder``, which may be of any size."""
    return document_lengths(separator_blocks(spark, folder, separator, dtype, block_tokens))
