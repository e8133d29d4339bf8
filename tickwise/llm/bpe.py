"""Byte-pair encoding and decoding of document texts with a published vocabulary.

The encoder finds the longest vocabulary entries with an Aho-Corasick
automaton and accepts a token only where it is compatible with the one before
it, stepping back otherwise. That gives exactly the tokens of the merge rules
in time linear in the text. The decoder copies byte ranges of one flat
vocabulary string through an offset table.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# How the vocabulary's byte-level pre-tokenizer splits a text into pieces.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CACHED_PIECES = 400_000
CACHED_LENGTH = 64
NEVER = 1 << 60


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairCodec:
    """Encoder and decoder of one vocabulary file (the JSON text of a byte-level BPE tokenizer)."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        model, symbols = spec["model"], byte_symbols()
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        vocab = {t: i for t, i in model["vocab"].items() if t not in self.special}
        size = max([*vocab.values(), *self.special.values()]) + 1
        token_bytes = [b""] * size
        for token, i in vocab.items():
            token_bytes[i] = bytes(symbols[c] for c in token)
        for token, i in self.special.items():
            token_bytes[i] = token.encode()
        self.length = [len(t) for t in token_bytes]
        self.parts: dict[int, tuple[int, int]] = {}
        self.made_at = [-1] * size
        self.rank: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, whole = (vocab[left], vocab[right]), vocab[left + right]
            self.rank[pair] = rank
            self.parts[whole], self.made_at[whole] = pair, rank
        self.matcher = ahocorasick.Automaton()
        by_bytes = {token_bytes[i]: i for i in vocab.values()}
        for token, i in by_bytes.items():
            self.matcher.add_word(token.decode("latin-1"), i)
        self.matcher.make_automaton()
        self.shorter = [-1] * size
        for token, i in by_bytes.items():
            self.shorter[i] = next((by_bytes[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in by_bytes), -1)
        self.offsets = np.concatenate([[0], np.cumsum(self.length)]).astype(np.int64)
        self.flat = np.frombuffer(b"".join(token_bytes), np.uint8)
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.pair_ok = lru_cache(maxsize=1 << 18)(self._compatible)
        self.pieces = _PieceCache(self)

    def _edge(self, token: int, side: int) -> list[int]:
        """The tokens that stand at one edge of ``token`` while its merges run, the single byte first."""
        edge = [token]
        while edge[-1] in self.parts:
            edge.append(self.parts[edge[-1]][side])
        return edge[::-1]

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging leaves ``left`` and ``right`` side by side instead of joining across their border."""
        lefts, rights = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            next_left = self.made_at[lefts[i + 1]] if i + 1 < len(lefts) else NEVER
            next_right = self.made_at[rights[j + 1]] if j + 1 < len(rights) else NEVER
            across = self.rank.get((lefts[i], rights[j]))
            # of equal merges the leftmost comes first
            if across is not None and across < next_left and across <= next_right:
                return False
            if next_left == next_right == NEVER:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def encode_piece(self, piece: bytes) -> list[int]:
        """Tokens of one piece; time and memory grow linearly with its length."""
        longest = [-1] * len(piece)
        for end, token in self.matcher.iter(piece.decode("latin-1")):
            start = end + 1 - self.length[token]
            if longest[start] < 0 or self.length[token] > self.length[longest[start]]:
                longest[start] = token
        tokens: list[int] = []
        dead = bytearray(len(piece) + 1)
        at, token = 0, longest[0] if piece else -1
        while at < len(piece):
            end = at + self.length[token]
            if not dead[end] and (not tokens or self.pair_ok(tokens[-1], token)):
                tokens.append(token)
                at = end
                token = longest[at] if at < len(piece) else -1
                continue
            token = self.shorter[token]
            while token < 0:
                dead[at] = 1
                last = tokens.pop()
                at -= self.length[last]
                token = self.shorter[last]
        return tokens

    def encode(self, text: str, special: bool = True) -> bytes:
        """Token ids of ``text`` as little-endian unsigned 32-bit integers.

        With ``special``, the strings of special tokens become those tokens;
        otherwise they are ordinary text.
        """
        if len(self.pieces) > CACHED_PIECES:
            self.pieces.clear()
        if not special or not self.split_special or not self.split_special.search(text):
            return b"".join(map(self.pieces.__getitem__, PIECES.findall(text)))
        return b"".join(
            self.special[part].to_bytes(4, "little") if part in self.special else self.encode(part, False)
            for part in self.split_special.split(text)
        )

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        ids = np.frombuffer(ids, "<u4")
        starts, lengths = self.offsets[ids], np.diff(self.offsets)[ids]
        shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
        return self.flat[shift + np.arange(len(shift))].tobytes()


class _PieceCache(dict):
    """Ids of pieces seen before; long pieces are encoded each time."""

    def __init__(self, codec: BytePairCodec):
        super().__init__()
        self.codec = codec

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.codec.encode_piece(piece.encode("utf-8", "replace")), "<u4").tobytes()
        if len(piece) <= CACHED_LENGTH:
            self[piece] = ids
        return ids


@lru_cache(maxsize=2)
def codec_of(spec: str) -> BytePairCodec:
    """The codec of a vocabulary text, built once per Python process."""
    return BytePairCodec(spec)


def read_vocabulary(path: str | None = None) -> str:
    """The text of a tokenizer file; by default the 50k byte-level vocabulary in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns ``doc_id``, ``ids`` (binary: little-endian unsigned 32-bit token
    ids) and ``decoded``, one row per input row. A null text counts as empty
    and gives no ids; other input columns are not read. ``vocabulary`` is the
    text of a tokenizer file, so its size is fixed however large the table is.
    """
    spec = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(spec.value)
        for batch in batches:
            for part in _slices(batch):
                ids = [codec.encode(text or "") for text in part["text"].to_pylist()]
                decoded = [codec.decode(x).decode("utf-8", "replace") for x in ids]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {doc_id}, ids binary, decoded string")


def _slices(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count, digest of the token ids and digest of the decoded text of every document."""
    coded = encode_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_vocabulary())
    return coded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
