"""Packs token sequences into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared piece lengths).  Pieces come longest first; each goes to the open
sequence that fits it under every capacity and is left with the smallest
residual norm (or has the largest weighted dot product with the piece).  Only
documents longer than a sequence are cut.

Pieces are dealt evenly over blocks of up to 20,000, which are packed side by
side: a block ends with few sequences unfilled, so their number stays within a
fraction of a percent of one large packing.

Odd rows: a null or empty text is one end id; repeated rows are packed each; an
empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyield.llm.columns import frozen
from clickyield.llm.word_tokenizer import word_tokenizer

BLOCK_PIECES = 20_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, with_ids: bool = False) -> DataFrame:
    """(doc_id, text) -> each document's ids and end id, cut every `capacity` ids.

    with_ids adds the ids themselves as little-endian 32-bit numbers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        end, step = np.array([end_id], "<u4").tobytes(), 4 * capacity
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = tokenizer.encode(text.as_py()) + end
                for n, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    rows.append((doc_id, n, at // 4, len(part) // 4, zlib.crc32(part), part)[: len(types)])
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.binary()] * with_ids
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    schema = PIECES + ", ids binary" * with_ids
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def best_fit(
    lengths: np.ndarray, capacity: int, max_docs: int, max_cost: int, score: str = "residual", weights=(1.0, 0.25, 0.25)
) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each length, placed longest first.

    score: "residual" takes the sequence with the smallest weighted norm of what
    is left, "dot" the one with the largest weighted dot product with the piece.
    A piece whose cost alone is above max_cost is still placed, by itself.
    """
    full = np.array([capacity, max_docs, max_cost], float)
    weights = np.asarray(weights, float)
    bin_of, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left = np.zeros((3, len(lengths)))  # shares of each capacity that open sequences have left
    names = np.zeros(len(lengths), np.int64)
    used, made = 0, 0
    order = np.argsort(-lengths, kind="stable")
    least = lengths[order[-1]] / capacity if len(order) else 0
    slack = 1e-9
    for i in order:
        need = np.array([lengths[i], 1.0, float(lengths[i]) ** 2]) / full
        rest = left[:, :used] - need[:, None]
        fits = (rest >= -slack).all(axis=0)
        if fits.any():
            value = weights @ (rest * rest) if score == "residual" else -(weights * need) @ left[:, :used]
            at = int(np.where(fits, value, np.inf).argmin())
        else:
            at, used = used, used + 1
            left[:, at], names[at], made = 1.0, made, made + 1
        bin_of[i], offset[i] = names[at], round((1 - left[0, at]) * capacity)
        left[:, at] -= need
        if left[0, at] < least - slack or left[1, at] < slack or left[2, at] < slack:  # nothing more fits
            used -= 1
            left[:, at], names[at] = left[:, used], names[used]
    return bin_of, offset


def pack(
    pieces: DataFrame, capacity: int, max_docs: int | None = None, max_cost: int | None = None, score: str = "residual", block: int = BLOCK_PIECES
) -> DataFrame:
    """pieces (with `length`) plus sequence_id and offset, packed in blocks of `block`; without other limits only the tokens count."""
    docs, cost = max_docs or capacity, max_cost or capacity**2
    rows = frozen(pieces)
    blocks = max(1, -(-rows.count() // block))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            table = pa.Table.from_batches(held)
            bins, offsets = best_fit(table.column("length").to_numpy(), capacity, docs, cost, score)
            bins += TaskContext.get().partitionId() << 32
            yield from table.append_column("sequence_id", pa.array(bins)).append_column("offset", pa.array(offsets)).to_batches()

    schema = rows.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return rows.repartition(blocks).mapInArrow(run, schema)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int = 0, capacity: int = 2048, with_ids: bool = False, **limits
) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32, ids if wanted, sequence_id and offset for every piece of every document."""
    # A block is in memory whole: with their ids, fewer pieces.
    block = BLOCK_PIECES // 4 if with_ids else BLOCK_PIECES
    return pack(token_pieces(docs, tokenizer_path, end_id, capacity, with_ids), capacity, block=block, **limits)
