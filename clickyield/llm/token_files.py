"""Token-id files: one long id array in document order, with Elias-Fano boundaries.

A table of shards holds the corpus's ids in ascending doc_id order.  A shard has
about a million ids as one little-endian array (16 bits an id where the
vocabulary allows) and the documents' ends as an Elias-Fano sequence: the low
bits packed, the high bits in unary, and a count for every 512 of those, by
which `select` finds a document's place without decoding the rest.  That takes
2 to 3 bits a document beyond the low bits, not a table of 64-bit offsets.

Shards are rows of a Parquet table, so any store that Spark writes to can hold
them and a lost task leaves nothing half-written.

Odd rows: a null or empty text has only its end id; equal doc_ids lie side by
side, ordered by text, null ids first; an empty table gives no documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickyield.llm.word_tokenizer import word_tokenizer

BLOCK = 512
SHARD_IDS = 1_000_000
SHARDS = """
    part int, part_start long, n_ids long, n_docs int, id_bytes int, ids binary, doc_ids array<bigint>,
    low_bits int, low binary, high binary, counts binary
"""


class EliasFano:
    """A rising sequence of whole numbers in near-minimal space, with random access."""

    def __init__(self, low_bits: int, low: bytes, high: bytes, counts: bytes, length: int):
        self.low_bits, self.low, self.high, self.counts, self.length = low_bits, low, high, counts, length

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n = len(values)
        low_bits = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8), bitorder="little")
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        blocks = int(ones[-1]) // BLOCK + 1 if n else 0
        bits = np.zeros(blocks * BLOCK, np.uint8)
        bits[ones] = 1
        before = np.concatenate([[0], np.cumsum(bits.reshape(-1, BLOCK).sum(axis=1, dtype=np.int64))])[:-1] if n else np.zeros(0)
        return cls(low_bits, low.tobytes(), np.packbits(bits, bitorder="little").tobytes(), before.astype("<u4").tobytes(), n)

    def select(self, at: np.ndarray) -> np.ndarray:
        """The values at these places, each from its own 512-bit block."""
        at = np.asarray(at, np.int64)
        before = np.frombuffer(self.counts, "<u4").astype(np.int64)
        block = np.searchsorted(before, at, "right") - 1
        packed = np.frombuffer(self.high, np.uint8).reshape(-1, BLOCK // 8)[block]
        seen = np.cumsum(np.unpackbits(packed, axis=1, bitorder="little"), axis=1, dtype=np.int16)
        place = (seen == (at - before[block] + 1)[:, None]).argmax(axis=1)
        value = block * BLOCK + place - at << self.low_bits
        low = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little")
        for bit in range(self.low_bits):
            value |= low[at * self.low_bits + bit].astype(np.int64) << bit
        return value


def _shards(tokenizer_path: str, end_id: int, shard_ids: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        width = 2 if max(tokenizer.vocabulary_size, end_id + 1) <= 1 << 16 else 4
        end = np.array([end_id], "<u4").tobytes()
        part, start = TaskContext.get().partitionId(), 0
        texts: list[bytes] = []
        doc_ids: list[int | None] = []
        held = 0

        def shard() -> pa.RecordBatch:
            ends = np.cumsum([len(t) // 4 for t in texts])
            index = EliasFano.encode(ends)
            ids = np.frombuffer(b"".join(texts), "<u4").astype(f"<u{width}").tobytes()
            row = {
                "part": part, "part_start": start, "n_ids": int(ends[-1]), "n_docs": len(texts), "id_bytes": width, "ids": ids,
                "doc_ids": doc_ids, "low_bits": index.low_bits, "low": index.low, "high": index.high, "counts": index.counts,
            }
            return pa.RecordBatch.from_pylist([row], _ARROW)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = tokenizer.encode(text.as_py()) + end
                texts.append(ids)
                doc_ids.append(doc_id)
                held += len(ids) // 4
                if held >= shard_ids:
                    yield shard()
                    start, held, texts, doc_ids = start + held, 0, [], []
        if texts:
            yield shard()

    return run


_ARROW = pa.schema(
    [("part", pa.int32()), ("part_start", pa.int64()), ("n_ids", pa.int64()), ("n_docs", pa.int32()), ("id_bytes", pa.int32()),
     ("ids", pa.binary()), ("doc_ids", pa.list_(pa.int64())), ("low_bits", pa.int32()), ("low", pa.binary()),
     ("high", pa.binary()), ("counts", pa.binary())]
)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, shard_ids: int = SHARD_IDS) -> None:
    """Tokenizes (doc_id, text) documents, each followed by end_id, into a new folder of shards."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = rows.repartitionByRange("doc_id", F.length("text")).sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_shards(tokenizer_path, end_id, shard_ids), SHARDS).write.parquet(folder)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            index = EliasFano(row["low_bits"], row["low"], row["high"], row["counts"], row["n_docs"])
            for first in range(0, row["n_docs"], 4096):
                at = np.arange(first, min(first + 4096, row["n_docs"]))
                ends = index.select(at)
                starts = np.concatenate([index.select([first - 1]) if first else [0], ends[:-1]]).astype(np.int64)
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
                texts = [ids[a:b].tobytes() for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"][first : first + 4096], pa.int64()),
                        pa.array(starts + row["start"]),
                        pa.array(ends - starts),
                        pa.array([zlib.crc32(t) for t in texts], pa.int64()),
                        pa.array(texts, pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32", "ids"],
                )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's doc_id, start in the whole id array, n_tokens, ids_crc32 and ids (little-endian 32-bit)."""
    shards = spark.read.schema(SHARDS).parquet(folder)
    # One row for each task that wrote shards, so the window and the broadcast are small.
    sizes = shards.groupBy("part").agg(F.sum("n_ids").alias("size"))
    firsts = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("first"))
    placed = shards.join(F.broadcast(firsts), "part").withColumn("start", F.col("part_start") + F.col("first"))
    return placed.drop("part", "part_start", "first", "n_ids").mapInArrow(
        _documents, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary"
    )
