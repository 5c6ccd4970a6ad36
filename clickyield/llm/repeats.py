"""Removes every byte inside a 200-byte string that also starts anywhere else.

The repeated strings are found by grouping hashes of fixed lengths: first of
samples, then of longer parts of the strings whose samples are equal, until a
string is unique or equal in all its 200 bytes.  A rank is the 64-bit hash of the
bytes it stands for, so it means the same in every task.

Sorting every position of the corpus would move some 20 times its size per
round.  The first round therefore groups sampled positions: of each 200-byte
string the one whose 50 bytes have the lowest hash.  Equal strings sample the
same place, so a string whose sample is unique is unique.  Neighbouring strings
mostly share their sample; such a run is one row until a round has to part it.

1. Samples (50 bytes): unique ones drop out with all strings of their run.
2. Whole runs (up to 350 bytes): where all runs of a sample are equal, all their
   strings repeat.
3. Parts of runs: strings that lie up to 18 bytes apart share a core of 182 bytes.
   A unique core drops out with all its strings, and equal parts repeat whole.
4. Single strings (200 bytes), once for each different part that is left.

Only runs that round 2 leaves open have their bytes copied out of the texts, once
each.  Texts are moved compressed, and copies of a text as one.

Odd rows: null and empty texts have no bytes and lose none; copies of a document
of 200 bytes or more lose everything, in every copy; repeated ids and rows are
answered each; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyield.llm.columns import Scratch, stored

LENGTH = 200
SAMPLE = 50
_PLACES = LENGTH - SAMPLE + 1
PART = 19  # neighbouring strings that the third round looks at together
CORE = LENGTH - PART + 1
_STEP = 0x9E3779B97F4A7C15 | 1
_BATCH = 2_000_000  # bytes hashed at a time


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd number and of its inverse, modulo 2**64."""
    with np.errstate(over="ignore"):
        forward = np.full(n, _STEP, np.uint64)
        back = np.full(n, pow(_STEP, -1, 1 << 64), np.uint64)
        forward[0] = back[0] = 1
        return np.multiply.accumulate(forward), np.multiply.accumulate(back)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Ranks:
    """Hashes of any strings within some bytes, each in constant time."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(16, int(len(data) + 1).bit_length())
        forward, self.back = _powers(size)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_letters()[data] * forward[: len(data)], dtype=np.uint64)])

    def of(self, start: np.ndarray, length) -> np.ndarray:
        return _mixed((self.sums[start + length] - self.sums[start]) * self.back[start])


def _runs(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """text number, first string's start, number of strings, bytes from there to the sample, sample's rank and whole rank of every run."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    ranks = Ranks(data)
    places = np.arange(len(data) - SAMPLE + 1)
    samples = ranks.of(places, SAMPLE)
    # The lowest hash of each 151 places in a row, leftmost if equal: blockwise minima from both sides.
    bits = np.uint64(int(len(data)).bit_length())
    ordered = samples >> bits << bits | places.astype(np.uint64)
    n = len(ordered) - _PLACES + 1
    blocks = np.full(-(-len(ordered) // _PLACES) * _PLACES, np.uint64(2**64 - 1))
    blocks[: len(ordered)] = ordered
    blocks = blocks.reshape(-1, _PLACES)
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:n]
    before = np.minimum.accumulate(blocks, axis=1).ravel()[_PLACES - 1 : _PLACES - 1 + n]
    sampled = (np.minimum(after, before) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    # Only strings within one text count.
    inside = np.zeros(len(data) + 1, np.int8)
    long = sizes >= LENGTH
    np.add.at(inside, starts[long], 1)
    np.add.at(inside, (starts + sizes - LENGTH + 1)[long], -1)
    valid = np.cumsum(inside[:n]) > 0
    new = valid.copy()
    new[1:] &= (sampled[1:] != sampled[:-1]) | ~valid[:-1]
    new[starts[long]] = True
    first = np.flatnonzero(new)
    stops = np.flatnonzero(valid & np.append(new[1:] | ~valid[1:], True))
    count = stops - first + 1
    text = np.searchsorted(starts + sizes, first, "right")
    whole = ranks.of(first, count + LENGTH - 1) ^ _mixed(count.astype(np.uint64))
    return text, first - starts[text], count, sampled[first] - first, samples[sampled[first]].view(np.int64), whole.view(np.int64)


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes]]]:
    """(keys, texts as bytes) of bounded size; a longer text comes by itself."""
    keys, texts, held = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column("key").to_pylist(), batch.column("text")):
            body = (text.as_py() or "").encode("utf-8", "surrogatepass")
            if held and held + len(body) > _BATCH:
                yield keys, texts
                keys, texts, held = [], [], 0
            keys.append(key)
            texts.append(body)
            held += len(body)
    if keys:
        yield keys, texts


_RUNS = "key binary, first int, count int, ahead int, sample long, whole long"


def _sampled_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for keys, texts in _batches(batches):
        text, *numbers, sample, whole = _runs(texts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.binary()).take(pa.array(text.astype(np.int64))), *(pa.array(n.astype(np.int32)) for n in numbers), pa.array(sample), pa.array(whole)],
            ["key", "first", "count", "ahead", "sample", "whole"],
        )


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as compressed bytes."""
    codec = pa.Codec("zstd")
    for batch in batches:
        bodies = [text.as_py().encode("utf-8", "surrogatepass") for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("key"), pa.array(map(len, bodies), pa.int64()),
             pa.array([codec.compress(body, asbytes=True) for body in bodies], pa.binary())],
            ["doc_id", "key", "n_bytes", "packed"],
        )


def _unpacked(packed: pa.Scalar, n_bytes: pa.Scalar) -> bytes:
    return pa.Codec("zstd").decompress(packed.as_py(), n_bytes.as_py(), asbytes=True)


_OPEN_RUN = "sample long, whole long, times long, count int, ahead int, body binary"


def _copied_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each text's listed runs."""
    names = ["sample", "whole", "times", "count", "ahead"]
    types = [pa.int64()] * 3 + [pa.int32()] * 2
    for batch in batches:
        for packed, n_bytes, runs in zip(*(batch.column(c) for c in ("packed", "n_bytes", "runs"))):
            body, runs = _unpacked(packed, n_bytes), runs.as_py()
            yield pa.RecordBatch.from_arrays(
                [*(pa.array([r[n] for r in runs], t) for n, t in zip(names, types)),
                 pa.array([body[r["first"] : r["first"] + r["count"] + LENGTH - 1] for r in runs], pa.binary())],
                [*names, "body"],
            )


def _joined(batch: pa.RecordBatch) -> tuple[Ranks, np.ndarray]:
    """Ranks over all bodies of a batch, and where each body starts."""
    bodies = batch.column("body").to_pylist()
    ends = np.cumsum([len(b) for b in bodies])
    return Ranks(np.frombuffer(b"".join(bodies), np.uint8)), np.concatenate([[0], ends[:-1]])


def _each(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows that stand for several: every item's row, and its number in there."""
    row = np.repeat(np.arange(len(counts)), counts)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each run's parts.  Their borders keep a fixed distance from the sample, so equal strings are in parts with equal cores."""
    for batch in batches:
        if batch.num_rows:
            ranks, base = _joined(batch)
            count, ahead = (batch.column(c).to_numpy().astype(np.int64) for c in ("count", "ahead"))
            nearest = (ahead - count + 1) // PART
            row, nth = _each(ahead // PART - nearest + 1)
            near = (nearest[row] + nth) * PART  # the least distance to the sample in this part
            start = np.maximum(ahead[row] - near - PART + 1, 0)
            size = np.minimum(ahead[row] - near, count[row] - 1) - start + 1
            core = ranks.of(base[row] + ahead[row] - near, CORE)
            part = ranks.of(base[row] + start, size + LENGTH - 1) ^ _mixed(size.astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(row)) for c in ("sample", "whole", "times")), pa.array(start.astype(np.int32)),
                 pa.array(size.astype(np.int32)), pa.array(core.view(np.int64)), pa.array(part.view(np.int64))],
                ["sample", "whole", "times", "start", "size", "core", "part"],
            )


def _single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rank of each string in a part."""
    for batch in batches:
        if batch.num_rows:
            ranks, base = _joined(batch)
            start, size = (batch.column(c).to_numpy().astype(np.int64) for c in ("start", "size"))
            row, nth = _each(size)
            at = start[row] + nth
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(row)) for c in ("sample", "whole", "times", "core")), pa.array(at.astype(np.int32)),
                 pa.array(ranks.of(base[row] + at, LENGTH).view(np.int64))],
                ["sample", "whole", "times", "core", "start", "string"],
            )


def _contested(kinds: DataFrame, key: str) -> DataFrame:
    """The rows whose key other rows have too."""
    return kinds.join(kinds.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(key), key)


def repeated_runs(docs: DataFrame, texts: DataFrame, scratch: Scratch) -> DataFrame:
    """(key, text) and (key, n_bytes, packed), equal keys for equal texts -> key, first and the ranges of strings that repeat, for each run.

    Copies of a text give equal rows.
    """
    runs = lambda: docs.mapInArrow(_sampled_runs, _RUNS)
    times = F.sum("times").alias("times")
    # Round 1.
    shared = scratch.stored(runs().groupBy("sample").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("sample"), "samples")
    # Nothing is grouped by sample in the stage of this join, so that Spark can split a very common sample over tasks.
    rows = scratch.stored(runs().join(shared, "sample"), "runs")
    # Round 2.
    wholes = scratch.stored(
        rows.groupBy("sample", "whole", "count", "ahead").agg(F.count(F.lit(1)).alias("times"), F.min(F.struct("key", "first")).alias("at")),
        "whole_runs",
    )
    listed = _contested(wholes, "sample").groupBy(F.col("at.key").alias("key")).agg(
        F.collect_list(F.struct(F.col("at.first").alias("first"), "count", "ahead", "sample", "whole", "times")).alias("runs")
    )
    one_each = texts.groupBy("key").agg(F.first(F.struct("n_bytes", "packed")).alias("text")).select("key", "text.*")
    open_ = scratch.stored(one_each.join(listed, "key").select("n_bytes", "packed", "runs").mapInArrow(_copied_runs, _OPEN_RUN), "open_runs")
    # Round 3.  A run that occurs twice repeats whole, but its strings count for others.
    parts = scratch.stored(
        open_.mapInArrow(_parts, "sample long, whole long, times long, start int, size int, core long, part long"), "parts"
    )
    kinds = scratch.stored(
        parts.groupBy("core", "part", "size").agg(times, F.min(F.struct("sample", "whole", "start")).alias("at")), "different_parts"
    )
    equal = kinds.where("times > 1").select("core", "part", "size")
    found = parts.where("times = 1").join(equal, ["core", "part", "size"]).select("sample", "whole", "start", "size")
    # Round 4.
    left = _contested(kinds, "core").select("at.*", "size", "core", "times")
    strings = scratch.stored(
        left.join(open_.select("sample", "whole", "body"), ["sample", "whole"])
        .mapInArrow(_single_strings, "sample long, whole long, times long, core long, start int, string long"),
        "strings",
    )
    again = strings.groupBy("core", "string").agg(times).where("times > 1").select("core", "string")
    single = strings.where("times = 1").join(again, ["core", "string"]).select("sample", "whole", "start", F.lit(1).alias("size"))
    every = wholes.where("times > 1").select("sample", "whole", F.lit(0).alias("start"), F.col("count").alias("size"))
    # A table of its own: nothing is grouped in the stage of the join, which Spark can then split for a very common run.
    ranges = scratch.stored(
        every.union(found).union(single).groupBy("sample", "whole").agg(F.collect_list(F.struct("start", "size")).alias("ranges")), "ranges"
    )
    return rows.join(ranges, ["sample", "whole"]).select("key", "first", "ranges")


def _kept(body: bytes, runs: list[dict]) -> tuple[int, int, bytes]:
    """Removed bytes, maximal removed spans, and what is left."""
    change = np.zeros(len(body) + 1, np.int64)
    start = np.array([run["first"] + r["start"] for run in runs for r in run["ranges"]])
    size = np.array([r["size"] for run in runs for r in run["ranges"]])
    np.add.at(change, start, 1)
    np.add.at(change, start + size + LENGTH - 1, -1)
    gone = np.cumsum(change[:-1]) > 0
    spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return int(gone.sum()), spans, np.frombuffer(body, np.uint8)[~gone].tobytes()


def without_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept (the remaining bytes) for every (doc_id, text)."""
    body = F.coalesce("text", F.lit(""))
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), body.alias("text"), F.unhex(F.md5(body)).alias("key"))
    texts = keyed.mapInArrow(_packed, "doc_id long, key binary, n_bytes long, packed binary")
    scratch = Scratch()
    found = repeated_runs(keyed.select("key", "text"), texts, scratch)
    runs = stored(found.groupBy("key").agg(F.collect_set(F.struct("first", "ranges")).alias("runs")), "repeats")
    scratch.clear()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some, rows = batch.slice(at, 500), []
                for doc_id, n_bytes, packed, found in zip(*(some.column(c) for c in ("doc_id", "n_bytes", "packed", "runs"))):
                    body = _unpacked(packed, n_bytes)
                    gone, spans, kept = _kept(body, found.as_py()) if found.is_valid else (0, 0, body)
                    rows.append((doc_id.as_py(), len(body), gone, spans, hashlib.sha256(kept).hexdigest(), kept))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    types = [pa.int64()] * 4 + [pa.string(), pa.binary()]
    return texts.join(runs, "key", "left").select("doc_id", "n_bytes", "packed", "runs").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
