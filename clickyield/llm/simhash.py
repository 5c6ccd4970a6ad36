"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has a bit set where most of the text's word shingles have it in
their hash.  Two fingerprints that differ in at most two of 64 bits differ in at
most one bit in one 32-bit half, or are equal in the other: each half has a
table, looked up with the values of a small Hamming ball around the half, and
matches are verified on all 64 bits.

Equal fingerprints are one row before any lookup, so thousands of copies cost
as much as one, and a fingerprint has a bounded number of neighbours.  Links are
joined into groups without listing the pairs of a group.

Odd rows: a null or empty text has fingerprint zero and is linked like any
other; repeated ids and rows share a group if their fingerprints link; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickyield.llm.columns import free_name, frozen
from clickyield.llm.components import components

SHINGLE = 3
MAX_BITS = 2
SEED = 42
HALF = 0xFFFFFFFF


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    A-Z count as a-z; fewer words than a shingle make one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        joined = [b" ".join(words)]
    else:
        joined = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), joined), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):  # bounds the unpacked bits
        bits = np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """(row id columns, text) -> the other columns and `fingerprint` (long)."""
    keep = [c for c in docs.columns if c != text]
    schema = docs.select(*keep, F.lit(0).cast("long").alias("fingerprint")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([fingerprint(t.as_py(), shingle) for t in batch.column(text)], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), values], [*keep, "fingerprint"])

    return docs.mapInArrow(run, schema)


def links(prints: DataFrame) -> DataFrame:
    """Distinct fingerprints -> pairs (u, v) that differ in at most two bits.

    The low half's table is looked up with the half itself and with each of its
    set bits cleared; the other direction finds the pairs where the bit is set.
    That covers pairs with at most one differing low bit; the rest are equal in
    the high half.
    """
    f = F.col("fingerprint")
    low, high = f.bitwiseAND(F.lit(HALF)), F.shiftrightunsigned(f, 32)
    entry = lambda table, value: F.struct(F.lit(table).alias("table"), value.alias("value"))
    ball = F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(31)), lambda i: F.getbit(low, i) == 1),
        lambda i: F.struct(F.lit(0).alias("table"), low.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), i)).alias("value")),
    )
    tables = prints.select(f.alias("v"), F.inline(F.array(entry(0, low), entry(1, high))))
    lookups = prints.select(f.alias("u"), F.inline(F.concat(F.array(entry(0, low), entry(1, high)), ball)))
    near = F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= MAX_BITS
    return lookups.join(tables, ["table", "value"]).where((F.col("u") != F.col("v")) & near).select("u", "v")


def near_duplicate_groups(docs: DataFrame, text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id reachable over links."""
    prints = frozen(with_fingerprints(docs.select("doc_id", F.col(text).alias("text")), "text", shingle))
    groups = _groups(prints, F.col("doc_id"))
    return groups.select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.col("least").alias("component_id")
    )


def _groups(prints: DataFrame, order) -> DataFrame:
    """prints with `least`: the smallest `order` value in the row's group."""
    own = frozen(prints.groupBy("fingerprint").agg(F.min(order).alias("own")))
    linked = components(links(own.select("fingerprint")))
    placed = own.join(linked, own.fingerprint == linked.node, "left").select(
        "fingerprint", "own", F.coalesce("component", "fingerprint").alias("component")
    )
    least = placed.groupBy("component").agg(F.min("own").alias("least"))
    by_print = placed.join(least, "component").select("fingerprint", "least")
    return prints.join(by_print, "fingerprint")


def keep_one_of_each_group(docs: DataFrame, text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """docs without near duplicates: the row with the smallest doc_id of each group stays (null ids last)."""
    content = F.xxhash64(text)
    ids = docs.select("doc_id", content.alias("content"), F.col(text).alias("text"))
    prints = frozen(with_fingerprints(ids, "text", shingle))
    order = F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id").alias("id"), F.col("content").alias("content"))
    first, at, place = (free_name(docs, n) for n in ("_first", "_content", "_place"))
    kept = _groups(prints, order).select(F.col("least").alias(first)).distinct()
    rows = docs.withColumn(at, content)
    same = (
        F.coalesce(rows.doc_id, F.lit(0)) == F.coalesce(F.col(f"{first}.id"), F.lit(0))
    ) & (rows[at] == F.col(f"{first}.content")) & (rows.doc_id.isNull() == F.col(f"{first}.last"))
    # Repeated rows are equal in id and text: one of them stays.
    one = Window.partitionBy("doc_id", at).orderBy(F.lit(0))
    return (
        rows.join(kept, same, "left_semi").withColumn(place, F.row_number().over(one)).where(F.col(place) == 1).select(*docs.columns)
    )
