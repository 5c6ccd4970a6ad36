"""Groups embeddings around centroids, with exact whole-number arithmetic.

Every vector keeps an upper bound of the distance to its own centroid and lower
bounds to the others, each with the round that it was measured in.  All earlier
centroids are kept, so a bound is loosened by how far the centroid is now from
where it was then.  That is less than the sum of its moves in between, and more
vectors keep their centroid without any distance being computed.  Where the bounds
don't settle a vector, its distances are computed exactly.

Vectors are held in blocks with their bounds, one stored table for each round; a
round's sums leave each block added up.  Only the centroids reach the caller.

Odd rows: vectors that are null, of another length, or have null, NaN or infinite
entries are dropped.  Ties go to the centroid with the smaller number.  Repeated
vectors may start equal centroids; the later ones stay empty and where they are.
Fewer vectors than centroids make one centroid each, and an empty table gives an empty
result.  An entry whose integer is beyond 2^27 is an error, as distances might not fit a long.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyield.llm.columns import stored
from clickyield.llm.vectors import matrix, whole_vectors
from clickyield.session import discard, new_work_dir

LARGEST = 2**27
BLOCK = (
    "vec_ids array<long>, points binary, nearest binary, upper binary, upper_round binary, lower binary, lower_round binary, "
    "sums array<long>"
)
_FIELDS = {"points": "<i4", "nearest": "<i4", "upper": "<f8", "upper_round": "<i4", "lower": "<f8", "lower_round": "<i4"}
_ARROW = pa.schema([("vec_ids", pa.list_(pa.int64())), *((f, pa.binary()) for f in _FIELDS), ("sums", pa.list_(pa.int64()))])


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances, points x centroids."""
    return np.stack([((points - c) ** 2).sum(axis=1) for c in centroids], axis=1)


class Block:
    """Some vectors and what is known about their distances to the centroids."""

    def __init__(self, points: np.ndarray, k: int):
        n = len(points)
        self.points = points.astype(np.int64)
        self.nearest, self.upper, self.upper_round = np.zeros(n, np.int64), np.full(n, np.inf), np.zeros(n, np.int64)
        self.lower, self.lower_round = np.zeros((n, k)), np.zeros(n, np.int64)

    def assign(self, history: np.ndarray) -> int:
        """Gives every vector its nearest centroid of the last round; returns how many distances that took."""
        now, last = history[-1], len(history) - 1
        moved = np.sqrt(((history - now) ** 2).sum(axis=2).astype(float))
        every = np.arange(len(self.points))
        # Rounding never settles a vector: bounds this close count as equal.
        slack = 1e-9 * (1 + moved.max())
        upper = self.upper + moved[self.upper_round, self.nearest]
        lower = self.lower - moved[self.lower_round]
        lower[every, self.nearest] = np.inf
        rival = lower.min(axis=1)
        open_ = np.flatnonzero(~(rival > upper * (1 + 1e-9) + slack))
        own = ((self.points[open_] - now[self.nearest[open_]]) ** 2).sum(axis=1)
        self.upper[open_], self.upper_round[open_] = np.sqrt(own), last
        left = open_[~(rival[open_] > self.upper[open_] * (1 + 1e-9) + slack)]
        exact = squared_distances(self.points[left], now)
        self.nearest[left] = exact.argmin(axis=1)
        self.lower[left], self.lower_round[left] = np.sqrt(exact), last
        self.upper[left] = np.sqrt(exact.min(axis=1))
        return len(open_) + exact.size

    def sums(self) -> np.ndarray:
        """Each centroid's number of vectors and their componentwise sums."""
        out = np.zeros((self.lower.shape[1], 1 + self.points.shape[1]), np.int64)
        for c in range(len(out)):
            own = self.points[self.nearest == c]
            out[c] = [len(own), *own.sum(axis=0)]
        return out

    def row(self, vec_ids: list) -> pa.RecordBatch:
        fields = {f: getattr(self, f).astype(t).tobytes() for f, t in _FIELDS.items()}
        return pa.RecordBatch.from_pylist([{"vec_ids": vec_ids, **fields, "sums": self.sums().ravel().tolist()}], _ARROW)


def _opened(batches: Iterator[pa.RecordBatch], k: int, dims: int) -> Iterator[tuple[list, Block]]:
    for batch in batches:
        for row in batch.to_pylist():
            values = {f: np.frombuffer(row[f], t) for f, t in _FIELDS.items()}
            block = Block(values["points"].reshape(-1, dims), k)
            for f in ("nearest", "upper_round", "lower_round"):
                setattr(block, f, values[f].astype(np.int64))
            block.upper, block.lower = values["upper"].copy(), values["lower"].reshape(-1, k).copy()
            yield row["vec_ids"], block


def _first_centroids(points: DataFrame, k: int, seed: int) -> np.ndarray:
    """The k vectors whose seeded ids have the smallest hashes."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = points.select(drawn.alias("drawn"), "x").orderBy("drawn", "x").limit(k).collect()
    return np.array([r.x for r in rows], np.int64)


def cluster(vectors: DataFrame, k: int = 8, rounds: int = 10, dims: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """vec_id, cluster, distance (squared), cluster_inertia, inertia and centroid_sha256 for every complete vector."""
    spark = vectors.sparkSession
    points = whole_vectors(vectors.where(F.size("embedding") == dims), scale)
    first = _first_centroids(points, k, seed)
    k = len(first)
    if k == 0:
        return points.selectExpr(
            "vec_id", "0 cluster", "0L distance", "0L cluster_inertia", "0L inertia", "'' centroid_sha256"
        )
    history = first[None]

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column("x"))
                if np.abs(x).max() > LARGEST:
                    raise ValueError(f"vectors reach {np.abs(x).max()}, beyond {LARGEST}: use a smaller scale")
                block = Block(x, k)
                block.assign(history)
                yield block.row(batch.column("vec_id").to_pylist())

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for vec_ids, block in _opened(batches, k, dims):
            block.assign(history)
            yield block.row(vec_ids)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for vec_ids, block in _opened(batches, k, dims):
            block.assign(history)
            distance = ((block.points - history[-1][block.nearest]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(vec_ids, pa.int64()), pa.array(block.nearest, pa.int32()), pa.array(distance)],
                ["vec_id", "cluster", "distance"],
            )

    blocks, folder = points.mapInArrow(start, BLOCK), None
    for _ in range(rounds):
        before, folder = folder, new_work_dir(spark, "clusters")
        blocks.write.parquet(folder)
        if before:
            discard(spark, before)
        blocks = spark.read.schema(BLOCK).parquet(folder)
        totals = blocks.select(F.posexplode("sums")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("sum"))
        sums = [int(r["sum"]) for r in totals.orderBy("pos").collect()]
        centroids = history[-1].copy()
        for c in range(k):
            size, *total = sums[c * (dims + 1) : (c + 1) * (dims + 1)]
            if size:
                centroids[c] = [t // size for t in total]
        history = np.concatenate([history, centroids[None]])
        blocks = blocks.mapInArrow(again, BLOCK)
    last = spark.read.schema(BLOCK).parquet(folder) if folder else blocks
    placed = stored(last.mapInArrow(places, "vec_id long, cluster int, distance long"), "cluster-members")
    if folder:
        discard(spark, folder)
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in history[-1].tolist()]
    # A row for each centroid.
    inertia = {r.cluster: r.sum for r in placed.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}
    about = spark.createDataFrame(
        [(c, inertia.get(c, 0), sum(inertia.values()), names[c]) for c in range(k)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return placed.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
