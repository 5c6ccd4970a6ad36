"""Scores documents for quality with gradient-boosted trees over text statistics.

Spark measures every text once.  The trees are fitted on the driver to a sample
of at most `max_rows` labelled rows (their statistics only), then flattened into
arrays: a batch of documents descends all trees level by level with array
look-ups, without a branch per document.

Odd rows: null and empty texts have zero statistics and get a score like any
other; repeated rows are scored each; ids labelled twice count with their mean
label; without any labelled rows every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickyield.llm.columns import frozen, uniform

STATISTICS = (
    "words", "word_length", "distinct_words", "distinct_pairs", "same_next", "capitals", "digits", "symbols", "bars",
    "exclamations", "punctuation", "non_ascii", "lines", "distinct_lines",
)
_CAPITALS = bytes(range(65, 91))
_DIGITS = b"0123456789"


def statistics(text: str | None) -> list[float]:
    """The numbers that a text is judged by, in the order of STATISTICS."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, size = len(words), len(data)
    share = lambda chars: (size - len(data.translate(None, chars))) / size
    lines = [line for line in data.split(b"\n") if line.strip()]
    return [
        float(n), sum(map(len, words)) / n, len(set(words)) / n, len(set(zip(words, words[1:]))) / n,
        sum(map(eq, words, words[1:])) / n, share(_CAPITALS), share(_DIGITS), share(b"#*$%&<>"), share(b"|"),
        share(b"!"), share(b".,;:?"), share(bytes(range(128, 256))), len(lines) / n, len(set(lines)) / len(lines),
    ]


@dataclass
class Trees:
    """Complete binary trees as arrays; node k of a tree has the children 2k+1 and 2k+2."""

    edges: list[np.ndarray]  # per statistic, the values that part its bins
    feature: np.ndarray  # (trees, inner nodes)
    cut: np.ndarray  # bins up to this go left
    value: np.ndarray  # (trees, leaves)
    start: float

    def binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, i]) for i, e in enumerate(self.edges)], axis=1)

    def raw(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(len(bins), self.start)
        rows = np.arange(len(bins))
        inner = self.feature.shape[1]
        for feature, cut, value in zip(self.feature, self.cut, self.value):
            node = np.zeros(len(bins), np.int64)
            while inner and node[0] < inner:  # all rows are on the same level
                node = 2 * node + 1 + (bins[rows, feature[node]] > cut[node])
            total += value[node - inner]
        return total

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.raw(self.binned(x)))) if len(x) else np.zeros(0)


def fit(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, leaf: int = 20, damp: float = 1.0) -> Trees:
    """Boosts trees on the logistic loss, choosing splits from histograms of gradients."""
    inner, leaves = 2**depth - 1, 2**depth
    if not len(y):
        return Trees([np.zeros(0)] * len(STATISTICS), np.zeros((0, inner), int), np.zeros((0, inner), int), np.zeros((0, leaves)), 0.0)
    edges = [np.unique(np.quantile(x[:, i], np.linspace(0, 1, bins + 1)[1:-1])) for i in range(x.shape[1])]
    p = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    model = Trees(edges, np.zeros((trees, inner), int), np.full((trees, inner), bins), np.zeros((trees, leaves)), float(np.log(p / (1 - p))))
    b = model.binned(x)
    raw = np.full(len(y), model.start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-raw))
        g, h = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            at = node - first
            best = np.zeros(width)
            for f in range(x.shape[1]):
                key = at * bins + b[:, f]
                sums = [np.bincount(key, w, width * bins).reshape(width, bins).cumsum(axis=1) for w in (g, h, np.ones(len(y)))]
                (gl, hl, nl), (ga, ha, na) = sums, (s[:, -1:] for s in sums)
                gain = gl**2 / (hl + damp) + (ga - gl) ** 2 / (ha - hl + damp) - ga**2 / (ha + damp)
                gain[(nl < leaf) | (na - nl < leaf)] = 0
                top = gain.argmax(axis=1)
                better = gain[np.arange(width), top] > best + 1e-9
                best[better] = gain[np.arange(width), top][better]
                nodes = first + np.flatnonzero(better)
                model.feature[t, nodes], model.cut[t, nodes] = f, top[better]
            node = 2 * node + 1 + (b[np.arange(len(y)), model.feature[t, node]] > model.cut[t, node])
        end = node - inner
        model.value[t] = rate * np.bincount(end, g, leaves) / (np.bincount(end, h, leaves) + damp)
        raw += model.value[t][end]
    return model


def measured(docs: DataFrame) -> DataFrame:
    """(doc_id, text) -> doc_id and an array of the text's statistics."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [statistics(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "x"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, x array<double>")


def held_out(doc_id: Column) -> Column:
    """A quarter of the ids, never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def learned(rows: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> Trees:
    """Trees for measured rows, fitted to the `max_rows` labelled ones that come first by a hash of their id."""
    known = labels.where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.avg("quality").alias("y")).where("y is not null")
    labelled = rows.join(known, "doc_id").withColumn("drawn", uniform(F.col("doc_id")))
    # The rows below a threshold of the hash are a few more than needed, so that tasks don't all send max_rows.
    share = min(1.0, 1.2 * (max_rows + 100) / max(1, labelled.count()))
    few = labelled.where(F.col("drawn") <= share)
    sample = few.orderBy("drawn", "x").limit(max_rows).select("x", "y").toPandas()
    return fit(np.array(sample["x"].tolist(), float).reshape(-1, len(STATISTICS)), sample["y"].to_numpy(float))


def some_labelled(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """The documents of the `max_rows` labelled ids that come first by a hash; no text is moved to find them."""
    known = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id").distinct()
    drawn = known.withColumn("drawn", uniform(F.col("doc_id")))
    share = min(1.0, 1.2 * (max_rows + 100) / max(1, known.count()))
    first = drawn.where(F.col("drawn") <= share).orderBy("drawn", "doc_id").limit(max_rows)
    return docs.join(F.broadcast(first.select("doc_id")), "doc_id", "left_semi")


def with_score(rows: DataFrame, model: Trees) -> DataFrame:
    """Rows of any kind with their `text` replaced by its `score`."""
    at = rows.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([statistics(t.as_py()) for t in batch.column(at)]).reshape(-1, len(STATISTICS))
            columns = batch.columns
            columns[at] = pa.array(model.score(x))
            yield pa.RecordBatch.from_arrays(columns, fields)

    schema = T.StructType([T.StructField("score", T.DoubleType()) if i == at else f for i, f in enumerate(rows.schema.fields)])
    fields = schema.names
    return rows.mapInArrow(run, schema)


def score_documents(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, cut: float = 0.7) -> DataFrame:
    """doc_id, held_out, score and predicted for every document; `labels` has doc_id and quality."""
    rows = frozen(measured(docs))
    model = learned(rows, labels, max_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(x))], ["doc_id", "score"])

    scored = rows.mapInArrow(run, "doc_id long, score double")
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= cut).cast("int").alias("predicted")
    )
