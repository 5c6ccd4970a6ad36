"""Finds benchmark passages in documents with a positional inverted index.

The index is a table that any benchmark can be looked up in.  Documents are cut into
blocks of bounded size; for every block and word there is one row with the word's
positions, so that a very common word is spread over all blocks.  One more row
for each block names its documents and their lengths.

A passage is looked up by windows of consecutive words.  The corpus counts of a window's
words order them from rarest to most common.  The rarest word's positions, moved
back by its place in the window, are the candidates, which are intersected with the
other words' positions one by one: what is left are exact phrases.  Beside them,
proximity matches are places where a window's rarest words all lie close to
each other in any order, as in a passage whose common words were edited.

Odd rows: null texts and those without words are in no window and contain none;
repeated documents are judged each; items of one id count once, and items without an
id are counted together but not listed; without documents the result is
empty, and without items nothing is contaminated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 10
# Proximity: so many of a window's rarest words, at most so many words from the rarest.
NEAR_WORDS = 4
NEAR_SPAN = 15
# Text bytes in a block, and of items that are looked up at once.
BLOCK_BYTES = 8 << 20
PART_BYTES = 32 << 20
# Pairs of a window and a position that are compared at once.
PAIRS = 1 << 20

INDEX = "block long, term string, n long, positions binary, doc_ids array<long>"
_ARROW = pa.schema(
    [("block", pa.int64()), ("term", pa.string()), ("n", pa.int64()), ("positions", pa.binary()), ("doc_ids", pa.list_(pa.int64()))]
)

# The byte that a word spells for each byte of text: digits, letters in lower case, and
# all of other scripts; 0 lies between words.
_SPELLED = np.zeros(256, np.uint8)
for _first, _last in (b"09", b"az", (0x80, 0xFF)):
    _SPELLED[_first : _last + 1] = np.arange(_first, _last + 1)
_SPELLED[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in order, and their number in each text."""
    texts = pc.fill_null(texts, "")
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    spelled = _SPELLED[np.frombuffer(data, np.uint8)[ends[0] : ends[-1]]] if data else np.zeros(0, np.uint8)
    ends = ends - ends[0]
    inside = spelled != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    # A text's first word doesn't go on with the last word of the text before.
    first = ends[:-1][ends[:-1] < len(spelled)]
    begins[first] = inside[first]
    at = np.flatnonzero(begins)
    letters = spelled[inside]
    offsets = np.append(np.cumsum(inside, dtype=np.int32)[at] - 1, len(letters)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(letters))
    return words, np.diff(np.searchsorted(at, ends))


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(sizes // BLOCK_BYTES)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            if a == b:
                continue
            words, counts = split_words(batch.column("text").slice(a, b - a))
            coded = words.dictionary_encode()
            # Sorted by word, then by position.
            order = np.sort((coded.indices.to_numpy().astype(np.int64) << 32) | np.arange(len(words)))
            positions, codes = (order & 0xFFFFFFFF).astype(np.int64), order >> 32
            n = np.bincount(codes, minlength=len(coded.dictionary))
            steps = np.diff(positions, prepend=0)
            firsts = np.cumsum(n) - n
            steps[firsts] = positions[firsts]
            ends = pa.py_buffer(np.append(0, 4 * np.cumsum(n)).astype(np.int32))
            packed = pa.Array.from_buffers(pa.binary(), len(n), [None, ends, pa.py_buffer(steps.astype("<i4"))])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(n), block)), coded.dictionary, pa.array(n), packed, pa.nulls(len(n), pa.list_(pa.int64()))],
                schema=_ARROW,
            )
            documents = {
                "block": block, "n": b - a, "positions": counts.astype("<i4").tobytes(),
                "doc_ids": batch.column("doc_id").slice(a, b - a).to_pylist(),
            }
            yield pa.RecordBatch.from_pylist([documents], _ARROW)
            block += 1


def write_index(docs: DataFrame, folder: str) -> None:
    """Stores the words of (doc_id, text) documents with all their positions in a new folder."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows.mapInArrow(_postings, INDEX).write.option("compression", "zstd").parquet(folder)


@dataclass
class Windows:
    """Different windows of items, sorted by their rarest word.

    `words` has a window's word codes, `places` their places in it from the rarest word to the most common;
    a short window repeats its rarest word.  `rare` has the codes of its rarest words.
    `first` and `number` find the windows of a rarest word, and items `item_of[items_from[w] : items_from[w + 1]]` have window w.
    """

    words: np.ndarray
    lengths: np.ndarray
    places: np.ndarray
    rare: np.ndarray
    first: np.ndarray
    number: np.ndarray
    items_from: np.ndarray
    item_of: np.ndarray


def item_windows(codes: np.ndarray, sizes: np.ndarray, items: np.ndarray, frequency: np.ndarray, window: int) -> Windows:
    """The windows of texts given as word codes; those with a word that no document has are left out."""
    starts = np.cumsum(sizes) - sizes
    per_text = np.where(sizes > 0, np.maximum(sizes - window + 1, 1), 0)
    text = np.repeat(np.arange(len(sizes)), per_text)
    begin = starts[text] + np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    length = np.minimum(sizes[text], window)
    inside = np.arange(window) < length[:, None]
    words = np.where(inside, np.append(codes, 0)[np.minimum(begin[:, None] + np.arange(window), len(codes))], -1)
    words, of = np.unique(words, axis=0, return_inverse=True)
    pairs = np.unique(np.stack([of.ravel(), items[text]], axis=1), axis=0)
    inside = words >= 0
    common = np.where(inside, frequency[words], np.iinfo(np.int64).max)
    places = np.argsort(common, axis=1, kind="stable")
    places = np.where(np.take_along_axis(inside, places, 1), places, places[:, :1])
    by_rarity = np.take_along_axis(words, places, 1)
    anchor = by_rarity[:, 0]
    rare = np.repeat(anchor[:, None], NEAR_WORDS, axis=1)
    known = np.ones(len(words), np.int64)
    for r in range(1, window):
        new = (by_rarity[:, r : r + 1] != rare).all(axis=1) & (known < NEAR_WORDS)
        rare[new, known[new]] = by_rarity[new, r]
        known += new
    order = np.argsort(anchor, kind="stable")
    order = order[common.min(axis=1)[order] > 0]
    n_items = np.bincount(pairs[:, 0], minlength=len(words))
    item_from = np.cumsum(n_items) - n_items
    item_of = [pairs[item_from[w] : item_from[w] + n_items[w], 1] for w in order]
    number = np.bincount(anchor[order], minlength=len(frequency))
    return Windows(
        words[order], inside.sum(axis=1)[order], places[order], rare[order], np.cumsum(number) - number, number,
        np.append(0, np.cumsum(n_items[order])), np.concatenate([np.zeros(0, np.int64), *item_of]),
    )


def _items(windows: Windows, found: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Different (document, item) pairs of found windows."""
    pairs = np.unique(np.stack([docs, found], axis=1), axis=0)
    n = windows.items_from[pairs[:, 1] + 1] - windows.items_from[pairs[:, 1]]
    nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    items = windows.item_of[np.repeat(windows.items_from[pairs[:, 1]], n) + nth]
    return np.unique(np.stack([np.repeat(pairs[:, 0], n), items], axis=1), axis=0)


def look_up(windows: Windows, codes: np.ndarray, counts: np.ndarray, positions: np.ndarray, doc_sizes: np.ndarray):
    """Matches in one block, whose words `codes`, in rising order, are at `positions` (counts[i] of them for codes[i]).

    Returns a mask of the block's words that lie in an exact phrase, and the (document,
    item) pairs of exact phrases and of proximity matches.
    """
    total = int(doc_sizes.sum())
    doc_ends = np.cumsum(doc_sizes)
    word_at = np.full(total, -1, np.int64)
    code_of = np.repeat(codes, counts)
    word_at[positions] = code_of
    keys = code_of * total + positions
    anchors = np.flatnonzero(windows.number[code_of])
    per_anchor = windows.number[code_of[anchors]]
    ends = np.cumsum(per_anchor)
    exact, near = [], []
    for a in range(0, int(ends[-1]) if len(ends) else 0, PAIRS):
        pair = np.arange(a, min(a + PAIRS, int(ends[-1])))
        which = np.searchsorted(ends, pair, side="right")
        at = positions[anchors[which]]
        w = windows.first[code_of[anchors[which]]] + pair - (ends[which] - per_anchor[which])
        doc = np.searchsorted(doc_ends, at, side="right")
        low, high = doc_ends[doc] - doc_sizes[doc], doc_ends[doc]

        start = at - windows.places[w, 0]
        left = np.flatnonzero((start >= low) & (start + windows.lengths[w] <= high))
        for r in range(1, windows.places.shape[1]):
            place = windows.places[w[left], r]
            left = left[word_at[start[left] + place] == windows.words[w[left], place]]
        exact.append(np.stack([w[left], start[left], doc[left]]))

        left = np.arange(len(pair))
        for r in range(1, NEAR_WORDS):
            base = windows.rare[w[left], r] * total
            soonest = base + np.maximum(at[left] - NEAR_SPAN, low[left])
            latest = base + np.minimum(at[left] + NEAR_SPAN, high[left] - 1)
            next_ = np.searchsorted(keys, soonest)
            left = left[keys[np.minimum(next_, len(keys) - 1)] <= np.where(next_ < len(keys), latest, -1)]
        near.append(np.stack([w[left], doc[left]]))
    none = np.zeros((3, 0), np.int64)
    w, start, doc = np.concatenate([none, *exact], axis=1)
    edges = np.bincount(start, minlength=total + 1) - np.bincount(start + windows.lengths[w], minlength=total + 1)
    near_w, near_doc = np.concatenate([none[:2], *near], axis=1)
    return np.cumsum(edges)[:total] > 0, _items(windows, w, doc), _items(windows, near_w, near_doc)


def _lists(pairs: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    """(row, index of a value) pairs, sorted by row -> a list of values for each of n rows."""
    ends = np.searchsorted(pairs[:, 0], np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values[pairs[:, 1]], pa.int64()))


FOUND = "block long, doc long, doc_id long, n_words long, hits array<long>, items array<long>, near_items array<long>"


def _looked_up(index: DataFrame, items: pa.Table, window: int) -> DataFrame:
    """What a part of the items finds in every document."""
    spark = index.sparkSession
    words, sizes = split_words(items.column("text").combine_chunks())
    coded = words.dictionary_encode()
    terms = spark.createDataFrame(pa.table({"term": coded.dictionary, "code": pa.array(np.arange(len(coded.dictionary)))}))
    # The terms of a part are bounded like its texts.
    postings = index.where("term is not null").join(F.broadcast(terms), "term")
    frequency = np.zeros(len(coded.dictionary), np.int64)
    for r in postings.groupBy("code").agg(F.sum("n").alias("n")).collect():
        frequency[r.code] = r.n
    numbered = items.column("item_id").combine_chunks().dictionary_encode(null_encoding="encode")
    ids = numbered.dictionary.to_numpy(zero_copy_only=False).astype(object)
    ids = np.array([None if i != i else i for i in ids] or [None], object)
    windows = item_windows(coded.indices.to_numpy().astype(np.int64), sizes, numbered.indices.to_numpy().astype(np.int64), frequency, window)

    def look(key: tuple[pa.Scalar], block: pa.Table) -> pa.Table:
        block = block.sort_by("code")  # the documents' row, without a code, comes last
        codes, counts = (block.column(c).to_numpy()[:-1].astype(np.int64) for c in ("code", "n"))
        *packed, doc_sizes = block.column("positions").to_pylist()
        steps = np.cumsum(np.frombuffer(b"".join(packed), "<i4"), dtype=np.int64)
        before = np.append(0, steps)[np.cumsum(counts) - counts]
        doc_sizes = np.frombuffer(doc_sizes, "<i4").astype(np.int64)
        doc_ids = block.column("doc_ids").to_pylist()[-1]
        hit, exact, near = look_up(windows, codes, counts, steps - np.repeat(before, counts), doc_sizes)
        at, n = np.flatnonzero(hit), len(doc_ids)
        doc_ends = np.cumsum(doc_sizes)
        hits = np.stack([np.searchsorted(doc_ends, at, side="right"), np.arange(len(at))], axis=1)
        return pa.table(
            {
                "block": pa.array([key[0].as_py()] * n, pa.int64()), "doc": pa.array(np.arange(n)), "doc_id": pa.array(doc_ids, pa.int64()),
                "n_words": pa.array(doc_sizes), "hits": _lists(hits, at, n), "items": _lists(exact, ids, n), "near_items": _lists(near, ids, n),
            }
        )

    rows = postings.select("block", "code", "n", "positions", F.lit(None).cast("array<long>").alias("doc_ids"))
    documents = index.where("term is null").select("block", F.lit(None).cast("long").alias("code"), "n", "positions", "doc_ids")
    return rows.union(documents).groupBy("block").applyInArrow(look, FOUND)


def find_phrases(spark: SparkSession, folder: str, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Looks (item_id, text) items up in a stored index.

    Returns for every document doc_id, n_words, n_hit (words inside an occurring window),
    items (ids of the items with one, in ascending order as text) and near_items (those with a proximity match).
    Items beyond PART_BYTES are looked up in several parts.
    """
    index = spark.read.schema(INDEX).parquet(folder)
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PART_BYTES
    found = None
    for part in range(parts):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        one = _looked_up(index, some.toArrow(), window)
        found = one if found is None else found.union(one)
    together = lambda c: F.array_distinct(F.flatten(F.collect_list(c))).alias(c)
    by_document = found.groupBy("block", "doc", "doc_id", "n_words").agg(together("hits"), together("items"), together("near_items"))
    as_text = lambda c: F.array_sort(F.col(c).cast("array<string>")).alias(c)
    return by_document.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), as_text("items"), as_text("near_items"))


def contaminated(spark: SparkSession, folder: str, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every indexed document's words inside item windows, and which items they are from."""
    return find_phrases(spark, folder, items, window).select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
