"""Document fingerprints that stay alike when a text is edited.

A walker reads a text from its start; at every step a shared random table says
for the character under it whether it moves on or stays.  Two texts send their
walkers on the same way, and after an edit these soon fall into step again: few
edits leave most steps over the same characters, so edit distance becomes the
number of steps that differ.  A fingerprint samples 128 of the steps up to the text's end,
eight bits from each, at places that hardly change with the text's length.

Long texts are cut where their own characters say so, about every 8,000, and each
piece has a walker of its own; an edit moves no other piece's borders.  So a text of any
length is walked in bounded steps, side by side with others in numpy.

The share of equal samples is the likeness of two texts.  Texts alike enough to be linked agree in at least
one band of samples.  So bands find all candidates without comparing all pairs, likeness verifies them,
and linked texts are joined into groups.

Odd rows: null and empty texts share one fingerprint; equal texts have equal
fingerprints; repeated ids lie side by side, ordered by text; null ids come last;
an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickyield.llm.columns import frozen, stored
from clickyield.llm.components import components

SAMPLES = 128
GRAM = 4
_STEPS = 4096
_CHARACTERS = 4_000_000  # that walk at a time
# A piece ends where the hash of 8 characters has 13 zeros, and after 2^15 characters at the latest.
_CUT_GRAM, _CUT_BITS, _LONGEST = 8, 13, 1 << 15


@lru_cache(maxsize=1)
def _shared() -> tuple[np.ndarray, list[np.ndarray]]:
    """The table of moves by step and character class, and each sample's possible steps.

    Sample s takes the step with the lowest of s's random numbers among the
    piece's steps.  Only record lows can be that, and the next record's place
    follows from the present low, so no number per step is drawn.
    """
    rng = np.random.default_rng(20_240_229)
    moves = rng.integers(0, 2, (_STEPS, 256), dtype=np.int32)
    moves[:, 0] = 0  # a walker that reaches the end stays there
    records = []
    for _ in range(SAMPLES):
        at, low, found = 0, rng.random(), [0]
        while at < 1 << 40:
            at += int(rng.geometric(max(low, 1e-15)))
            low *= rng.random()
            found.append(at)
        records.append(np.array(found))
    return moves, records


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _pieces(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the pieces of a text start, and a name for each that follows from its first characters."""
    n = len(text) - _CUT_GRAM + 1
    if n <= 1:
        return np.zeros(1, np.int64), np.zeros(1, np.uint64)
    grams = np.zeros(n, np.uint64)
    for i in range(_CUT_GRAM):
        grams = grams << np.uint64(8) | text[i : n + i]
    names = _mixed(grams)
    cuts, starts = np.flatnonzero(names >> np.uint64(64 - _CUT_BITS) == 0), [0]
    for cut in (*cuts[cuts > 0].tolist(), len(text)):
        starts += range(starts[-1] + _LONGEST, cut, _LONGEST)
        if cut < len(text):
            starts.append(cut)
    starts = np.array(starts)
    own = names[np.minimum(starts, n - 1)]
    own[0] = 0
    return starts, own


def _walk(pieces: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Character classes of pieces, longest first -> each one's steps to its end, and its (piece, sample) bytes."""
    moves, records = _shared()
    sizes = np.array([len(p) for p in pieces])
    gap = np.zeros(GRAM, np.uint8)
    x = np.concatenate([part for p in pieces for part in (p, gap)])
    starts = np.cumsum(sizes + GRAM) - sizes - GRAM
    # Three steps for a character are enough to reach the end.
    steps = 3 * sizes + 1
    alive = np.searchsorted(-steps, -np.arange(steps[0]), "left")  # pieces that still walk at each step
    base = np.cumsum(alive) - alive
    path = np.empty(int(alive.sum()), np.int32)
    now = starts.astype(np.int32)
    for step, (at, m) in enumerate(zip(base.tolist(), alive.tolist())):
        own = now[:m]
        path[at : at + m] = own
        own += moves[step % _STEPS].take(x.take(own))
    # The first step at each piece's end.
    each, low, high = np.arange(len(sizes)), np.zeros(len(sizes), np.int64), steps - 1
    while (low < high).any():
        middle = (low + high) // 2
        there = path[base[middle] + each] >= starts + sizes
        low, high = np.where(there, low, np.minimum(middle + 1, high)), np.where(there, middle, high)
    walked = np.maximum(low, 1)
    chosen = np.stack([r[np.searchsorted(r, walked) - 1] for r in records], axis=1)
    place = path[base[chosen] + each[:, None]]
    gram = np.zeros(place.shape, np.uint32)
    for i in range(GRAM):
        gram = gram * np.uint32(0x01000193) + x[np.minimum(place + i, len(x) - 1)]
    return walked, (gram * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)


def _classes(text: str | None) -> np.ndarray:
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4")
    return (codes * np.uint32(0x9E3779B1) % np.uint32(255) + 1).astype(np.uint8)


def fingerprints(texts: list[str | None]) -> np.ndarray:
    """One row of SAMPLES bytes for each text."""
    pieces, names, counts = [], [], []
    for text in map(_classes, texts):
        starts, own = _pieces(text)
        pieces += np.split(text, starts[1:])
        names.append(own)
        counts.append(len(starts))
    order = sorted(range(len(pieces)), key=lambda i: -len(pieces[i]))
    walked, bytes_ = np.zeros(len(pieces), np.int64), np.zeros((len(pieces), SAMPLES), np.uint8)
    at = 0
    while at < len(order):
        end, held = at, 0
        while end < len(order) and (end == at or held + len(pieces[order[end]]) <= _CHARACTERS):
            held += len(pieces[order[end]])
            end += 1
        some = order[at:end]
        walked[some], bytes_[some] = _walk([pieces[i] for i in some])
        at = end
    # Each sample draws one of the text's pieces, in proportion to their steps.
    seeds = np.arange(1, SAMPLES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    out, first = np.zeros((len(texts), SAMPLES), np.uint8), 0
    for row, (own, n) in enumerate(zip(names, counts)):
        mine = slice(first, first + n)
        if n == 1:
            out[row] = bytes_[first]
        else:
            drawn = ((_mixed(own[:, None] ^ seeds) >> np.uint64(11)) + np.uint64(1)) * 2.0**-53
            piece = (-np.log(drawn) / walked[mine, None]).argmin(axis=0)
            out[row] = bytes_[mine][piece, np.arange(SAMPLES)]
        first += n
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a == b).mean(axis=-1)


def edited(text: str | None, other: str | None) -> str:
    """text with its last third replaced by as much of the beginning of the other."""
    text, n = text or "", len(text or "") // 3
    return text[: len(text) - n] + (other or "")[:n]


_DONE = "n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"
_ROW = f"part int, role string, text string, doc_id long, {_DONE}"


def _compared(doc_ids: list, texts: list, following: list) -> list[tuple]:
    """Rows of doc_id and _DONE for texts and the texts that follow them."""
    changed = [edited(a, b) for a, b in zip(texts, following)]
    every = list(dict.fromkeys([*((t or "") for t in texts), *changed, *((t or "") for t in following)]))
    index = {t: i for i, t in enumerate(every)}
    prints = fingerprints(every)
    own, new, after = (prints[[index[t or ""] for t in ts]] for ts in (texts, changed, following))
    return [
        (i, len(t or ""), hashlib.sha256(c.encode("utf-8", "surrogatepass")).digest(), a.tobytes(), b.tobytes(), x, y)
        for i, t, c, a, b, x, y in zip(doc_ids, texts, changed, own, new, likeness(own, new).tolist(), likeness(own, after).tolist())
    ]


_TYPES = [("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.binary()), ("fingerprint", pa.binary()),
          ("edited_fingerprint", pa.binary()), ("near_edited", pa.float64()), ("near_next", pa.float64())]
_ALL = pa.schema([("part", pa.int32()), ("role", pa.string()), ("text", pa.string()), *_TYPES])


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares each row with the next; a partition's first and last text are handed on to be matched with its neighbours."""
    part, last = TaskContext.get().partitionId(), None
    record = lambda role, text, row: dict(zip(_ALL.names, (part, role, text, *row)))
    nothing = (None,) * (len(_TYPES) - 1)
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            some = batch.slice(at, 2000)
            rows = list(zip(some.column("doc_id").to_pylist(), some.column("text").to_pylist()))
            made = []
            if last is None:
                made.append(record("first", rows[0][1], (None, *nothing)))
            else:
                rows.insert(0, last)
            last = rows[-1]
            if len(rows) > 1:
                ids, texts = zip(*rows)
                made += [record("done", None, row) for row in _compared(ids[:-1], texts[:-1], texts[1:])]
            yield pa.RecordBatch.from_pylist(made, _ALL)
    if last is not None:
        yield pa.RecordBatch.from_pylist([record("last", last[1], (last[0], *nothing))], _ALL)


def _across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            rows = _compared(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "following")))
            yield pa.RecordBatch.from_pylist([dict(zip([n for n, _ in _TYPES], r)) for r in rows], pa.schema(_TYPES))


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited text, their likeness, and the text's `near_group`; see `edited`.

    A text's other is the next one in descending doc_id, and the first for the last.
    """
    rows = with_groups(_compared_texts(docs))
    hashes = ("edited_sha256", "fingerprint", "edited_fingerprint")
    return rows.select(*(F.lower(F.hex(c)).alias(c) if c in hashes else F.col(c) for c in rows.columns))


def _compared_texts(docs: DataFrame) -> DataFrame:
    order = F.col("doc_id").desc_nulls_last()
    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange(order, F.length("text"))
        .sortWithinPartitions(order, F.length("text"), "text")
    )
    rows = stored(ordered.mapInArrow(_in_order, _ROW), "compared-texts")
    # Only the partitions' numbers are put in order; the last one is followed by the first.
    parts = rows.where("role = 'last'").select("part")
    along = Window.orderBy("part")
    following = parts.select("part", F.coalesce(F.lead("part").over(along), parts.select(F.min("part")).scalar()).alias("next"))
    tops = rows.where("role = 'first'").select(F.col("part").alias("next"), F.col("text").alias("following"))
    open_ = rows.where("role = 'last'").select("part", "doc_id", "text").join(following, "part").join(tops, "next")
    columns = [n for n, _ in _TYPES]
    return rows.where("role = 'done'").select(columns).union(
        open_.select("doc_id", "text", "following").mapInArrow(_across, f"doc_id long, {_DONE}")
    )


def _edges(least: float) -> list[int]:
    """Where the bands start and end: an even number of them, more than the samples in which linked texts can differ.

    So linked texts agree in a whole band, and in some pair of neighbouring bands they differ in one sample at most.
    """
    differing = SAMPLES - math.ceil(least * SAMPLES)
    count = 2 * (differing // 2 + 1)
    return [i * SAMPLES // count for i in range(count + 1)]


def _shared_bands(prints: DataFrame, edges: list[int]) -> DataFrame:
    """(print_id, i, band, v, n) for every band i that n > 1 fingerprints share; v is the smallest of their ids."""
    hashes = [F.xxhash64(F.lit(i), F.substring("fingerprint", a + 1, b - a)) for i, (a, b) in enumerate(pairwise(edges))]
    rows = lambda: prints.select("print_id", F.posexplode(F.array(*hashes)).alias("i", "band"))
    # A table of its own, so that Spark can split a very common band in the join.
    firsts = frozen(rows().groupBy("band").agg(F.min("print_id").alias("v"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    return frozen(rows().join(firsts, "band"))


def _links_to_firsts(prints: DataFrame, shared: DataFrame, least: float) -> DataFrame:
    """Pairs (u, v) of likeness `least` or more, where v is the first of a band they share."""
    pairs = shared.where("print_id != v").select(F.col("print_id").alias("u"), "v").distinct()
    one = lambda name, to: prints.select(F.col("print_id").alias(to), F.col("fingerprint").alias(name))
    both = pairs.join(one("a", "u"), "u").join(one("b", "v"), "v")
    sample = lambda c, i: F.substring(c, i, F.lit(1))
    equal = F.size(F.filter(F.sequence(F.lit(1), F.lit(SAMPLES)), lambda i: sample(F.col("a"), i) == sample(F.col("b"), i)))
    return both.where(equal >= least * SAMPLES).select("u", "v")


def _open(rows: DataFrame, key: str) -> DataFrame:
    """The keys whose rows belong to several components, with their number of rows."""
    ends = F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("size")
    return frozen(rows.groupBy(key).agg(*ends).where("low < high").select(key, "size"))


def _links_between(placed: DataFrame, shared: DataFrame, edges: list[int], least: float, common: int, block: int) -> DataFrame:
    """Pairs (u, v) of components that hold texts of likeness `least` or more; all such components are connected by them.

    In a band of more than `common` texts, only those are compared that also agree in the neighbouring band
    but for one sample.  What still is more than `block` texts is compared block by block, in tasks of their own.
    """
    rows = shared.select("print_id", "i", "band", "n").join(placed.select("print_id", "component", "fingerprint"), "print_id")
    rows = rows.join(_open(rows, "band").drop("size"), "band")
    starts, other = F.array(*map(F.lit, edges)), F.col("i").bitwiseXOR(F.lit(1))
    half = F.substring("fingerprint", starts[other] + 1, starts[other + 1] - starts[other])
    without = lambda k: F.concat(F.substring(half, F.lit(1), k), F.substring(half, k + 2, F.lit(SAMPLES)))
    widest = max(b - a for a, b in pairwise(edges))
    finer = F.transform(F.sequence(F.lit(0), F.lit(widest - 1)), lambda k: F.xxhash64("band", k, without(k)))
    keyed = rows.select("print_id", "component", F.explode(F.when(F.col("n") > common, finer).otherwise(F.array("band"))).alias("key"))
    blocks = F.ceil(F.col("size") / block)
    own = F.pmod(F.xxhash64("print_id"), blocks)
    cells = (
        keyed.join(_open(keyed, "key"), "key")
        .select("key", "print_id", "component", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("with"))
        .select("key", F.least("own", "with").alias("a"), F.greatest("own", "with").alias("b"), "own", "component", "print_id")
        .join(placed.select("print_id", "fingerprint"), "print_id")
        .select("key", "a", "b", "own", "component", "fingerprint")
    )
    sorted_ = cells.repartition("key", "a", "b").sortWithinPartitions("key", "a", "b", "own")
    return sorted_.mapInArrow(lambda batches: _compare_cells(batches, least), "u long, v long").distinct()


def _compare_cells(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Rows ordered by cell (key, a, b) and block -> the links in each cell, which may go on in the next batch."""
    held = None
    for batch in chain(batches, [None]):
        if batch is not None:
            numbers = np.stack([batch.column(c).to_numpy() for c in ("key", "a", "b", "own", "component")], axis=1)
            prints = np.frombuffer(b"".join(batch.column("fingerprint").to_pylist()), np.uint8).reshape(-1, SAMPLES)
            held = (numbers, prints) if held is None else (np.concatenate([held[0], numbers]), np.concatenate([held[1], prints]))
        if held is None:
            return
        numbers, prints = held
        borders = [0, *(np.flatnonzero((numbers[1:, :3] != numbers[:-1, :3]).any(axis=1)) + 1).tolist()]
        if batch is None:
            borders.append(len(numbers))
        found = []
        for start, end in pairwise(borders):
            _, a, b, *_ = numbers[start]
            first = int((numbers[start:end, 3] == a).sum()) if a != b else None
            found += _linked(numbers[start:end, 4].copy(), prints[start:end], first, least)
        held = numbers[borders[-1] :], prints[borders[-1] :]
        yield pa.RecordBatch.from_arrays([pa.array([pair[i] for pair in found], pa.int64()) for i in (0, 1)], ["u", "v"])


def _linked(component: np.ndarray, prints: np.ndarray, first: int | None, least: float) -> list[tuple[int, int]]:
    """Links between components: among all rows, or between the `first` rows and the others.

    Components that a link joins are one from then on, so there are fewer links than rows.
    """
    found = []
    for row in range(len(component) if first is None else first):
        after = row + 1 if first is None else first
        others = after + np.flatnonzero(component[after:] != component[row])
        if len(others):
            near = others[likeness(prints[others], prints[row]) >= least]
            for joined in np.unique(component[near]).tolist():
                found.append((int(component[row]), joined))
                component[component == joined] = component[row]
    return found


def _with_component(prints: DataFrame, by: str, links: DataFrame) -> DataFrame:
    """prints with `component`: that of the column `by` in the graph of links, or its own value without any."""
    linked = components(links)
    rest = [c for c in prints.columns if c != "component"]
    return prints.join(linked, prints[by] == linked.node, "left").select(*rest, F.coalesce(linked.component, prints[by]).alias("component"))


def with_groups(compared: DataFrame, least: float = 0.8, common: int = 1000, block: int = 2000) -> DataFrame:
    """Rows with doc_id and fingerprint plus `near_group`, the smallest doc_id of the texts linked to a row's.

    All texts of likeness `least` or more are linked, directly or through others.  Most are linked to the first text
    of a band, which takes one comparison for each; then only texts of different components are left to compare.
    """
    prints = stored(
        compared.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).withColumn("print_id", F.xxhash64("fingerprint")), "fingerprints"
    )
    edges = _edges(least)
    shared = _shared_bands(prints, edges)
    placed = _with_component(prints, "print_id", _links_to_firsts(prints, shared, least))
    placed = _with_component(placed, "component", _links_between(placed, shared, edges, least, common, block))
    groups = placed.groupBy("component").agg(F.min("least").alias("near_group"))
    named = placed.join(groups, "component").select(F.col("fingerprint").alias("of"), "near_group")
    return compared.join(named, F.col("fingerprint") == F.col("of")).select(*compared.columns, "near_group")
