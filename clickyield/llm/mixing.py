"""Mixes sources to target weights by pivotal dependent rounding.

Every document of a source gets the same expected number of copies: the
source's target words over its words.  The whole part is taken as it is.  The
fractions are rounded in pairs: words are moved at random from one document of
the pair to the other until one of them has a whole copy or none; the other one
stays open and meets the next.  A source's words never change on the way.

Pairs meet in groups of up to about 64 documents of a source with similar
length; what each group leaves open goes up a tree of such groups.  The one
document that each length leaves in the end is rounded to the nearest, longest
first, and passes its error on to the shorter ones, so a source misses its
target by about half of a short document.  A source of any size is spread over many
groups, and every draw is a hash of the documents' ids, so reruns agree.

Odd rows: a null text has no words; documents without words cost nothing and
take only the whole part of their copies; a null source is a source of its own,
last in order; repeated rows are rounded each; an empty table gives an empty
result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickyield.llm.columns import WORD, free_name, frozen, let, uniform

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_COPIES = 2.0
GROUP = 64
_OPEN = "struct<size:bigint,open:double,id:bigint,nth:int,whole:int>"


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, limit: float = MAX_COPIES) -> DataFrame:
    """(source, size) per source -> the same with `target` words.

    Sources in code point order, null last, weigh `weights` in turn and share
    `share` times all words; a target stops at `limit` times its source, and the
    excess is shared again.  That settles at one level per unit of weight, found
    by taking the sources in the order in which they reach their limits.
    One row per source, so the windows over all of them are small.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.get(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))))
    weighed = sizes.withColumn("weight", turn.cast("double")).withColumn("limit", F.col("size") * F.lit(limit))
    full = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = full.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = share * F.sum("size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rest = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = weighed.withColumn("level", left / rest)
    # The first source that stays below its limit sets the level for all after it.
    free = F.min(F.when(F.col("level") * F.col("weight") < F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)
    return level.select("source", "size", F.least("limit", F.coalesce(free["level"] * F.col("weight"), F.col("limit"))).alias("target"))


def _meet(items: Column, seed: Column) -> Column:
    """Rounds an array of open documents pair by pair; gives the settled ones and the one left open."""

    def pair(state: Column, b: Column) -> Column:
        a = state["left"]
        up = F.least(a["size"] * (1 - a["open"]), b["size"] * b["open"])  # words that a can take from b
        down = F.least(a["size"] * a["open"], b["size"] * (1 - b["open"]))
        rises = uniform(seed, a["id"], a["nth"], b["id"], b["nth"]) * (up + down) < down
        moved = F.when(rises, up).otherwise(-down)
        a_open, b_open = a["open"] + moved / a["size"], b["open"] - moved / b["size"]
        # Which of the two became whole follows from the smaller bound, not from the rounded quotient.
        a_whole = F.when(rises, a["size"] * (1 - a["open"]) <= b["size"] * b["open"]).otherwise(
            a["size"] * a["open"] <= b["size"] * (1 - b["open"])
        )
        one = lambda x, whole: F.struct(
            x["size"].alias("size"), F.lit(0.0).alias("open"), x["id"].alias("id"), x["nth"].alias("nth"),
            (x["whole"] + whole.cast("int")).alias("whole"),
        ).cast(_OPEN)
        some = lambda x, o: F.struct(
            x["size"].alias("size"), o.alias("open"), x["id"].alias("id"), x["nth"].alias("nth"), x["whole"].alias("whole")
        ).cast(_OPEN)
        return F.struct(
            F.when(a_whole, some(b, b_open)).otherwise(some(a, a_open)).alias("left"),
            F.concat(state["done"], F.array(F.when(a_whole, one(a, rises)).otherwise(one(b, ~rises)))).alias("done"),
        ).cast(f"struct<left:{_OPEN},done:array<{_OPEN}>>")

    start = F.struct(items[0].alias("left"), F.array().alias("done")).cast(f"struct<left:{_OPEN},done:array<{_OPEN}>>")
    return F.aggregate(F.slice(items, 2, F.greatest(F.size(items) - 1, F.lit(0))), start, pair)


def _settle(items: Column) -> Column:
    """Rounds the open documents of a source, one of each length, passing the error on."""

    def one(state: Column, x: Column) -> Column:
        owed = state["owed"] + x["size"] * x["open"]
        rises = 2 * owed >= x["size"]
        settled = x.withField("whole", x["whole"] + rises.cast("int")).withField("open", F.lit(0.0)).cast(_OPEN)
        return F.struct(
            (owed - F.when(rises, x["size"]).otherwise(F.lit(0))).cast("double").alias("owed"),
            F.concat(state["done"], F.array(settled)).alias("done"),
        ).cast(f"struct<owed:double,done:array<{_OPEN}>>")

    start = F.struct(F.lit(0.0).alias("owed"), F.array().alias("done")).cast(f"struct<owed:double,done:array<{_OPEN}>>")
    return F.aggregate(items, start, one)["done"]


def copies(measured: DataFrame, seed: int = 0, **targets) -> DataFrame:
    """(doc_id, source, size) rows -> the same with nth, source_size, target and copies.

    nth numbers rows that are equal in all three columns.
    """
    same = Window.partitionBy("doc_id", "source", "size").orderBy(F.lit(0))
    rows = frozen(measured.withColumn("nth", F.row_number().over(same)))
    by_source = frozen(rows.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")))
    target = source_targets(by_source.select("source", "size"), **targets).withColumnsRenamed({"source": "s", "size": "source_size"})
    counts = by_source.select(F.col("source").alias("s_"), F.ceil(F.col("n") / GROUP).alias("groups"))
    plan = frozen(target.join(counts, F.col("s").eqNullSafe(F.col("s_"))).drop("s_"))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    placed = rows.join(plan, F.col("source").eqNullSafe(F.col("s")), "left").withColumn("expected", expected)
    whole = F.floor("expected").cast("int")
    item = F.struct("size", (F.col("expected") - whole).alias("open"), F.col("doc_id").alias("id"), "nth", whole.alias("whole")).cast(_OPEN)
    items = placed.select(
        "source", "source_size", "target", item.alias("item"),
        F.floor(F.log2(F.col("size") + 1)).alias("length"),
        F.pmod(F.xxhash64(F.lit(seed), "doc_id", "nth"), F.col("groups")).alias("group"),
    )
    settled_already = (F.col("item.open") == 0) | (F.col("item.size") == 0)
    done = [items.where(settled_already).select("source", "source_size", "target", "item")]
    open_, level = items.where(~settled_already), 0
    groups = plan.agg(F.max("groups")).first()[0] or 1
    while True:
        met = frozen(
            open_.groupBy("source", "source_size", "target", "length", "group").agg(
                let(F.sort_array(F.collect_list("item"), asc=False), lambda x: _meet(x, F.lit(seed + level))).alias("met")
            )
        )
        done.append(met.select("source", "source_size", "target", F.explode("met.done").alias("item")))
        last = met.select("source", "source_size", "target", F.col("met.left").alias("item"), "length", "group")
        if groups == 1:
            break
        open_ = last.withColumn("group", F.floor(F.col("group") / GROUP))
        groups, level = -(-groups // GROUP), level + 1
    ends = last.groupBy("source", "source_size", "target").agg(F.sort_array(F.collect_list("item"), asc=False).alias("items"))
    done.append(ends.select("source", "source_size", "target", F.explode(_settle(F.col("items"))).alias("item")))
    every = done[0]
    for part in done[1:]:
        every = every.union(part)
    return every.select(
        F.col("item.id").alias("doc_id"), "source", F.col("item.size").alias("size"), F.col("item.nth").alias("nth"),
        "source_size", "target", F.col("item.whole").alias("copies"),
    )


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_report(docs: DataFrame, seed: int = 0, **targets) -> DataFrame:
    """doc_id, size, source_size, target and taken (words) for every document."""
    measured = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return copies(measured, seed, **targets).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def mix(docs: DataFrame, seed: int = 0, **targets) -> DataFrame:
    """docs with every row repeated as often as the mix takes it."""
    size, nth, times, d, s, w, n = (free_name(docs, c) for c in ("_size", "_nth", "_copies", "_d", "_s", "_w", "_n"))
    rows = docs.withColumn(size, word_count(F.col("text")))
    taken = copies(rows.select("doc_id", "source", F.col(size).alias("size")), seed, **targets).where("copies > 0")
    taken = taken.select(
        F.col("doc_id").alias(d), F.col("source").alias(s), F.col("size").alias(w), F.col("nth").alias(n), F.col("copies").alias(times)
    )
    same = Window.partitionBy("doc_id", "source", size).orderBy(F.lit(0))
    rows = rows.withColumn(nth, F.row_number().over(same))
    match = (
        F.coalesce("doc_id", F.lit(0)) == F.coalesce(d, F.lit(0))
    ) & F.col("doc_id").eqNullSafe(F.col(d)) & F.col("source").eqNullSafe(F.col(s)) & (F.col(size) == F.col(w)) & (F.col(nth) == F.col(n))
    return rows.join(taken, match).select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col(times))).alias(nth)).drop(nth)
