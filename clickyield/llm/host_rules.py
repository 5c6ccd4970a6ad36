"""Quality rules for documents, with a verdict on whole hosts.

A document fails on its own if it is very short or mostly repeats itself.  A
host whose documents fail most of the time is rejected as a whole: its failure
rate is shrunk towards that of all hosts with a beta prior fitted to them, so a
host with few documents is not judged by one or two bad ones.

Everything is built-in DataFrame functions.  Each document is measured once in
the scan; hosts are summed before the shuffle and only rejected ones are joined
back.

Odd rows: a null or empty text has no words and fails; a null host is a host of
its own; repeated rows are judged each; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyield.llm.columns import GAP, WORD, free_name, frozen, let

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SYMBOLS = "#*$%&|<>"
# A host is rejected once its failure rate is above this with the given certainty (in standard deviations).
MAX_HOST_FAILURES = 0.5
CERTAINTY = 2.0


def _repeated_words(words: Column) -> Column:
    """Words inside 8-word windows that occur twice or more in the array."""

    def covered(starts: Column) -> Column:
        step = lambda s, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - s, F.lit(WINDOW)))
        return F.aggregate(F.transform(starts, step), F.lit(0), lambda a, b: a + b)

    def repeated_starts(ranked: Column) -> Column:
        same = lambda w, k: w["h"] == F.get(ranked, k)["h"]
        return F.sort_array(
            F.filter(
                F.transform(ranked, lambda w, k: F.when(same(w, k - 1) | same(w, k + 1), w["i"])),
                lambda i: i.isNotNull(),
            )
        )

    def of_windows(windows: Column) -> Column:
        # Only a text with a repeated window has its windows sorted.
        ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(
            F.size(F.array_distinct(windows)) < F.size(windows),
            let(let(ranked, repeated_starts), covered),
        ).otherwise(F.lit(0))

    windows = let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda hashes: F.transform(
            F.sequence(F.lit(1), F.size(hashes) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(hashes, i, WINDOW))
        ),
    )
    return F.when(F.size(words) > WINDOW, let(windows, of_windows)).otherwise(F.lit(0))


def rule_counts(text: Column) -> Column:
    """A struct of the counts that the rules read, and their verdict on the text.

    n_words; word_chars (characters in words); n_symbols; n_dup_lines (lines
    with a word that equal an earlier one); n_repeat_words (words inside
    8-word windows that occur twice or more in the text); base_failed.
    """

    def counts(words: Column, lines: Column, body: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(body, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    body = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(body, GAP), lambda w: w != "")
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD))
    measured = let(words, lambda w: let(lines, lambda x: counts(w, x, body)))
    failed = lambda r: (r["n_words"] < MIN_WORDS) | (100 * r["n_repeat_words"] > MAX_REPEATED_PERCENT * r["n_words"])
    return let(measured, lambda r: r.withField("base_failed", failed(r)))


def beta_prior(groups: DataFrame) -> tuple[float, float]:
    """Mean and weight (in cases) of the beta prior that fits the groups' (n, failed).

    The mean is the common failure rate; the weight follows from how much the
    groups' own rates differ beyond chance (method of moments), and lies between
    2 and 10,000.
    """
    rate = F.col("failed") / F.col("n")
    total = groups.agg(
        F.sum("n").alias("n"),
        F.sum("failed").alias("failed"),
        F.sum(F.col("n") * rate * rate).alias("squares"),
        F.count(F.lit(1)).alias("groups"),
    ).first()
    cases = total.n or 1
    mean = (total.failed or 0) / cases
    chance = mean * (1 - mean) * total.groups / cases
    spread = max((total.squares or 0) / cases - mean**2 - chance, 1e-9)
    return mean, min(max(mean * (1 - mean) / spread - 1, 2.0), 10_000.0)


def lower_bound(rate: Column, cases: Column, certainty: float) -> Column:
    """What a beta-distributed rate exceeds with the given certainty, in standard deviations."""
    return rate - certainty * F.sqrt(rate * (1 - rate) / (cases + 1))


def host_verdicts(failures: DataFrame) -> DataFrame:
    """(host, n, failed) per host -> the same with `rate`, shrunk to the hosts' prior, and `rejected`."""
    mean, weight = beta_prior(failures)
    rate = (F.col("failed") + mean * weight) / (F.col("n") + weight)
    rejected = lower_bound(rate, F.col("n") + weight, CERTAINTY) > MAX_HOST_FAILURES
    return failures.select("host", "n", "failed", rate.alias("rate"), rejected.alias("rejected"))


def _failures(measured: DataFrame) -> DataFrame:
    failed = F.sum(F.col("base_failed").cast("long"))
    return frozen(measured.groupBy("host").agg(F.count(F.lit(1)).alias("n"), failed.alias("failed")))


def judge_documents(docs: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """doc_id, the rules' counts, base_failed, host_rate and kept for every document."""
    measured = frozen(
        docs.select("doc_id", F.col(host).alias("host"), rule_counts(F.col(text)).alias("rules"))
        .select("doc_id", "host", "rules.*")
    )
    verdicts = host_verdicts(_failures(measured)).select(
        F.col("host").alias("_host"), F.col("rate").alias("host_rate"), "rejected"
    )
    return measured.join(verdicts, F.col("host").eqNullSafe(F.col("_host")), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "host_rate", (~F.col("base_failed") & ~F.col("rejected")).alias("kept"),
    )


def keep_good_documents(docs: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """The documents that pass the rules and whose host does, with docs' columns.

    The rules are computed in each of two scans, which costs less than moving
    the texts to join a verdict on every document.
    """
    failed = rule_counts(F.col(text))["base_failed"]
    measured = docs.select(F.col(host).alias("host"), failed.alias("base_failed"))
    bad_host = free_name(docs, "_bad_host")
    bad = host_verdicts(_failures(measured)).where("rejected").select(F.col("host").alias(bad_host))
    return docs.where(~failed).join(bad, F.col(host).eqNullSafe(F.col(bad_host)), "left_anti")
