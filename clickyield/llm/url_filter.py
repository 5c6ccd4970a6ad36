"""Judges urls by hand-made rules and by their host's reputation.

A rule names a host with all its subdomains and a path's beginning; the longest
that fits decides.  Every other url is judged by its host: labelled pages are
counted per host, and the host's share of bad pages is shrunk towards that of
its registered domain, which is shrunk towards that of its suffix (`com`,
`co.uk`), each by a beta prior fitted to the level.  A host is blocked when the
lower bound of that rate is above a limit, so an unknown host is never blocked
for what it might be.  Labels come from the quality model's scores of the pages' text.

Pages are summed per host before any shuffle; one row per host is joined back.

Odd rows: a url that is null or has no `://` has an empty host and path and is
judged as the host ""; repeated pages count and are judged each; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyield.llm import quality_model
from clickyield.llm.columns import frozen
from clickyield.llm.host_rules import beta_prior, lower_bound

MAX_BAD = 0.5
CERTAINTY = 2.0
# Second labels that make a suffix of two labels under a country's domain.
SHARED_SECOND = ("ac", "co", "com", "edu", "gov", "go", "mil", "ne", "net", "or", "org")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The part after `://` up to `/`, `?`, `#` or the end, with A-Z in lower case; then the rest up to `?` or `#`."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule (verdict, `host/path`) that fits, and its verdict; null where none does."""
    rule = verdict = F.lit(None).cast("string")
    for says, text in sorted(rules, key=lambda r: len(r[1])):
        name, _, start = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def visible_text(html: Column) -> Column:
    """What a reader sees of a page without menus and footers, a line for each block."""
    shown = F.regexp_replace(html, r"(?is)<!--.*?-->|<(script|style|head|nav|footer|noscript|template)\b.*?</\1\s*>", " ")
    lines = F.regexp_replace(shown, r"(?i)<br\b[^>]*>|</(?:p|div|li|tr|h[1-6]|article|section)\s*>", "\n")
    text = F.regexp_replace(lines, r"<[^>]*>", "")
    for entity, character in (("lt", "<"), ("gt", ">"), ("quot", '"'), ("#39", "'"), ("nbsp", " "), ("amp", "&")):
        text = F.replace(text, F.lit(f"&{entity};"), F.lit(character))
    return F.trim(text)


def with_outcomes(pages: DataFrame, docs: DataFrame, labels: DataFrame, good: float = 0.5) -> DataFrame:
    """(page_id, url, html) -> page_id, url and `bad`: whether the page's text scores below `good`.

    The score is learned from labelled documents; see `quality_model`.  A page without html has no outcome.
    """
    known = quality_model.measured(quality_model.some_labelled(docs, labels))
    model = quality_model.learned(frozen(known), labels)
    scored = quality_model.with_score(pages.select("page_id", "url", visible_text(F.col("html")).alias("text"), F.col("html").isNull().alias("empty")), model)
    return scored.select("page_id", "url", F.when(~F.col("empty"), F.col("score") < good).alias("bad"))


def reputation(outcomes: DataFrame) -> DataFrame:
    """(host, bad) per labelled page -> host, rate, bound and blocked per host."""
    labels = F.split(F.regexp_replace("host", r"\A.*@|:[0-9]*\z", ""), r"\.")
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")
    two = (F.length(F.get(labels, F.size(labels) - 1)) == 2) & F.get(labels, F.size(labels) - 2).isin(*SHARED_SECOND)
    is_address = F.col("host").rlike(r"\A[0-9.:]+\z|\[")
    hosts = frozen(
        outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("failed"))
        .withColumn("suffix", F.when(is_address, F.col("host")).when(two, last(2)).otherwise(last(1)))
        .withColumn("domain", F.when(is_address, F.col("host")).when(two, last(3)).otherwise(last(2)))
    )
    total = lambda *keys: hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("failed").alias("failed"))
    judged = lambda groups: groups.where("n > 0")

    def shrunk(mean: Column, weight: float) -> Column:
        return (F.col("failed") + mean * weight) / (F.col("n") + weight)

    suffixes = total("suffix")
    mean, weight = beta_prior(judged(suffixes))
    suffixes = suffixes.select("suffix", shrunk(F.lit(mean), weight).alias("prior"))
    domains = total("suffix", "domain")
    weight = beta_prior(judged(domains))[1]
    domains = domains.join(suffixes, "suffix").select("domain", "suffix", shrunk(F.col("prior"), weight).alias("prior"))
    weight = beta_prior(judged(hosts))[1]
    rated = hosts.join(domains, ["domain", "suffix"]).select("host", (F.col("n") + weight).alias("cases"), shrunk(F.col("prior"), weight).alias("rate"))
    bound = lower_bound(F.col("rate"), F.col("cases"), CERTAINTY)
    return rated.select("host", "rate", bound.alias("bound"), (bound > MAX_BAD).alias("blocked"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], bad: Column) -> DataFrame:
    """(page_id, url) rows -> page_id, host, path, rule, verdict (allow or block) and host_rate.

    `bad` labels a page (null: not labelled).
    """
    host, path = host_and_path(F.col("url"))
    read = frozen(pages.select("page_id", host.alias("host"), path.alias("path"), bad.alias("bad")))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    known = reputation(read.select("host", "bad"))
    return read.join(known, "host", "left").select(
        "page_id", "host", "path", rule.alias("rule"),
        F.coalesce(verdict, F.when(F.col("blocked"), F.lit("block")).otherwise(F.lit("allow"))).alias("verdict"),
        F.col("rate").alias("host_rate"),
    )
