"""Runs each text operator over its whole table.

Every job takes (spark, data_folder) and returns a DataFrame with a row for each
document or page.  Vocabulary files come from the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import secrets
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyield.llm import (
    clusters, edit_prints, host_rules, mixing, packing, phrases, quality_model, repeats, simhash, surrogates, token_files, url_filter, whitening,
)
from clickyield.session import new_work_dir

END_OF_DOCUMENT = 2
# Urls that are allowed or blocked whatever their host's reputation.
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def surrogate_key() -> str:
    """The secret that surrogates follow from: SURROGATE_KEY, or else a new one that nobody knows.

    Set it for a value to have the same surrogate in every run.
    """
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def write_and_read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the documents' token ids as token files and reads every document's place and checksum back."""
    out = new_work_dir(spark, "tokens")
    token_files.write_token_files(table(spark, folder, "documents"), out, tokenizer_file("byte_bpe_50k.json"), END_OF_DOCUMENT)
    return token_files.read_token_files(spark, out).drop("ids")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near duplicates."""
    return simhash.near_duplicate_groups(table(spark, folder, "documents"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    return mixing.mix_report(table(spark, folder, "documents"))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allows or blocks every page's url, by rule or by its host's reputation for pages of poor text."""
    pages = url_filter.with_outcomes(*(table(spark, folder, name) for name in ("pages", "documents", "labels")))
    return url_filter.judge_urls(pages, URL_RULES, F.col("bad"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learned from the labelled ones."""
    return quality_model.score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings that repeat in the corpus."""
    return repeats.without_repeats(table(spark, folder, "documents")).drop("kept")


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's rule counts and verdict, its source's included."""
    return host_rules.judge_documents(table(spark, folder, "documents"))


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's edit-tolerant fingerprint, its likeness to an edited text's and the next document's, and its group of near texts."""
    return edit_prints.compare_neighbours(table(spark, folder, "documents"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 2048."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def replace_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with personal data replaced by surrogates, and their number."""
    return surrogates.with_surrogates(table(spark, folder, "documents").select("doc_id", "text"), surrogate_key())


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's place on the first 16 principal components, each of variance one."""
    return whitening.whiten(table(spark, folder, "embeddings"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain ten consecutive words of a benchmark item, or a whole shorter one."""
    index = new_work_dir(spark, "phrases")
    phrases.write_index(table(spark, folder, "documents"), index)
    return phrases.contaminated(spark, index, table(spark, folder, "benchmark"))


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's nearest of eight centroids after ten rounds."""
    return clusters.cluster(table(spark, folder, "embeddings"))
