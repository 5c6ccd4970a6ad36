"""Turns raw documents into packed training sequences.

Five stages, each reading what the one before it kept: quality rules drop bad
documents and hosts, near duplicates leave one of each group, personal data is
replaced, the sources are mixed to their target weights, and the token sequences
are packed.  Every stage's result is a Parquet table in the shared checkpoint
folder, so a restart or a lost executor never goes back further than that.

    spark-submit corpus_pipeline.py /data/corpus /data/sequences
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyield.llm import host_rules, jobs, mixing, packing, simhash, surrogates
from clickyield.session import new_work_dir


# Tokens in a training sequence, and documents that may share one.
SEQUENCE = 2048
MOST_DOCUMENTS = 64


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the rules, from hosts that mostly do."""
    return host_rules.keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs)


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with surrogates for personal data and n_chars to match."""
    replaced = surrogates.with_surrogates(docs, jobs.surrogate_key())
    kept = [F.length("text").cast(t).alias(c) if c == "n_chars" else F.col(c) for c, t in docs.dtypes]
    return replaced.select(*kept)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's token ids and their place in a training sequence.

    Sequences of one long document and short rest cost most attention; the cost limit leaves the rest out.
    """
    return packing.pack_documents(
        docs, jobs.tokenizer_file("word_bpe_49k.json"), capacity=SEQUENCE, with_ids=True,
        max_docs=MOST_DOCUMENTS, max_cost=int(0.9 * SEQUENCE**2),
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("personal_data", personal_data),
    ("source_mix", source_mix),
    ("packed_sequences", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents and returns the packed sequences."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        out = new_work_dir(spark, name)
        stage(spark, docs, folder).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
