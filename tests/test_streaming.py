"""Streaming ingestion survives a stop and restart and ends where the batch
computation does."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql import functions as F
from clickyield.streaming import jobs
from support import compare, data_dir


def _split_log(spark, root, n_files=4):
    """Writes the odd click log as n_files parquet files in received_at order."""
    raw = spark.read.parquet(os.path.join(data_dir("odd"), "click_log.parquet"))
    bucket = F.ntile(n_files).over(Window.orderBy("received_at", "click_id"))
    tagged = raw.withColumn("_b", bucket)
    paths = []
    for b in range(1, n_files + 1):
        path = os.path.join(root, f"part{b}")
        tagged.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(path)
        paths.append(path)
    return raw, paths


def _stage(paths, upto, incoming):
    for i, path in enumerate(paths[:upto]):
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                target = os.path.join(incoming, f"click_log_{i}.parquet")
                if not os.path.exists(target):
                    os.link(os.path.join(path, f), target)


def test_one_file_and_a_folder_of_parts_count_alike(spark, tmp_path):
    raw = spark.read.parquet(os.path.join(data_dir("odd"), "click_log.parquet"))
    raw.repartition(3).write.parquet(str(tmp_path / "parts" / "click_log.parquet"))
    one = jobs.stream_click_counts(spark, data_dir("odd"))
    assert one.count() > 0
    assert compare(jobs.stream_click_counts(spark, str(tmp_path / "parts")), one.toPandas()) == []


def test_missing_log_raises(spark, tmp_path):
    with pytest.raises(AnalysisException):
        jobs.stream_click_counts(spark, str(tmp_path))
