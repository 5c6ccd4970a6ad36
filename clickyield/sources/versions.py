"""Folders of tables that change all at once.

A load writes its tables into fresh subfolders and then names them in one small
file, `versions/<number>.json`.  The file with the highest number is the current
version, so readers see either all of a load or nothing of it, and a load that was
stopped leaves the tables as they were.  Two loads that add to the same version
can't both finish: the second one fails.

A table may be stored by date, one subfolder for each.  A later version then
replaces the dates that it changes and goes on naming the others' subfolders.  A version also
lists the batches that were merged into it, which are therefore never merged twice.

Nothing is deleted: whoever reads an old version can finish.  `unused_folders` names what no
version from a given one on needs, for a retention job to remove.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

WHOLE = ""  # the only part of a table that was stored in one piece


@dataclass(frozen=True)
class Stored:
    """A table's schema and the subfolder of each of its parts."""

    schema: dict
    parts: dict[str, str]


@dataclass(frozen=True)
class Version:
    number: int = 0
    tables: dict[str, Stored] = field(default_factory=dict)
    batches: tuple[str, ...] = ()


def _hadoop(spark: SparkSession, path: str):
    """The JVM's path and its file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _names(spark: SparkSession, folder: str) -> list[str]:
    path, fs = _hadoop(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []


def _numbers(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(n[:-5]) for n in _names(spark, f"{root}/versions") if n.endswith(".json") and n[:-5].isdigit())


def read_version(spark: SparkSession, root: str, number: int) -> Version:
    text = spark.read.text(f"{root}/versions/{number:012d}.json", wholetext=True).first()[0]
    saved = json.loads(text)
    return Version(number, {n: Stored(**t) for n, t in saved["tables"].items()}, tuple(saved["batches"]))


def current_version(spark: SparkSession, root: str) -> Version | None:
    """The latest finished version of a folder, or None where there is none."""
    numbers = _numbers(spark, root)
    return read_version(spark, root, numbers[-1]) if numbers else None


def _new_folder(name: str) -> str:
    # Spark reads load and date as columns, so that a filter on dates leaves out the other dates' files.
    return f"data/{name}/load={uuid.uuid4().hex}"


def write_whole(df: DataFrame, root: str, name: str) -> Stored:
    """Writes a table into a fresh subfolder; it belongs to no version yet."""
    folder = _new_folder(name)
    df.write.parquet(f"{root}/{folder}")
    return Stored(df.schema.jsonValue(), {WHOLE: folder})


def write_by_date(df: DataFrame, root: str, name: str) -> Stored:
    """Like `write_whole`, with a subfolder for each `date`; Spark splits large dates over tasks and joins small ones."""
    folder = _new_folder(name)
    df.hint("rebalance", "date").write.partitionBy("date").parquet(f"{root}/{folder}")
    days = [n.removeprefix("date=") for n in _names(df.sparkSession, f"{root}/{folder}") if n.startswith("date=")]
    return Stored(df.schema.jsonValue(), {d: f"{folder}/date={d}" for d in days})


@dataclass(frozen=True)
class Added:
    """A table with new rows, and the new rows alone."""

    all: Stored
    only_new: Stored


def add_rows(df: DataFrame, root: str, name: str, base: Version, by_date: bool = False) -> Added:
    """Writes rows that a table of version `base` gets in addition to its own."""
    new = write_by_date(df, root, name) if by_date else write_whole(df, root, name)
    old = base.tables[name].parts if name in base.tables else {}
    return Added(Stored(new.schema, old | {p: p for p in new.parts.values()}), new)


def read_stored(spark: SparkSession, root: str, stored: Stored) -> DataFrame:
    schema = StructType.fromJson(stored.schema)
    paths = list(stored.parts.values())
    if not paths:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(StructType([*schema.fields, StructField("load", StringType())]))
    table = "/".join(paths[0].split("/")[:2])
    return reader.option("basePath", f"{root}/{table}").parquet(*(f"{root}/{p}" for p in paths)).select(*schema.names)


def commit(
    spark: SparkSession, root: str, tables: dict[str, Stored], base: Version | None = None, batches: tuple[str, ...] = ()
) -> Version:
    """Makes these tables the current version.

    With `base`, the version that the load started from, its other tables and batches
    stay; if another load has finished since then, this one raises and changes
    nothing.  Without it, these tables take the place of all that the folder has.
    """
    kept = base or Version()
    text = json.dumps({"tables": {n: vars(t) for n, t in (kept.tables | tables).items()}, "batches": kept.batches + batches})
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    draft, fs = _hadoop(spark, f"{root}/versions/.{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    draft = fs.makeQualified(draft)
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(draft.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    while True:
        number = (base.number if base else (_numbers(spark, root) or [0])[-1]) + 1
        try:
            # A rename that never replaces a file: of two loads, only one gets the number.
            to = jvm.org.apache.hadoop.fs.Path(draft.getParent(), f"{number:012d}.json")
            files.rename(draft, to, gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0))
            return Version(number, kept.tables | tables, kept.batches + batches)
        except Exception as e:
            if number not in _numbers(spark, root):
                raise
            if base:
                raise RuntimeError(f"another load has made version {number} of {root}; run this one again") from e


def replace_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame], by_date: tuple[str, ...] = ()) -> Version:
    """Stores tables as a folder's next version, in place of all that it had; those in `by_date` with a subfolder a date."""
    return commit(spark, root, {n: write_by_date(df, root, n) if n in by_date else write_whole(df, root, n) for n, df in tables.items()})


def update_table(spark: SparkSession, root: str, name: str, df: DataFrame) -> DataFrame:
    """Stores one table in a folder's next version, keeping the others, and returns it read back."""
    base = current_version(spark, root) or Version()
    stored = write_whole(df, root, name)
    commit(spark, root, {name: stored}, base)
    return read_stored(spark, root, stored)


def read_tables(spark: SparkSession, root: str, names: list[str] | tuple[str, ...] | None = None) -> dict[str, DataFrame]:
    """Tables of a folder, all from one version; or, where it has no versions, from `<root>/<name>.parquet`."""
    version = current_version(spark, root)
    if version is None:
        return {n: spark.read.parquet(f"{root}/{n}.parquet") for n in names or ()}
    missing = [n for n in names or () if n not in version.tables]
    if missing:
        raise ValueError(f"{root} has no table {missing} in version {version.number}; it has {sorted(version.tables)}")
    return {n: read_stored(spark, root, version.tables[n]) for n in names or version.tables}


def unused_folders(spark: SparkSession, root: str, oldest: int) -> list[str]:
    """Loads that no version from number `oldest` on reads, unfinished ones included."""
    needed = {
        "/".join(p.split("/")[:3])
        for number in _numbers(spark, root) if number >= oldest
        for t in read_version(spark, root, number).tables.values() for p in t.parts.values()
    }
    loads = (f"data/{table}/{load}" for table in _names(spark, f"{root}/data") for load in _names(spark, f"{root}/data/{table}"))
    return sorted(f"{root}/{load}" for load in loads if load not in needed)
