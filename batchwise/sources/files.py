"""File sources and sinks: day partitions, versioned snapshots, single JSON
outputs and ``key<TAB>value`` text."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from batchwise.sources.storage import list_subdirs, path_exists


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_or_empty(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with a declared schema; a missing path gives an empty table.

    Only a missing path is forgiven; any other failure is raised.
    """
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as e:
        if getattr(e, "getCondition", lambda: None)() == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(e):
            return empty_frame(spark, schema)
        raise


def day_partition_path(table_root: str, day: dt.date | str, column: str = "start_date") -> str:
    return f"{table_root.rstrip('/')}/{column}={dt.date.fromisoformat(str(day)).isoformat()}"


def overwrite_day(df: DataFrame, table_root: str, day, column: str = "start_date", fmt: str = "parquet", files: int | None = None) -> None:
    """Replace one day's partition of a date-partitioned table with ``df``.

    Only that partition's folder is written, so other days are untouched; an
    empty ``df`` leaves the partition empty rather than stale.
    """
    out = df.drop(column) if column in df.columns else df
    if files:
        out = out.repartition(files)
    out.write.mode("overwrite").format(fmt).save(day_partition_path(table_root, day, column))


def overwrite_days(df: DataFrame, table_root: str, days, column: str = "start_date", fmt: str = "parquet") -> None:
    """Replace the partitions of ``days`` in one write; days without rows in
    ``df`` are replaced by an empty partition."""
    (
        df.hint("rebalance", column)  # large days are split over several tasks
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .format(fmt)
        .save(table_root)
    )
    present = {r[0] for r in df.select(column).distinct().collect()}
    spark = df.sparkSession
    for d in days:
        d = dt.date.fromisoformat(str(d))
        if d not in present:
            empty = spark.createDataFrame([], df.drop(column).schema)
            empty.write.mode("overwrite").format(fmt).save(day_partition_path(table_root, d, column))


def read_partitioned(spark: SparkSession, table_root: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a date-partitioned table (empty when it does not exist yet)."""
    if not path_exists(spark, table_root):
        return empty_frame(spark, schema)
    return spark.read.schema(schema).format(fmt).option("basePath", table_root).load(table_root)


# Versioned snapshots: every run writes a new folder v=<number>; a version is
# committed once Spark has written its _SUCCESS marker, and readers take the
# highest committed version. A failed run leaves the previous version readable.
_VERSION_PREFIX = "v="


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in list_subdirs(spark, root):
        if name.startswith(_VERSION_PREFIX) and name[len(_VERSION_PREFIX):].isdigit():
            if path_exists(spark, f"{root.rstrip('/')}/{name}/_SUCCESS"):
                out.append(int(name[len(_VERSION_PREFIX):]))
    return sorted(out)


def read_snapshot(spark: SparkSession, root: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """The latest committed version under ``root``; empty when there is none."""
    versions = committed_versions(spark, root)
    if not versions:
        return empty_frame(spark, schema)
    return spark.read.schema(schema).format(fmt).load(f"{root.rstrip('/')}/{_VERSION_PREFIX}{versions[-1]:010d}")


def write_snapshot(df: DataFrame, root: str, fmt: str = "parquet") -> str:
    """Write ``df`` as the next version under ``root`` and return its path.

    The new version becomes visible only when the write has committed.
    """
    spark = df.sparkSession
    existing = [
        int(n[len(_VERSION_PREFIX):])
        for n in list_subdirs(spark, root)
        if n.startswith(_VERSION_PREFIX) and n[len(_VERSION_PREFIX):].isdigit()
    ]
    path = f"{root.rstrip('/')}/{_VERSION_PREFIX}{(max(existing) + 1 if existing else 1):010d}"
    df.write.mode("errorifexists").format(fmt).save(path)
    return path


def write_json_new(df: DataFrame, path: str, files: int | None = 1, compression: str | None = None) -> None:
    """Write JSON lines to a new location; fails when ``path`` exists.

    ``files`` sets the number of output files (None keeps the partitions), ``compression``
    their codec, such as ``gzip``.
    """
    out = df.repartition(files) if files else df
    out.write.mode("errorifexists").json(path, compression=compression)


def write_key_value_text(df: DataFrame, path: str, key: str, value: str) -> None:
    """Write ``key<TAB>value`` text lines to a new location."""
    df.select(F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string"))).write.mode(
        "errorifexists"
    ).text(path)


def read_sorted_groups(folder: str, key: str, share: int = 0, shares: int = 1, at_once: int = 1_000_000) -> Iterator[pa.Table]:
    """Read every ``shares``-th Parquet file of ``folder`` within a task, about ``at_once`` rows at a time.

    The files are sorted by ``key``, a number, and rows with an equal one are in one file; they come in one table.
    ``folder`` is a local path or a URI that pyarrow can reach.
    """
    files, path = fs.FileSystem.from_uri(re.sub("^file:/+", "/", folder))
    for name in sorted(f.path for f in files.get_file_info(fs.FileSelector(path)) if f.path.endswith(".parquet"))[share::shares]:
        with files.open_input_file(name) as file:
            held = None
            for batch in pq.ParquetFile(file).iter_batches(at_once, use_threads=False):
                table = pa.concat_tables([held, pa.Table.from_batches([batch])] if held else [pa.Table.from_batches([batch])])
                keys = table[key].to_numpy()
                whole = int(np.searchsorted(keys, keys[-1]))
                if whole:
                    yield table.slice(0, whole)
                held = table.slice(whole)
            if held:
                yield held
