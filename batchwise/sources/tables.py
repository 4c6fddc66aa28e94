"""Scans of the raw input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from batchwise.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet dataset per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: StructType | None = None,
    fmt: str = "parquet",
    complete: bool = False,
) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema.

    A declared column that storage lacks reads as nulls, or is an error if the
    table must be ``complete``; a stored column of
    another type fails the scan. Only the columns a plan uses are read, and
    filters on them reach the scan.
    """
    s = schema if schema is not None else SCHEMAS[name]
    if complete:
        stored = spark.read.format(fmt).load(table_path(root, name)).columns
        if missing := [c for c in s.fieldNames() if c not in stored]:
            raise ValueError(f"table {name} lacks columns {missing}; has {stored}")
    return spark.read.schema(s).format(fmt).load(table_path(root, name))
