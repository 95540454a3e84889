"""Reading the study's Parquet tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from genocall.schema import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """The stored table lacks a declared column or stores it with another type."""


def _compatible(declared: T.DataType, found: T.DataType) -> bool:
    if declared == found:
        return True
    timestamps = (T.TimestampType, T.TimestampNTZType)
    return isinstance(declared, timestamps) and isinstance(found, timestamps)


def check_schema(found: T.StructType, declared: T.StructType, table: str) -> None:
    """Raise when a declared column is missing or has another type."""
    by_name = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in by_name:
            problems.append(f"missing column {field.name}")
        elif not _compatible(field.dataType, by_name[field.name]):
            problems.append(f"{field.name} is {by_name[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read one table with its declared schema.

    The file schema is checked against the declaration first (a footer read,
    no data scan); the data is then read with the declared schema, so
    columns bind by name and later column pruning and filters reach the scan.
    """
    path = table_path(data_dir, name)
    declared = TABLE_SCHEMAS.get(name)
    if declared is None:
        return spark.read.parquet(path)
    if check:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)
