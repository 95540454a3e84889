"""Derived tables stored once per input and reused.

A stored table lives in ``<work>/store/<name>/<fingerprint>/``, where the
fingerprint hashes the input files' names, sizes and modification times, so
a changed input is rebuilt. Every write goes to a fresh folder; the marker
naming that folder is written only after the write ends, so an interrupted
write is never read and concurrent writers cannot mix their files. Readers
get a plain Parquet scan: filters and column pruning reach the files, and
the lineage of later jobs stays short.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from genocall.session import work_path
from genocall.sources.feature_store import _fs, input_fingerprint, write_partitioned

MARKER = "_CURRENT"


def _read_marker(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return stream.readUTF()
    finally:
        stream.close()


def _write_marker(spark: SparkSession, path: str, value: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.writeUTF(value)
    finally:
        out.close()


def _store_root(spark: SparkSession, name: str, input_paths: list[str], version: str) -> str:
    fp = input_fingerprint(spark, input_paths, f"{name}-{version}")
    return work_path(spark, "store", name, fp)


def _read_back(spark: SparkSession, path: str, schema: T.StructType | None,
               columns: list[str] | None) -> DataFrame:
    """Read a stored copy; without a declared schema the files' own is used."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    return df.select(*columns) if columns else df


def stored_table(spark: SparkSession, name: str, input_paths: list[str],
                 build: Callable[[], DataFrame], partition_cols: tuple[str, ...],
                 schema: T.StructType | None, columns: list[str] | None,
                 version: str = "v1", clustered: bool = False, tasks: Callable[[], int] = lambda: 0) -> DataFrame:
    """The stored copy of ``build()`` for these inputs, writing it (in at least ``tasks()`` tasks) if needed."""
    root = _store_root(spark, name, input_paths, version)
    current = _read_marker(spark, f"{root}/{MARKER}")
    if current is None:
        return publish_table(spark, name, input_paths, build(), partition_cols, schema, columns, version,
                             clustered, tasks())
    return _read_back(spark, f"{root}/{current}", schema, columns)


def publish_table(spark: SparkSession, name: str, input_paths: list[str], df: DataFrame,
                  partition_cols: tuple[str, ...], schema: T.StructType | None,
                  columns: list[str] | None, version: str = "v1", clustered: bool = False, tasks: int = 0) -> DataFrame:
    """Write ``df`` as a new stored copy for these inputs and make it current.

    The copy goes to a fresh folder; the marker is switched to it only after
    the write ends, so readers see either the old copy or the new one.
    """
    root = _store_root(spark, name, input_paths, version)
    current = uuid.uuid4().hex[:16]
    write_partitioned(df, f"{root}/{current}", partition_cols, clustered=clustered, tasks=tasks)
    _write_marker(spark, f"{root}/{MARKER}", current)
    return _read_back(spark, f"{root}/{current}", schema, columns)
