"""Partitioned Parquet writes and the stored feature table.

A stored feature table lives under a folder named for a fingerprint of its
input files, so a changed input leads to a rebuild. A copy counts only when
its completion marker exists; the marker is written after the write ends,
so a copy left by an interrupted run is rebuilt, never read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from genocall.session import shuffle_tasks, work_path

COMPLETE_MARKER = "_COMPLETE"

FEATURE_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("snp_index", T.LongType()),
    T.StructField("truth_run_id", T.LongType()), T.StructField("snp_name", T.StringType()),
    T.StructField("chrom", T.StringType()), T.StructField("pos", T.LongType()),
    T.StructField("called", T.StringType()), T.StructField("truth", T.StringType()),
    T.StructField("is_correct", T.BooleanType()),
    *[T.StructField(c, T.DoubleType()) for c in (
        "gc_score", "gt_score", "cluster_sep", "theta", "r", "x", "y")],
    T.StructField("called_code", T.IntegerType()),
    *[T.StructField(c, T.DoubleType()) for c in ("called_aa", "called_ab", "called_bb")],
    T.StructField("xy_raw", T.LongType()),
    *[T.StructField(c, T.DoubleType()) for c in (
        "theta_to_bb", "theta_to_ab", "arc_aa", "arc_bb", "arc_ab", "angle_error", "xy_mean",
        "xy_var", "z_gc_score", "z_gt_score", "z_cluster_sep", "z_xy_raw", "abs_z_xy_raw",
        "z_xy_mean", "z_xy_var")],
    T.StructField("sample_id", T.LongType()), T.StructField("input_ng", T.DoubleType()),
])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def file_versions(spark: SparkSession, path: str) -> dict[str, str]:
    """Length and modification time of each file at or below ``path``."""
    fs, p = _fs(spark, path)
    versions, it = {}, fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        versions[st.getPath().toString()] = f"{st.getLen()}|{st.getModificationTime()}"
    return versions


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file; None if there is none."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def input_fingerprint(spark: SparkSession, paths: list[str], extra: str = "") -> str:
    """Hash of the input files' names, sizes and modification times."""
    parts = [extra]
    for path in paths:
        parts += [f"{file}|{version}" for file, version in file_versions(spark, path).items()]
    return hashlib.sha256("\n".join(sorted(parts)).encode()).hexdigest()[:20]


def location_key(path: str) -> str:
    """A folder name for work that belongs to a data location, whatever files arrive there."""
    return hashlib.sha256(path.rstrip("/").encode()).hexdigest()[:20]


def write_partitioned(df: DataFrame, path: str, partition_cols: tuple[str, ...],
                      mode: str = "overwrite", fmt: str = "parquet", clustered: bool = False,
                      tasks: int = 0, **options) -> None:
    """Write ``df`` partitioned by ``partition_cols``.

    A ``rebalance`` hint on the partition columns lets adaptive execution
    size the write tasks from the shuffle's real statistics: a hot partition
    value (the control person) is split over several tasks and files, and
    small values are packed together, so the file count follows the data
    size instead of the number of values. ``clustered`` says each task of
    ``df`` already holds few partition values (rows clustered by a key that
    determines them), so the write goes without that extra shuffle. The
    shuffles behind ``df`` have at least ``tasks`` partitions.
    """
    if fmt == "parquet":
        options = {"compression": "zstd", **options}
    writer_df = df.hint("rebalance", *partition_cols) if partition_cols and not clustered else df
    w = writer_df.write.mode(mode).format(fmt).options(**options)
    if partition_cols:
        w = w.partitionBy(*partition_cols)
    with shuffle_tasks(df.sparkSession, tasks):
        w.save(path)


def read_or_build_features(spark: SparkSession, data_dir: str,
                           build: Callable[[], DataFrame], version: str = "features-v1") -> DataFrame:
    """Return the stored feature table for this input, building it if needed.

    ``build`` gives rows that are already clustered by person and dose, or few
    for each task, so they are written without another shuffle.
    """
    from genocall.sources.tables import table_path
    fp = input_fingerprint(spark, [table_path(data_dir, "genotype_calls")], version)
    root = work_path(spark, "feature_store", fp)
    data = f"{root}/data"
    if not path_exists(spark, f"{root}/{COMPLETE_MARKER}"):
        write_partitioned(build(), data, ("sample_id", "input_ng"), clustered=True)
        touch(spark, f"{root}/{COMPLETE_MARKER}")
    from genocall.operators.features import FEATURE_COLUMNS
    return spark.read.schema(FEATURE_SCHEMA).parquet(data).select(*FEATURE_COLUMNS)
