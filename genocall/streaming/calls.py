"""Streaming ingestion of call exports: upsert by run and locus, run quality.

Every micro-batch is handled by ``foreachBatch``:

* invalid rows go to ``quarantine/batch=<id>``;
* valid rows, normalised, go to ``changes/batch=<id>`` as they arrive (no
  shuffle: repeats are a fraction of a percent, so reducing them per batch
  would cost a shuffle and save almost nothing);
* if run quality is wanted, the runs the batch touched get fresh counts in
  ``run_quality/batch=<id>``. Changes are partitioned by a bucket of the run,
  so this reads only the buckets that the batch touched.

Each batch folder is written with overwrite, so a batch replayed after a
restart replaces its own output; the streaming checkpoint records which
batches are done. The clean table is merged on read: the latest export per
key over all arrived valid rows, so the result depends neither on arrival
order, batch boundaries nor restarts, and an older row arriving late never
replaces a newer one. Exact repeats change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genocall.schema import CLEAN_CALL_COLUMNS, GENOTYPE_CALLS
from genocall.session import bounded_broadcast
from genocall.sources import calls as call_src
from genocall.sources.feature_store import list_dirs

# Partitions of the changes by run.
RUN_BUCKETS = 32
# What run counts and the choice of the latest export need.
COUNTED = ("run_id", "sample_id", "input_ng", "snp_index", "called", "gc_score", "exported_at")


def _write_batch(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _batch_dirs(spark: SparkSession, root: str, name: str) -> list[str]:
    return [f"{root}/{name}/{d}" for d in list_dirs(spark, f"{root}/{name}") if d.startswith("batch=")]


def run_bucket() -> Column:
    return F.pmod(F.hash("run_id"), F.lit(RUN_BUCKETS))


def read_clean(spark: SparkSession, root: str, buckets: list[int] | None = None,
               columns: tuple[str, ...] = CLEAN_CALL_COLUMNS) -> DataFrame:
    """The merged clean table: latest valid export per (run_id, snp_index).

    With ``buckets`` only the files of runs in these buckets are read. The
    number of tasks follows the number of rows, so none grows with the table.
    """
    dirs = _batch_dirs(spark, root, "changes")
    if not dirs:
        return spark.createDataFrame([], call_src.clean_schema()).select(*columns)
    changes = spark.read.option("basePath", f"{root}/changes").parquet(*dirs)
    if buckets is not None:
        changes = changes.where(F.col("run_bucket").isin(buckets))
    key = ("run_id", "snp_index")
    return call_src.latest_per_key(changes.select(*columns), key, key, changes.count() // call_src.TASK_ROWS)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    dirs = _batch_dirs(spark, root, "quarantine")
    return spark.read.option("basePath", f"{root}/quarantine").parquet(*dirs).drop("batch")


def run_counts(clean: DataFrame) -> DataFrame:
    """Calls, no-calls and call rate per run of a clean table."""
    no_call = F.col("called") == "- -"
    return (clean.groupBy("run_id")
            .agg(F.first("sample_id").alias("sample_id"), F.first("input_ng").alias("input_ng"),
                 F.count(F.lit(1)).alias("calls"), F.count_if(no_call).alias("no_calls"))
            .withColumn("call_rate", (F.col("calls") - F.col("no_calls")) / F.col("calls")))


def read_run_quality(spark: SparkSession, root: str) -> DataFrame:
    """The latest counts of every run (from the last batch that touched it)."""
    dirs = _batch_dirs(spark, root, "run_quality")
    rq = spark.read.option("basePath", f"{root}/run_quality").parquet(*dirs)
    latest = rq.groupBy("run_id").agg(F.max_by(F.struct(*[c for c in rq.columns if c != "run_id"]),
                                               F.col("batch")).alias("_r"))
    return latest.select("run_id", "_r.sample_id", "_r.input_ng", "_r.calls", "_r.no_calls",
                         "_r.call_rate")


def _handler(root: str, with_run_quality: bool):
    def handle(batch: DataFrame, batch_id: int) -> None:
        # Each step reads the columns it needs from the files again; a cached batch would be many times their size.
        spark = batch.sparkSession
        _write_batch(call_src.quarantine(batch), f"{root}/quarantine/batch={batch_id}")
        changes = call_src.valid_calls(batch).withColumn("run_bucket", run_bucket())
        changes.write.mode("overwrite").partitionBy("run_bucket").parquet(f"{root}/changes/batch={batch_id}")
        if with_run_quality:
            touched = batch.select("run_id").distinct()
            buckets = [row[0] for row in touched.select(run_bucket()).distinct().collect()]
            clean = read_clean(spark, root, buckets, COUNTED).join(bounded_broadcast(touched), "run_id", "left_semi")
            _write_batch(run_counts(clean), f"{root}/run_quality/batch={batch_id}")
    return handle


def run_stream(spark: SparkSession, source: str, root: str, with_run_quality: bool = False,
               max_files_per_trigger: int | None = None) -> None:
    """Process every file now in ``source`` and stop; a later call resumes.

    ``root/_checkpoint`` holds the stream's progress, so a restart continues
    after the last completed batch.
    """
    reader = spark.readStream.schema(GENOTYPE_CALLS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    query = (stream.writeStream.foreachBatch(_handler(root, with_run_quality))
             .option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
