"""Streaming jobs: upsert into the clean call table, and per-run counts."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from genocall.plans.cleaning import INGEST_CALLS_SQL
from genocall.plans.sql_common import CLEAN_CTE
from genocall.session import work_path
from genocall.sources.feature_store import file_versions, location_key, read_text, write_text
from genocall.sources.tables import read_table, table_path
from genocall.streaming import calls as stream_calls

# The files that a stream has seen, and the folder it is in.
SEEN = "_SEEN.json"
# The streamed clean table equals the batch-cleaned one.
STREAM_CALL_UPSERT_SQL = INGEST_CALLS_SQL


def _source(data_dir: str) -> str:
    """The exports as a stream source. The table is one file, and the file
    source takes folders or glob patterns, so a pattern matching exactly that
    file is used (its last character as a one-character class)."""
    path = table_path(data_dir, "genotype_calls")
    return f"{path[:-1]}[{path[-1]}]"


def _root(spark: SparkSession, data_dir: str, name: str) -> str:
    """The folder of a stream over ``data_dir``: a later call resumes from its progress.

    A stream knows its files by name and would never read again what was
    rewritten under the same name. So when a file that it has seen was changed or
    removed, the stream starts anew in the next folder.
    """
    base = work_path(spark, "streams", name, location_key(data_dir))
    files = file_versions(spark, table_path(data_dir, "genotype_calls"))
    known = json.loads(read_text(spark, f"{base}/{SEEN}") or '{"turn": 0, "files": {}}')
    rewritten = any(files.get(file) != version for file, version in known["files"].items())
    turn = known["turn"] + rewritten
    write_text(spark, f"{base}/{SEEN}", json.dumps({"turn": turn, "files": files}))
    return f"{base}/turn-{turn}"


def stream_call_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the call exports into the clean table (merged by run and locus)."""
    root = root or _root(spark, data_dir, "upsert")
    stream_calls.run_stream(spark, _source(data_dir), root)
    return stream_calls.read_clean(spark, root)


def stream_run_quality(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the call exports and keep per-run call counts current."""
    root = root or _root(spark, data_dir, "run_quality")
    stream_calls.run_stream(spark, _source(data_dir), root, with_run_quality=True)
    return with_scans(stream_calls.read_run_quality(spark, root), read_table(spark, data_dir, "array_runs"))


def with_scans(counts: DataFrame, runs: DataFrame) -> DataFrame:
    """One row for each scan of ``runs``, with its person, dose and counts; 0 calls if none arrived."""
    joined = runs.select("run_id", "sample_id", "input_ng").join(counts.select("run_id", "calls", "no_calls", "call_rate"), "run_id", "left")
    return joined.fillna(0, ["calls", "no_calls"])


STREAM_RUN_QUALITY_SQL = "WITH " + CLEAN_CTE + """
SELECT a.run_id, a.sample_id, a.input_ng, count(c.run_id) AS calls,
       count(*) FILTER (WHERE c.called = '- -') AS no_calls,
       (count(c.run_id) - count(*) FILTER (WHERE c.called = '- -'))::DOUBLE / nullif(count(c.run_id), 0) AS call_rate
FROM array_runs a LEFT JOIN clean c USING (run_id) GROUP BY a.run_id, a.sample_id, a.input_ng"""
