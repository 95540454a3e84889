"""Round trips: call exports, prediction files, the feature store and the streaming upsert."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from genocall.plans import inputs
from genocall.schema import GENOTYPE_CALLS
from genocall.sources import calls as call_src
from genocall.sources import store
from genocall.sources.feature_store import write_partitioned
from genocall.streaming import calls as stream_calls


def test_stream_upsert_resumes_and_matches_batch(spark, odd):
    # Split the dirty table into four files, fed to the stream in two rounds.
    table = pq.read_table(f"{odd}/genotype_calls.parquet")
    src = tempfile.mkdtemp(prefix="genocall-src-")
    n = table.num_rows
    parts = [table.slice(i * n // 4, (i + 1) * n // 4 - i * n // 4) for i in range(4)]
    root = tempfile.mkdtemp(prefix="genocall-stream-") + "/out"
    for i in (3, 0):
        pq.write_table(parts[i], os.path.join(src, f"part-{i}.parquet"))
    stream_calls.run_stream(spark, src, root, max_files_per_trigger=1)
    for i in (2, 1):
        pq.write_table(parts[i], os.path.join(src, f"part-{i}.parquet"))
    stream_calls.run_stream(spark, src, root, with_run_quality=True, max_files_per_trigger=1)
    got = stream_calls.read_clean(spark, root)
    want = inputs.clean_calls(spark, odd)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    q = stream_calls.read_quarantine(spark, root).count()
    from genocall.sources.calls import quarantine
    assert q == quarantine(inputs.raw_calls(spark, odd)).count()


@pytest.fixture
def made_up_calls(spark, tmp_path) -> str:
    """A folder with made-up exports of one person's scans at 50 ng and 1 ng; every third call is exported twice."""
    made = {"run_id": "id % 2", "sample_id": "7L", "input_ng": "IF(id % 2 = 0, 50D, 1D)", "snp_index": "id DIV 2", "snp_name": "concat('snp', id DIV 2)",
            "allele1_ab": "'A'", "allele2_ab": "IF(id % 5 = 0, 'B', 'A')", "gc_score": "turn / 2D", "exported_at": "timestamp_seconds(id + turn)"}
    rows = spark.range(2000).selectExpr("id", "explode(sequence(0, IF(id % 3 = 0, 1, 0))) AS turn")
    calls = rows.selectExpr(*(f"CAST({made.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS {field.name}" for field in GENOTYPE_CALLS))
    calls.write.parquet(f"{tmp_path}/genotype_calls.parquet")
    return str(tmp_path)


def test_tasks_of_the_streamed_table_follow_its_rows(spark, made_up_calls, monkeypatch):
    root = f"{made_up_calls}/out"
    stream_calls.run_stream(spark, f"{made_up_calls}/genotype_calls.parque[t]", root, with_run_quality=True)
    whole = stream_calls.read_clean(spark, root)
    monkeypatch.setattr(call_src, "TASK_ROWS", 200)
    assert whole.count() == 2000 and stream_calls.read_clean(spark, root).rdd.getNumPartitions() == 13
    # Counts need few columns, and these choose the same exports.
    few = stream_calls.read_clean(spark, root, columns=stream_calls.COUNTED)
    assert few.exceptAll(whole.select(*stream_calls.COUNTED)).isEmpty() and few.count() == 2000
    assert {row.calls for row in stream_calls.read_run_quality(spark, root).collect()} == {1000}


def test_tasks_of_stored_pairs_follow_the_calls(spark, made_up_calls, monkeypatch):
    planned = []
    save = store.write_partitioned
    monkeypatch.setattr(call_src, "TASK_ROWS", 150)
    monkeypatch.setattr(store, "write_partitioned", lambda *args, **options: (planned.append(options["tasks"]), save(*args, **options)))
    assert inputs.truth_pairs(spark, made_up_calls).count() == 1000
    assert planned == [0, 14]


def test_a_write_has_the_tasks_it_asks_for(spark, tmp_path):
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_partitioned(spark.range(10_000).groupBy(F.col("id") % 5000).count(), f"{tmp_path}/out", (), tasks=20)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(list((tmp_path / "out").glob("part-*"))) == 20
    assert spark.conf.get("spark.sql.shuffle.partitions") == usual


# Header names as the array software writes them, for a made-up export.
EXPORT_HEADERS = {
    "run_id": "Run ID", "sample_id": "External Sample ID", "input_ng": "DNA input NG",
    "snp_index": "SNP Index", "snp_name": "SNP Name", "chrom": "Chr", "pos": "Position",
    "family": "Family", "relationship": "Relationship", "allele1_ab": "Allele1 - AB",
    "allele2_ab": "Allele2 - AB", "gc_score": "GC Score", "gt_score": "GT Score",
    "cluster_sep": "Cluster Sep", "theta": "Theta", "r": "R", "x": "X", "y": "Y",
    "x_raw": "X Raw", "y_raw": "Y Raw", "exported_at": "Exported At",
}


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_call_export_round_trip_exact(spark, tiny, odd, which):
    from genocall.sources.call_export import read_call_export
    from genocall.sources.tables import read_table
    data = {"tiny": tiny, "odd": odd}[which]
    src = read_table(spark, data, "genotype_calls")
    path = tempfile.mkdtemp(prefix="genocall-export-") + "/calls"
    # Columns in another order than the declaration: the reader binds by name.
    cols = list(reversed(src.columns))
    (src.select(*[F.col(c).alias(EXPORT_HEADERS[c]) for c in cols])
     .write.option("header", True).option("sep", "\t")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    back = read_call_export(spark, path)
    assert back.schema == src.schema
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
    # Ingesting the text export gives the clean table of the Parquet input.
    from genocall.plans.cleaning import ingest_export
    from genocall.sources.calls import clean_calls
    clean = ingest_export(spark, path, tempfile.mkdtemp(prefix="genocall-ingest-") + "/out")
    want = clean_calls(src).select(*clean.columns)
    assert clean.exceptAll(want).count() == 0 and want.exceptAll(clean).count() == 0


def test_call_export_bad_values_become_null(spark):
    from genocall.sources.call_export import read_call_export
    path = tempfile.mkdtemp(prefix="genocall-export-") + "/bad.txt"
    # A made-up two-row export: one unparsable number, one missing column (Theta).
    with open(path, "w") as fh:
        fh.write("SNP Name\tSample ID\tGC Score\tAllele1 - AB\tAllele2 - AB\n")
        fh.write("rs1\t7\t0.5\t A\tB \n")
        fh.write("rs2\tseven\tn/a\tB\tB\n")
    rows = sorted(read_call_export(spark, path).collect(), key=lambda r: r.snp_name)
    assert [(r.snp_name, r.sample_id, r.gc_score, r.allele1_ab, r.allele2_ab, r.theta) for r in rows] == [
        ("rs1", 7, 0.5, " A", "B ", None), ("rs2", None, None, "B", "B", None)]


def test_exports_with_different_columns_are_read_by_their_own_headers(spark, tmp_path):
    from genocall.sources.call_export import read_call_export
    # Made-up exports: columns in another order, one missing, and text with tabs, quotes, line breaks and outer spaces.
    (tmp_path / "a.txt").write_text('SNP Name\tGC Score\tFamily\tChr\nrs1\t0.5\t" a\t""b""\nc\\ "\t""\n')
    (tmp_path / "b.txt").write_text("gc-score\tChr\tSNP_NAME\n0.1\t\trs2\nNaN\tX\trs3\n")
    rows = sorted(read_call_export(spark, str(tmp_path)).select("snp_name", "gc_score", "family", "chrom").collect())
    expected = [("rs1", 0.5, ' a\t"b"\nc\\ ', ""), ("rs2", 0.1, None, None), ("rs3", float("nan"), None, "X")]
    assert str([tuple(row) for row in rows]) == str(expected)


def test_stream_reads_a_rewritten_table_again(spark, tiny, tmp_path):
    from genocall.plans import streams
    from genocall.plans.cleaning import ingest_calls
    table = pq.read_table(f"{tiny}/genotype_calls.parquet")
    for rows in (1000, 1000, 2500):
        if rows == 2500 or not (tmp_path / "genotype_calls.parquet").exists():
            pq.write_table(table.slice(0, rows), tmp_path / "genotype_calls.parquet")
        streamed = streams.stream_call_upsert(spark, str(tmp_path))
        assert streamed.count() == ingest_calls(spark, str(tmp_path)).count()


def test_run_counts_list_every_scan_and_no_other(spark):
    from genocall.plans.streams import with_scans
    # Made-up scans: one has calls under another person's number, one has none; run 9 isn't listed.
    counts = spark.createDataFrame([(1, 7, 1.0, 4, 1, 0.75), (9, 7, 1.0, 2, 0, 1.0)],
                                   "run_id long, sample_id long, input_ng double, calls long, no_calls long, call_rate double")
    runs = spark.createDataFrame([(1, 5, 0.5), (2, 6, 50.0)], "run_id long, sample_id long, input_ng double")
    assert sorted(map(tuple, with_scans(counts, runs).collect())) == [(1, 5, 0.5, 4, 1, 0.75), (2, 6, 50.0, 0, 0, None)]


def one_run(spark, loci=300):
    """Made-up calls of one run."""
    values = {"run_id": F.col("id") * 0 + 1, "sample_id": F.lit(5), "input_ng": F.lit(0.1), "snp_index": F.col("id"), "allele1_ab": F.lit("A"), "allele2_ab": F.lit("B")}
    return spark.range(loci).select(*(values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in GENOTYPE_CALLS.fields))


def test_stream_batches_are_not_cached(spark, tmp_path, monkeypatch):
    one_run(spark).coalesce(1).write.parquet(f"{tmp_path}/calls")
    cached, quarantine = [], stream_calls.call_src.quarantine
    monkeypatch.setattr(stream_calls.call_src, "quarantine", lambda batch: cached.append(batch.is_cached) or quarantine(batch))
    stream_calls.run_stream(spark, f"{tmp_path}/calls", f"{tmp_path}/out")
    assert cached == [False]
    assert stream_calls.read_clean(spark, f"{tmp_path}/out").count() == 300


def test_one_run_is_cleaned_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(stream_calls.call_src, "PART_ROWS", 10)
    monkeypatch.setattr(stream_calls.call_src, "TASK_ROWS", 25)
    parted = stream_calls.call_src.clean_calls(one_run(spark), by_run=True)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # which would join such small parts
    try:
        tasks = {row.task for row in parted.select("snp_index", F.spark_partition_id().alias("task")).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(tasks) > 4
    assert sorted(row.snp_index for row in parted.collect()) == list(range(300))
