"""Study jobs without reference SQL, against values worked out by hand or in NumPy."""

import math
import os
import shutil
import tracemalloc

import numpy as np
import pyarrow as pa
from genocall.operators import identity
from genocall.plans import cleaning, inputs
from genocall.schema import LABELS
from genocall.session import work_path
from genocall.sources import feature_store as store


def test_profile_counts_rows_nulls_and_chromosomes(spark, odd):
    raw = inputs.raw_calls(spark, odd).toPandas()
    rows = [row for row in cleaning.profile_calls(spark, odd).collect() if row.stage == "raw"]
    assert {row.column: row.nulls for row in rows} == raw.isna().sum().to_dict()
    assert {row.rows for row in rows} == {len(raw)} and sum(row.nulls for row in rows) > 0
    assert all(row.chromosomes == sorted(raw.chrom.dropna().unique()) for row in rows)


def test_features_are_stored_once_and_rebuilt_if_incomplete(spark, tiny, tmp_path):
    shutil.copy(f"{tiny}/genotype_calls.parquet", tmp_path)
    data, built = str(tmp_path), []

    def build():
        built.append(1)
        return cleaning.feature_table(spark, data)

    first = store.read_or_build_features(spark, data, build).count()
    assert store.read_or_build_features(spark, data, build).count() == first > 0 and len(built) == 1
    # As if the write had been interrupted: files are there, the marker isn't.
    place = work_path(spark, "feature_store", store.input_fingerprint(spark, [f"{data}/genotype_calls.parquet"], "features-v1"))
    os.remove(f"{place.removeprefix('file:')}/{store.COMPLETE_MARKER}")
    assert store.read_or_build_features(spark, data, build).count() == first and len(built) == 2


def test_quantiles_of_confidence(spark, tiny):
    clean = inputs.clean_calls(spark, tiny).where("called != '- -' AND gc_score IS NOT NULL").select("input_ng", "gc_score").toPandas()
    for row in cleaning.gc_score_quantiles(spark, tiny).collect():
        scores = clean[clean.input_ng == row.input_ng].gc_score
        assert row.n == len(scores)
        assert (scores < row.value).mean() - 0.01 <= row.q <= (scores <= row.value).mean() + 0.01


class Frozen:
    """A made-up model whose probabilities are already in the rows."""
    name, features = "frozen", ["p_aa"]

    def probabilities(self, rows):
        return rows


def test_genotype_pairs_of_several_blocks(spark, monkeypatch):
    # A task holds the calls of one block of runs at one block of loci.
    assert identity.RUN_BLOCK * identity.LOCUS_BLOCK <= 2 ** 20
    monkeypatch.setattr(identity, "RUN_BLOCK", 2)
    monkeypatch.setattr(identity, "LOCUS_BLOCK", 4)
    rng = np.random.default_rng(5)
    tables = []
    for first_run in (0, 100):
        calls = {(first_run + run, locus): int(rng.integers(3)) for run in range(5) for locus in range(11) if rng.random() < 0.7}
        tables.append(calls)
    frames = [spark.createDataFrame([(*key, LABELS[code]) for key, code in calls.items()], "run_id long, snp_index long, called string")
              for calls in tables]
    want = {}
    for (run, locus), code in tables[0].items():
        for (other, place), truth in tables[1].items():
            if place == locus:
                counts = want.setdefault((run, other), dict.fromkeys(identity.PAIR_COUNTS, 0))
                counts[f"n_{code}{truth}"] += 1
    found = {(row.run_id, row.other_run_id): {name: row[name] for name in identity.PAIR_COUNTS}
             for row in identity.genotype_pairs(*frames).collect()}
    assert found == want


def test_a_full_block_of_scans_needs_little_memory():
    runs, loci = identity.RUN_BLOCK, identity.LOCUS_BLOCK
    block = pa.table({"run": np.repeat(np.arange(runs), loci), "locus": np.tile(np.arange(loci, dtype=np.int16), runs),
                      "code": (np.arange(runs * loci) % 3).astype(np.int8)})
    tracemalloc.start()
    found = identity._count_pairs()(block, block)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.num_rows == runs * runs and peak < 150e6
