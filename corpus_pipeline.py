"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes what its predecessor kept and returns the columns of
``documents``; the last one returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genocall.llm.decontaminate import find_passages
from genocall.llm.lines import drop_shared_lines
from genocall.llm.near_duplicates import near_duplicates
from genocall.llm.packing import pack
from genocall.llm.quality import keep_good
from genocall.llm.text import documents, restored, stored, with_row_key


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return keep_good(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that others share; none is dropped whole."""
    return restored(drop_shared_lines(docs), docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, once if it is repeated."""
    keyed = with_row_key(docs)
    kept = near_duplicates(keyed).where("kept").select("row_id", "row_text").distinct()
    one = keyed.join(kept, ["row_id", "row_text"], "left_semi").dropDuplicates(["row_id", "row_text"])
    return restored(one, docs.columns)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    keyed = with_row_key(docs)
    hit = find_passages(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("row_id", "row_text").distinct()
    return restored(keyed.join(stored(hit, "contaminated"), ["row_id", "row_text"], "left_anti"), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of equal length, with their token ids."""
    return pack(docs)


STAGES = [
    ("quality rules", filter_quality),
    ("line dedup", remove_shared_lines),
    ("near duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each result written before the next reads it."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
