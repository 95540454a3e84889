"""Column expressions and small helpers that the text operators share.

The operators explode arrays with ``explode_outer``: for ``explode`` Spark adds
a filter on the array's size, which would compute long expressions twice.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genocall.session import fresh_work_path
from genocall.sources.feature_store import _fs

#: White space between words, and the characters of it.
SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\f\r"
#: What separates letter-and-digit words; every character beyond ASCII belongs to a word.
NOT_ALNUM = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Makes Spark delete a query's shuffle files as soon as it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Stands for a null document id where ids are compared or joined.
NO_ID = -(2 ** 63)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it was."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def split_words(text: Column, separator: str = SPACE) -> Column:
    """The words of ``text`` in order; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separator), "")


def count_alnum_words(text: Column) -> Column:
    """How many words :data:`NOT_ALNUM` separates; 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+")).cast("long")


def without_space(text: Column) -> Column:
    """``text`` without any white space."""
    for char in SPACE_CHARS:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def with_row_key(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of each row, with the pair (``row_id``, ``row_text``) to join by.

    All other columns are kept in a struct ``rest``, so their names can't clash.
    Rows with the same pair hold the same text under the same id, so whatever
    depends on both can be computed once and joined to all of them.
    """
    rest = [name for name in docs.columns if name not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(NO_ID)).alias("row_id"), F.xxhash64("text").alias("row_text"),
                       F.struct(*rest, F.lit(True).alias("_")).alias("rest"))


def restored(keyed: DataFrame, columns: list[str]) -> DataFrame:
    """The rows that :func:`with_row_key` took apart, under their old ``columns``.

    A column ``n_chars`` follows the text.
    """
    value = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return keyed.select(*(value.get(name, F.col("rest")[name]).alias(name) for name in columns))


def stored(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage, survives lost executors, and tells Spark the real
    size, by which it decides whether to broadcast the table in a join. The
    shuffle files behind the table are deleted, since nothing reads them again.
    """
    return _written(df, fresh_work_path(df.sparkSession, name), *partition_by)


def _written(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.partitionBy(*partition_by).parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """Stored tables of one job that it deletes once their last reader has been stored."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self.paths = spark, {}

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        """As :func:`stored`; ``name`` is the job's own name for the table."""
        path = fresh_work_path(self.spark, name)
        table = _written(df, path)
        self.paths[name] = path
        return table

    def delete(self, *names: str) -> None:
        """Delete the named tables' files; nothing may read them afterwards."""
        for name in names:
            files, path = _fs(self.spark, self.paths.pop(name))
            files.delete(path, True)
