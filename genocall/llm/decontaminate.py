"""Finds passages of a benchmark inside documents by winnowed fingerprints.

Of the hashes of all short word runs only the smallest in each sliding window
is kept, so a shared passage of ``WINDOW`` words always leaves a fingerprint
that both sides chose. Documents that share one with a benchmark item are then
compared with it word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genocall.llm.text import NOT_ALNUM, ascii_lower, count_alnum_words, documents, split_words, stored, with_row_key

#: Words of a passage that counts as shared.
WINDOW = 10
#: Words hashed into one fingerprint.
GRAM = 5


def _windows(words: str, size: int | Column) -> Column:
    """All runs of ``size`` words, joined by spaces, with their first word's place."""
    return F.transform(F.sequence(F.lit(0), F.size(words) - size), lambda i: F.struct(
        i.alias("start"), F.array_join(F.slice(words, i + 1, size), " ").alias("passage")))


def with_fingerprints(rows: DataFrame, text: str = "text", gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Add ``prints``, the distinct winnowed hashes of each text; none for texts below ``window`` words.

    Any ``window`` consecutive words contain a run of ``gram`` words whose hash
    is among them. Words are upper-cased for this: that is quicker than to
    fold A-Z alone, and words that are equal otherwise stay equal.
    """
    folded = split_words(F.upper(F.col(text)), r"[\x00-\x2F\x3A-\x40\x5B-\x7F]+")
    hashed = rows.withColumn("folded", folded).withColumn("hashes", F.transform(
        F.slice("folded", F.lit(1), F.greatest(F.size("folded") - gram + 1, F.lit(0))),
        lambda word, i: F.xxhash64(word, *(F.get("folded", i + j) for j in range(1, gram)))))
    others = window - gram
    smallest = F.transform(
        F.slice("hashes", F.lit(1), F.greatest(F.size("hashes") - others, F.lit(0))),
        lambda value, i: F.least(value, *(F.get("hashes", i + j) for j in range(1, others + 1))))
    return hashed.withColumn("prints", F.array_distinct(smallest)).drop("folded", "hashes")


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Places in ``docs`` of passages of ``benchmark``.

    ``docs`` has ``row_id``, ``row_text`` (see :func:`with_row_key`) and
    ``text``, ``benchmark`` has ``item_id`` and ``text``. A passage is any
    ``WINDOW`` consecutive words of an item, or all words of a shorter one.
    Returns the rows' keys with ``item_id``, ``start`` (a word's place) and
    ``length``, each place once for an item. Items without words match nothing.
    """
    words = split_words(ascii_lower(F.col("text")), NOT_ALNUM)
    items = benchmark.select("item_id", words.alias("words")).where(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(WINDOW))
    passages = stored(items.select("item_id", size.alias("length"), F.explode_outer(_windows("words", size)).alias("at")).select(
        "item_id", "length", "at.passage").distinct(), "benchmark-passages")
    prints = stored(with_fingerprints(benchmark).select(F.explode_outer("prints").alias("print")).where("print IS NOT NULL").distinct(), "benchmark-prints")

    keyed = docs.select("row_id", "row_text", "text")
    marked = with_fingerprints(keyed).select(
        "row_id", "row_text", F.explode_outer("prints").alias("print"))
    suspects = stored(marked.join(prints, "print").select("row_id", "row_text").distinct(), "suspects")
    suspected = keyed.join(suspects, ["row_id", "row_text"], "left_semi").dropDuplicates(["row_id", "row_text"])

    def matches(rows: DataFrame, length: int) -> DataFrame:
        split = rows.select("row_id", "row_text", words.alias("words")).where(F.size("words") >= length)
        places = split.select("row_id", "row_text", F.explode_outer(_windows("words", length)).alias("at"))
        return places.select("row_id", "row_text", "at.*").join(passages.where(F.col("length") == length), "passage").select(
            "row_id", "row_text", "item_id", "start", "length")

    found = matches(suspected, WINDOW)
    short = [row.length for row in passages.where(F.col("length") < WINDOW).select("length").distinct().collect()]
    for length in sorted(short):  # too short for a fingerprint of their own: looked up everywhere
        found = found.union(matches(keyed.dropDuplicates(["row_id", "row_text"]), length))
    return found


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in a benchmark passage, and the items hit."""
    return contamination(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each of ``docs`` with its number of words and of hit words.

    Null and empty texts have no words. ``items_sha256`` hashes the ids of the
    items found, sorted as strings and joined by commas.
    """
    keyed = with_row_key(docs)
    found = stored(find_passages(keyed, benchmark), "passages-found")
    key = ["row_id", "row_text"]
    order = Window.partitionBy(*key).orderBy("start", F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    places = found.select(*key, "start", "length").distinct().withColumn(
        "covered", F.greatest(F.col("start"), F.coalesce(F.max(F.col("start") + F.col("length")).over(order), F.lit(0))))
    hit = places.groupBy(*key).agg(F.sum(F.greatest(F.col("start") + F.col("length") - F.col("covered"), F.lit(0))).alias("n_hit"))
    items = found.groupBy(*key).agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    rows = keyed.select("doc_id", *key, count_alnum_words(F.col("text")).alias("n_words"))
    return rows.join(hit.join(items, key), key, "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"))
