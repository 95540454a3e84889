"""Heuristic quality rules for documents, compiled into one projection.

A rule is a row of a threshold table: a measure and the range it must lie in.
All measures are built-in column functions over the words and lines of the
whole text, so the filter runs inside the scan stage without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genocall.llm.text import documents, split_words, without_space

SYMBOLS = r"[#*$%&|<>]"

#: Frequent function words of English, French, Spanish and German.
STOP_WORDS = (
    "the of and to in that with for was is on as by at from it an be this are or not "
    "de la le les des et en du un une que pour dans est pas sur au qui "
    "el los las del por con para se una al lo no "
    "der die das und zu den mit von ist ein eine dem nicht für sie im auf"
).split()

#: The languages of :data:`STOP_WORDS`, and the letters they use.
LANGUAGES = r"(?i)^(en|fr|es|de|eng|fra|fre|spa|deu|ger|english|french|spanish|german)([-_].*)?$"
FOREIGN = r"[^\x00-\x7F\P{L}àâæçèéêëîïôœùûüÿáíñóúäößªºÀÂÆÇÈÉÊËÎÏÔŒÙÛÜŸÁÍÑÓÚÄÖẞ]"
#: What may stand around a word.
PUNCTUATION = ".,;:!?\"'()[]{}<>*_-/…“”„‘’«»‹›¡¿–—"

#: Counts that :func:`measure` adds.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_stop_words", "n_marked_words")


class Rule(NamedTuple):
    """A document fails if ``part / whole`` lies below ``low`` or above ``high``.

    With ``given``, only documents are judged of which that is true.
    """

    name: str
    part: str
    whole: str | None = None
    low: float | None = None
    high: float | None = None
    given: str | None = None

    def failed(self, counts: Column) -> Column:
        value = counts[self.part].cast("double")
        if self.whole:
            value = value / F.greatest(counts[self.whole], F.lit(1))
        outside = ((value < self.low) if self.low is not None else F.lit(False)) | (
            (value > self.high) if self.high is not None else F.lit(False))
        return outside & counts[self.given] if self.given else outside


#: Rules that every document must pass whatever else is asked of it.
BASE_RULES = (
    Rule("few_words", "n_words", low=50),
    Rule("repeated_phrases", "n_repeat_words", "n_words", high=0.5),
)

RULES = BASE_RULES + (
    Rule("word_length", "word_chars", "n_words", low=2, high=15),
    Rule("symbols", "n_symbols", "n_words", high=0.1),
    Rule("stop_words", "n_stop_words", "n_words", low=0.02, given="has_stop_words"),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.5),
    Rule("marked_words", "n_marked_words", "n_words", high=0.3),
)


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words`` from ``words``.

    Most texts repeat no three-word window, which a distinct count of the
    windows' hashes shows. In the others the hashes are sorted with their
    positions, which puts equal windows side by side, and the words they cover
    are counted once.
    """
    hashed = docs.withColumn("windows", F.transform(
        F.slice("words", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = hashed.withColumn("placed", F.when(repeats, F.sort_array(F.transform(
        "windows", lambda w, i: F.struct(w.alias("hash"), i.alias("place"))))))
    same = lambda a, b: F.coalesce(a["hash"] == b["hash"], F.lit(False))
    found = placed.withColumn("found", F.transform(
        F.filter("placed", lambda w, i: same(w, F.get("placed", i - 1)) | same(w, F.get("placed", i + 1))), lambda w: w["place"]))
    covered = F.concat("found", F.transform("found", lambda i: i + 1), F.transform("found", lambda i: i + 2))
    return found.withColumn("n_repeat_words", F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)))


def _has_stop_words(docs: DataFrame, language: str) -> Column:
    """Whether :data:`STOP_WORDS` covers the language of ``body``.

    A language in the column ``language`` of ``row`` must be listed, and few
    letters may be of another alphabet, since such columns are often wrong.
    """
    listed = F.coalesce(F.col("row")[language].rlike(LANGUAGES), F.lit(True)) if language in docs.columns else F.lit(True)
    return listed & (100 * F.regexp_count("body", F.lit(FOREIGN)) <= F.char_length("body"))


def measure(docs: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """Add a struct ``counts`` with :data:`COUNTS` (long) of each row's text.

    Its field ``has_stop_words`` tells whether the stop words cover the text's
    language, which the column ``language`` names if there is one.

    Null, empty and blank texts have no words and count 0 everywhere. Other
    columns are kept, whatever their names, save one called ``counts``.
    """
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    rows = _repeated_words(rows.withColumn("words", split_words(F.col("body"))))
    lines = F.filter(F.split("body", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = rows.withColumn("lines", lines).select("row", F.struct(*(value.cast("long").alias(name) for name, value in {
        "n_words": F.size("words"),
        "word_chars": F.char_length(without_space(F.col("body"))),
        "n_symbols": F.regexp_count("body", F.lit(SYMBOLS)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.col("n_repeat_words"),
        "n_lines": F.size("lines"),
        "n_stop_words": F.size(F.filter("words", lambda word: F.btrim(F.lower(word), F.lit(PUNCTUATION)).isin(STOP_WORDS))),
        "n_marked_words": F.regexp_count("body", F.lit(r"[!?*#$%&]{2,}(?=[\x20\x09-\x0D]|$)")),
    }.items()), _has_stop_words(docs, language).alias("has_stop_words")).alias("counts"))
    kept = [F.col("row")[name].alias(name) for name in docs.columns if name != "counts"]
    return counts.select(*kept, "counts")


def failed_rules(rules: Sequence[Rule], counts: str = "counts") -> Column:
    """The names of the rules that a measured row fails, in the table's order."""
    found = F.array(*(F.when(rule.failed(F.col(counts)), F.lit(rule.name)) for rule in rules))
    return F.array_compact(found)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document; ``failed`` names the rules it breaks."""
    counts = F.col("counts")
    return measure(documents(spark, data_dir)).select(
        "doc_id", *(counts[name].alias(name) for name in COUNTS[:5]),
        (F.size(failed_rules(BASE_RULES)) > 0).alias("base_failed"),
        (F.size(failed_rules(RULES)) == 0).alias("kept"),
        F.array_join(failed_rules(RULES), ",").alias("failed"),
        *(counts[name].alias(name) for name in COUNTS[5:]))


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows whose text passes every rule, with their columns as they were."""
    rows = measure(docs.select(F.struct("*").alias("document"), "text", *(["lang"] if "lang" in docs.columns else [])))
    # Spark would push a plain filter below the measures and compute them anew for each word.
    passed = F.explode_outer(F.array(F.size(failed_rules(rules)) == 0))
    return rows.select("document", passed.alias("passed")).where("passed").select("document.*")
