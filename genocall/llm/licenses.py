"""Finds licences and copyright notices in text by ordered signature rules.

A rule is a regular expression with a label, a keyword that every match
contains, a confidence and a priority (its place in the table). Texts without
any keyword are never searched, and a rule runs only on texts with its own.
A detection that lies inside another is dropped; of two over the same span the
rule that comes first wins.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genocall.llm.text import NOT_ALNUM, ascii_lower, count_alnum_words, documents, split_words, with_row_key

#: Phrases whose consecutive words name a licence family, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    confidence: float


def _rules() -> list[Rule]:
    """The signature table, most specific first.

    Patterns are written for lower-cased text whose words are joined by single
    spaces, so punctuation and line breaks inside a notice don't matter.
    Families with versions are written once and expanded.
    """
    rules: list[Rule] = []

    def add(confidence: float, keyword: str, *signatures: tuple[str, str]) -> None:
        rules.extend(Rule(label, keyword, rf"(?<= ){pattern}(?= )", confidence) for label, pattern in signatures)

    gnu = {"gpl": "(?:gnu )?general public licen[sc]e", "lgpl": "(?:gnu )?(?:lesser|library) general public licen[sc]e",
           "agpl": "(?:gnu )?affero general public licen[sc]e"}
    versions = {"gpl": ("1 0", "2 0", "3 0"), "lgpl": ("2 0", "2 1", "3 0"), "agpl": ("1 0", "3 0")}
    for family, name in gnu.items():
        for version in versions[family]:
            label, short = f"{family}-{version.replace(' ', '.')}", version.removesuffix(" 0") + "(?: 0)?"
            add(1.0, family, (f"{label}-or-later", f"{family} {version} or later"), (f"{label}-only", f"{family} {version} only"),
                (f"{label}-or-later", f"{family} ?v?{short} or (?:any )?later(?: version)?"))
            add(0.95, "general public", (f"{label}-or-later", f"{name}(?: as published by the free software foundation)?"
                                         f"(?: either)? v(?:ersion )?{short}(?: of the license)? or (?:at your option )?any later version"))
            add(0.95, "general public", (label, f"{name} v(?:ersion )?{short}"))
            add(0.9, family, (label, f"{family} ?v?{short}"))
    rights = {"by": "attribution", "by-sa": "attribution share ?alike", "by-nd": "attribution no ?deriv(?:ative)?s",
              "by-nc": "attribution non ?commercial", "by-nc-sa": "attribution non ?commercial share ?alike",
              "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s"}
    for terms, name in reversed(rights.items()):
        code = terms.replace("-", " ")
        for version in ("1 0", "2 0", "2 5", "3 0", "4 0"):
            label = f"cc-{terms}-{version.replace(' ', '.')}"
            add(1.0, "creativecommons", (label, f"creativecommons org licenses {code} {version}"))
            add(0.95, "cc ", (label, f"cc {code} {version}"))
            add(0.95, "creative commons", (label, f"creative commons {name} {version}(?: international| unported| generic)?(?: license)?"))
        add(0.85, "cc ", (f"cc-{terms}", f"cc {code}"))
        add(0.85, "creative commons", (f"cc-{terms}", f"creative commons {name}(?: license)?"))
    for version in ("1 0", "1 1", "2 0"):
        dotted = version.replace(" ", ".")
        add(0.95, "apache", (f"apache-{dotted}", f"apache (?:software )?licen[sc]e v(?:ersion )?{version}"),
            (f"apache-{dotted}", f"apache licen[sc]e {version}"), (f"apache-{dotted}", f"apache {version}"),
            (f"apache-{dotted}", f"apache org licenses license {version}"))
        add(0.95, "mozilla", (f"mpl-{dotted}", f"mozilla public licen[sc]e(?: v(?:ersion)?)? {version}"))
        add(0.9, "mpl", (f"mpl-{dotted}", f"mpl {version}"))
        add(0.95, "eclipse", (f"epl-{dotted}", f"eclipse public licen[sc]e(?: v(?:ersion)?)? {version}"))
        add(0.9, "epl", (f"epl-{dotted}", f"epl {version}"))
        add(0.95, "artistic", (f"artistic-{dotted}", f"artistic licen[sc]e {version}"))
    for clauses, names in {"0": "zero|0", "2": "two|2|simplified", "3": "three|3|new|revised|modified", "4": "four|4|original"}.items():
        add(0.95, "bsd", (f"bsd-{clauses}-clause", f"(?:{names})(?: clause)? bsd(?: licen[sc]e)?"),
            (f"bsd-{clauses}-clause", f"bsd (?:{names}) clause(?: licen[sc]e)?"))
    for version in ("1 0", "1 1", "1 2"):
        dotted = version.replace(" ", ".")
        add(0.95, "european union", (f"eupl-{dotted}", f"european union public licen[sc]e(?: v(?:ersion)?)? {version}"))
        add(0.9, "eupl", (f"eupl-{dotted}", f"eupl(?: v)? ?{version}"))
        add(0.95, "documentation", (f"gfdl-{dotted}", f"gnu free documentation licen[sc]e v(?:ersion )?{version}"))
        add(0.95, "common development", (f"cddl-{dotted}", f"common development and distribution licen[sc]e(?: v(?:ersion)?)? {version}"))
        add(0.95, "sil open font", (f"ofl-{dotted}", f"sil open font licen[sc]e(?: v(?:ersion)?)? {version}"))
    add(0.95, "permission is hereby", ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"))
    add(0.95, "permission to use", ("isc", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee"))
    add(0.95, "redistribution", ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"))
    add(0.95, "unencumbered", ("unlicense", "this is free and unencumbered software released into the public domain"))
    add(0.9, "cc0", ("cc0-1.0", "cc0 1 0 universal(?: public domain dedication)?"))
    add(0.9, "public domain", ("public-domain", "(?:released |dedicated )?(?:in|to|into) the public domain"))
    add(0.9, "cc0", ("cc0-1.0", "cc0(?: 1 0)?"))
    add(0.9, "warrant", ("warranty-disclaimer", "(?:provided|distributed) (?:as is )?without(?: any)? warrant(?:y|ies) of any kind"))
    for label, name in {"isc": "isc", "zlib": "zlib", "boost": "boost software",
                        "postgresql": "postgresql", "ms-pl": "microsoft public", "mpl": "mozilla public", "epl": "eclipse public",
                        "ofl": "sil open font", "artistic": "artistic", "unlicense": "unlicense", "bsd": "bsd", "python": "python software foundation",
                        "openssl": "openssl", "lgpl": "lesser general public", "agpl": "affero general public", "odbl": "open database",
                        "cpal": "common public attribution", "eupl": "european union public", "mit": "mit", "apache": "apache"}.items():
        add(0.8, name, (label, f"(?:the )?{name} licen[sc]e"))
    add(0.8, "you want to public", ("wtfpl", "(?:the )?do what the f[a-z]+ you want to public licen[sc]e"))
    add(0.6, "all rights reserved", ("all-rights-reserved", "all rights reserved"))
    add(0.6, "copyright", ("copyright-notice", r"copyright (?:c |© ?)?(?:19|20)\d\d"))
    return rules


RULES = tuple(_rules())

#: Confidence of a plain phrase match.
PHRASE_CONFIDENCE = 0.8
#: Words of which every keyword and phrase contains one; texts without any are not searched.
HINTS = ("licen", "public", "copyright", "permission", "redistribution", "unencumbered", "warrant", "rights",
         "creative", "apache", "mozilla", "eclipse", "artistic", "documentation", "development", "font",
         "european", "gpl", "mpl", "epl", "eupl", "bsd")
SHORT_HINT = r"(?i)(?<![a-z0-9])cc(?:0|[^a-z0-9])"


def _hinted(text: Column) -> Column:
    held = lambda lowered: reduce(Column.__or__, (F.contains(lowered, F.lit(hint)) for hint in HINTS))
    return F.exists(F.array(F.lower(text)), held) | text.rlike(SHORT_HINT)


def find_licenses(docs: DataFrame) -> DataFrame:
    """Every place where a phrase or a surviving rule matches, in words.

    ``docs`` has ``row_id``, ``row_text`` (see :func:`with_row_key`) and
    ``text``; equal rows are searched once. Returns their keys with ``label``,
    ``is_phrase``, ``start`` and ``stop`` (word places, stop exclusive) and
    ``confidence``. Phrase matches are never suppressed.
    """
    table = [(i, rule.label, rule.keyword, rule.pattern, rule.confidence, False) for i, rule in enumerate(RULES)] + [
        (len(RULES) + i, label, phrase, f"(?<= ){phrase}(?= )", PHRASE_CONFIDENCE, True)
        for i, (phrase, label) in enumerate(PHRASES.items())]
    names = ("priority", "label", "keyword", "pattern", "confidence", "is_phrase")
    rules = F.array(*(F.struct(*(F.lit(value).alias(name) for name, value in zip(names, row))) for row in table))
    words = F.array_join(split_words(ascii_lower(F.col("text")), NOT_ALNUM), " ")
    bodies = docs.where(_hinted(F.col("text"))).dropDuplicates(["row_id", "row_text"]).select(
        "row_id", "row_text", F.concat(F.lit(" "), words, F.lit(" ")).alias("body"))
    searched = bodies.select("*", F.explode_outer(F.filter(rules, lambda rule: F.contains(F.col("body"), rule["keyword"]))).alias("rule"))
    # What a pattern splits a text into and what it extracts alternate.
    parts = searched.select("row_id", "row_text", "rule", F.posexplode_outer(F.arrays_zip(
        F.split("body", F.col("rule.pattern"), -1).alias("gap"),
        F.regexp_extract_all("body", F.col("rule.pattern"), F.lit(0)).alias("match"))).alias("part", "piece"))
    spaces = lambda text: F.char_length(text) - F.char_length(F.replace(text, F.lit(" "), F.lit("")))
    before = Window.partitionBy("row_id", "row_text", "rule.priority").orderBy("part")
    placed = parts.select(
        "row_id", "row_text", "rule.*", (spaces(F.col("piece.match")) + 1).alias("length"),
        (F.sum(spaces(F.col("piece.gap")) + F.coalesce(spaces(F.col("piece.match")), F.lit(0))).over(before)
         - spaces(F.col("piece.match")) - 1).alias("start")).where("length IS NOT NULL")
    reach = F.max(F.when(~F.col("is_phrase"), F.col("start") + F.col("length"))).over(
        Window.partitionBy("row_id", "row_text").orderBy("start", F.desc("length"), "priority")
        .rowsBetween(Window.unboundedPreceding, -1))
    return placed.withColumn("stop", F.col("start") + F.col("length")).withColumn("reach", reach).where(
        F.col("is_phrase") | F.col("reach").isNull() | (F.col("stop") > F.col("reach"))).select(
        "row_id", "row_text", "label", "is_phrase", "start", "stop", "confidence")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document, and where the plain phrases stand in it.

    Null and empty texts have no words and no labels. ``score`` is the
    confidence of the surest match, 0 without one.
    """
    docs = with_row_key(documents(spark, data_dir))
    phrase = F.col("is_phrase")
    joined = lambda labels: F.array_join(F.sort_array(F.collect_set(labels)), ",")
    found = find_licenses(docs).groupBy("row_id", "row_text").agg(
        F.count_if(phrase).alias("n_base"), F.min(F.when(phrase, F.col("start"))).alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).alias("last_word"),
        joined(F.when(phrase, F.col("label"))).alias("base_labels"), joined(F.col("label")).alias("labels"),
        F.max("confidence").alias("score"))
    return docs.select("doc_id", "row_id", "row_text", count_alnum_words(F.col("text")).alias("n_words")).join(
        found, ["row_id", "row_text"], "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long"), F.col("last_word").cast("long"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
