"""Finds personal data in texts, also where it is disguised.

Addresses and numbers are first looked for as they stand. Then small
transducers undo common disguises: look-alike letters and digits, spelled
digits, and "at" and "dot" written out. The same detectors read the normalised
text, and what they find is mapped back to the characters of the source.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genocall.llm.text import documents

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<start:bigint,kind_no:int,kind:string,stop:bigint,plain:boolean>>"

LOCAL = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Possessive repeats and look-behinds keep every search linear in the text.
HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = dict(zip("аеорсухіјѕԁӏАВЕКМНОРСТХУІЈЅοανΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdlABEKMHOPCTXYIJSoavABEZHIKMNOPTYX"))
LOOKALIKES |= {chr(0xFEE0 + code): chr(code) for code in range(0x21, 0x7F)}  # full-width forms
LOOKALIKES |= {chr(0x1D7CE + i): str(i % 10) for i in range(50)}  # mathematical digits
LOOKALIKES |= dict.fromkeys("​‌‍⁠﻿", "")  # invisible characters
DIGITS = {word: str(i) for i, word in enumerate("zero one two three four five six seven eight nine".split())} | {"oh": "0", "plus": "+"}
DIGIT = "(?:" + "|".join(DIGITS) + ")"
NUMERAL = re.compile(DIGIT, re.I)
#: Top-level domains: generic ones and those of all countries.
TOP_LEVELS = (
    "com org net edu gov mil int info biz name pro mobi aero coop museum jobs travel cat tel asia xyz online site website shop store tech "
    "app dev blog cloud email agency academy digital media news network solutions services company systems software consulting "
    "ac ad ae af ag ai al ao aq ar au aw ax az ba bb bd bf bg bh bi bj bm bn bo br bs bt bw by bz ca cc cd cf cg ch ci ck cl cm cn co cr cu "
    "cv cw cx cy cz de dj dk dm dz ec ee eg er es et eu fi fj fk fm fo fr ga gb gd ge gf gg gh gi gl gm gn gp gq gr gs gt gu gw gy hk hn hr "
    "ht hu id ie il im io iq ir je jm jo jp ke kg kh ki km kn kp kr kw ky kz la lb lc li lk lr ls lt lu lv ly ma mc md mg mh mk ml mm mn mo "
    "mp mq mr ms mt mu mv mw mx mz na nc ne nf ng ni nl np nr nu nz om pa pe pf pg ph pk pl pm pn pr ps pt pw py qa re ro rs ru rw sa sb sc "
    "sd se sg sh si sk sl sm sn sr ss st sv sx sy sz tc td tf tg th tj tk tl tm tn tr tt tv tw tz ua ug uk uy uz va vc ve vg vi vn vu wf ws "
    "ye yt za zm zw"
).split()
#: Those that are English words too; after "the dot" they name no domain.
WORDS_TOO = "am as at be do in is it me my no so to us".split()
ARTICLE = r"(?:the|an?|this|that|each|every|one) dot "
TOP_LEVEL = f"(?:{'|'.join(TOP_LEVELS + WORDS_TOO)})"
NAMED = rf"(?!{ARTICLE}(?:{'|'.join(WORDS_TOO)})\b)"

SPELLED = re.compile(rf"\b{DIGIT}(?:[ -]{DIGIT}){{6,}}\b", re.I)
#: Spelled digits with a number on either side.
BETWEEN = re.compile(rf"(?<=[0-9][ -]){DIGIT}(?:[ -]{DIGIT})*(?=[ -][0-9])", re.I)
PART = rf"(?:[0-9]{{1,3}}|{DIGIT}(?:[ -]?{DIGIT}){{0,2}})"
#: Four numbers with dots between them, any of it spelled.
SPELLED_IP = re.compile(rf"\b{PART}(?:(?: dot |\.){PART}){{3}}\b", re.I)
BRACKETED = re.compile(r"[ ]?[\[({<][ ]?(at|dot)[ ]?[\])}>][ ]?", re.I)
#: A host with "www" or a path after it is a web page's, as in "more at example.com/page".
WRITTEN_AT = re.compile(rf" at (?!www\b){NAMED}(?=[a-z0-9-]+(?:(?: dot |\.)[a-z0-9-]+)*(?: dot |\.){TOP_LEVEL}\b(?!/))", re.I)
#: The dots of a host after "@", and those between numbers.
WRITTEN_DOT = re.compile(rf"(?<=[0-9]) dot (?=[0-9])| dot (?=(?:[a-z0-9-]+(?: dot |\.))*{TOP_LEVEL}\b)", re.I)
#: What a lower-cased text with such a disguise contains.
SPELLED_HINTS = [f"{before}{word}{after}" for word in DIGITS for before in " -" for after in " -"]
DOTTED_HINTS = [" dot "] + [hint for word in DIGITS for hint in (f"{word}.", f".{word}")]
BRACKET_HINTS = [word + end for word in ("at", "at ", "dot", "dot ") for end in "])}>"]
LOOKALIKE = re.compile("[" + "".join(LOOKALIKES) + "]")


class Span(NamedTuple):
    start: int
    kind_no: int
    kind: str
    stop: int
    plain: bool


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for host in HOST.finditer(text) if "@" in text else ():
        start = host.start()
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < host.start():
            done = host.end()
            yield start, done


def detect(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, kind's place in ``KINDS``, end) of all personal data written plainly."""
    yield from ((start, 0, stop) for start, stop in _emails(text))
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")):
            yield match.start(), 1, match.end()
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            yield match.start(), 2, match.end()
    for match in PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum("0" <= c <= "9" for c in match[0]) <= 15:
            yield match.start(), 3, match.end()


class Normalised:
    """A text after rewriting, with the place in the source of each part."""

    def __init__(self, text: str) -> None:
        self.text, self.starts, self.sources = text, [0], [(0, len(text), False)]

    def rewrite(self, pattern: re.Pattern, replace) -> None:
        """Replace all matches; places keep pointing to the source."""
        parts, starts, sources, done, length = [], [], [], 0, 0

        def add(piece: str, source: tuple[int, int, bool]) -> None:
            nonlocal length
            if piece:
                parts.append(piece)
                starts.append(length)
                sources.append(source)
                length += len(piece)

        def copy(start: int, stop: int) -> None:
            i = bisect_right(self.starts, start) - 1
            while start < stop:
                end = min(stop, self.starts[i + 1] if i + 1 < len(self.starts) else len(self.text))
                first, last, whole = self.sources[i]
                shift = start - self.starts[i]
                add(self.text[start:end], (first, last, True) if whole else (first + shift, first + shift + end - start, False))
                start, i = end, i + 1

        for match in pattern.finditer(self.text):
            piece = replace(match)
            if piece == match[0]:
                continue
            copy(done, match.start())
            add(piece, (self.source(match.start(), match.end()) + (True,)))
            done = match.end()
        if done:
            copy(done, len(self.text))
            self.text, self.starts, self.sources = "".join(parts), starts, sources

    def source(self, start: int, stop: int) -> tuple[int, int]:
        """The characters of the source that became ``start`` to ``stop``."""
        def at(place: int) -> tuple[int, int]:
            i = bisect_right(self.starts, place) - 1
            first, last, whole = self.sources[i]
            return (first, last) if whole else (first + place - self.starts[i], first + place - self.starts[i] + 1)
        return at(start)[0], at(stop - 1)[1]


def normalise(text: str) -> Normalised | None:
    """``text`` without disguises, or None if it has none."""
    result = Normalised(text)
    if not text.isascii():
        result.rewrite(LOOKALIKE, lambda match: LOOKALIKES[match[0]])
    lowered = result.text.lower()
    sign = lambda match: "@" if "at" in match[0].lower() else "."
    digits = lambda match: NUMERAL.sub(lambda word: DIGITS[word[0].lower()], match[0])
    joined = lambda match: re.sub("[ -]", "", digits(match))
    if any(hint in lowered for hint in BRACKET_HINTS):
        result.rewrite(BRACKETED, sign)
        lowered = result.text.lower()
    if any(hint in lowered for hint in DOTTED_HINTS):
        result.rewrite(SPELLED_IP, lambda match: re.sub("[ -]", "", digits(match).lower().replace(" dot ", ".")))
    if any(hint in lowered for hint in SPELLED_HINTS):
        result.rewrite(SPELLED, joined)
        result.rewrite(BETWEEN, joined)
    if " at " in lowered:
        result.rewrite(WRITTEN_AT, sign)
    if " dot " in lowered:
        result.rewrite(WRITTEN_DOT, sign)
    return result if result.text is not text else None


def find_spans(text: str | None) -> list[Span]:
    """All personal data in ``text``, by start and kind; ``plain`` if it isn't disguised."""
    text = text or ""
    spans = [Span(start, kind, KINDS[kind], stop, True) for start, kind, stop in detect(text)]
    if normal := normalise(text):
        known = sorted((span.start, span.stop) for span in spans)
        reach = [0, *accumulate((stop for _, stop in known), max)]
        for start, kind, stop in detect(normal.text):
            start, stop = normal.source(start, stop)
            # What a plain span covers is known; what reaches beyond it is not.
            if reach[bisect_right(known, (start, len(text)))] < stop:
                spans.append(Span(start, kind, KINDS[kind], stop, False))
    return sorted(spans)


def with_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a column ``found`` of spans in each whole text, empty for null and empty texts.

    Places count characters, ``stop`` is exclusive. Other columns are kept.
    """
    @F.pandas_udf(SPANS)
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [span._asdict() for span in find_spans(text)])

    return docs.withColumn("found", found(F.col(text)))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data of each kind every document holds in plain, and all spans."""
    rows = with_personal_data(documents(spark, data_dir).select("doc_id", "text"))
    plain = F.filter("found", lambda span: span["plain"])
    of_kind = lambda kind: F.filter(plain, lambda span: span["kind"] == kind)
    listed = lambda spans: F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["stop"])), ",")
    return rows.select("doc_id", "found").select(
        "doc_id", *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
