"""Counts and digests of the text reports against plain Python over whole texts."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from genocall.llm import licenses, packing, personal_data
from tests.llm.test_text_operators import ALNUM, FOLD, TEXTS

# Made-up texts with addresses, numbers and licence lines, some of them broken; the last two are repeated.
ROWS = TEXTS + [
    "a@b.co,c@d.e.f 1.2.3.4.5 256.1.1.1 10.0.0.255", "call +44 (20) 7946-0958 or +1 2; 4111-1111-1111-1111 4111111111111112",
    "é 5500 0000 0000 0004 at x@y.zz", "MIT License mit license gnu general public license; cc, by apache-license", "cc by", "cc by",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("texts"))
    spark.createDataFrame(list(enumerate(ROWS)), "doc_id long, text string").repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_personal_data_counts(spark, folder):
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda found: all(int(part) <= 255 for part in found.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda found: 12 <= len(re.sub("[^0-9]", "", found)) <= 19 and luhn(re.sub("[^0-9]", "", found))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda found: 9 <= len(re.sub("[^0-9]", "", found)) <= 15),
    }
    for row in personal_data.personal_data_report(spark, folder).collect():
        spans = []
        for order, (kind, (pattern, holds)) in enumerate(kinds.items()):
            found = [m for m in re.finditer(pattern, ROWS[row.doc_id] or "") if holds(m[0])]
            assert row[f"n_{kind}"] == len(found)
            spans += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in found]
        text = ",".join(span for _, _, span in sorted(spans))
        assert row.base_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert set(filter(None, text.split(","))) <= set(row.spans.split(","))


def test_licence_phrases(spark, folder):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    for row in licenses.license_report(spark, folder).collect():
        own = ALNUM.findall((ROWS[row.doc_id] or "").translate(FOLD))
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(own)) if own[i:i + len(phrase.split())] == phrase.split()]
        labels = sorted({label for _, label in places})
        assert (row.n_words, row.n_base, row.base_labels) == (len(own), len(places), ",".join(labels))
        assert (row.first_word, row.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_packed_ids_are_the_tokenizers(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = defaultdict(list)
    for row in packing.pack(spark.read.parquet(f"{folder}/documents.parquet")).collect():
        pieces[row.doc_id].append((row.start, row.ids))
    for i, text in enumerate(ROWS):
        assert [t for _, ids in sorted(pieces[i]) for t in ids] == tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
