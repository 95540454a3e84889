"""Text operators against brute-force versions on small made-up documents."""

from __future__ import annotations

import hashlib
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from genocall.llm import decontaminate, licenses, lines, near_duplicates, packing, personal_data, quality, repeats, shards
from genocall.llm.components import connected_components
from genocall.llm.subwords import subwords
from genocall.llm.text import documents, with_row_key
from genocall.session import fresh_work_path

SPACE = " \t\n\x0b\f\r"
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

BODY = " ".join(f"word{i} the {i * i} étude" for i in range(40))
PASSAGE = "one early morning the grey cat sat upon nine broken chairs again"
# Made-up texts: null, empty, blank, very long, repeated and nearly repeated ones.
TEXTS = [
    None, "", " \n\t ", "A short line.", BODY, BODY, BODY.replace("word7 ", "other "), BODY.upper(),
    "A line that many documents share\n" + BODY + "\n\n  a LINE that many documents share ",
    "x\nA line that many documents share", "A line that many documents share\r\ny", "É line that many documents share",
    "spam spam spam " * 60, "$$$ %%% " * 40, "long " * 30_000 + BODY, "İ ſ ǅ   　x  y​",
    "Licensed under the Apache License, Version 2.0; see GNU General\nPublic License. CC BY CC-BY 4.0, MIT LICENSE",
    f"{BODY} {PASSAGE.title()}! {BODY}", "cat sat upon", "mail a.b@example.com or 10.0.0.1, +1 (555) 010-9999, 4111 1111 1111 1111",
]


@pytest.fixture(scope="module")
def docs(spark):
    # Columns named like those the operators add must not get in their way.
    rows = [(i, text, i, "row") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words long, row_id string").repartition(3)


@pytest.fixture(scope="module")
def folder(docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{path}/documents.parquet")
    docs.sparkSession.createDataFrame(
        [(7, PASSAGE), (8, "cat sat"), (10, None), (11, ""), (9, BODY[:90])], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_quality_counts(spark, folder):
    for row in quality.quality_report(spark, folder).collect():
        text = TEXTS[row.doc_id] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = {j for i, window in enumerate(windows) if seen[window] > 1 for j in range(i, i + 3)}
        full = [line for line in text.split("\n") if WORD.search(line)]
        assert tuple(row)[1:6] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (row.kept and row.base_failed)


def test_good_documents_keep_their_columns(docs):
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert {4, 5, 6} <= {row.doc_id for row in kept.collect()} and not {0, 1, 12, 13} & {row.doc_id for row in kept.collect()}


def test_stop_words_judge_only_their_languages(spark):
    words = lambda start: " ".join(f"{start}{i}" for i in range(60))
    rows = [("THE, " + words("NOTICE").replace(" NOTICE7 ", " (OF) "), "en", True), (words("ustawa"), "pl", True), (words("żółć"), None, True),
            (words("закон"), "en", True), (words("notice"), "en", False), (words("notice"), "en-GB", False), (words("notice"), None, False)]
    kept = quality.keep_good(spark.createDataFrame(rows, "text string, lang string, good boolean")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted((row for row in rows if row[2]), key=str)


@pytest.mark.parametrize("text, found", [
    ("a@b.c_d@e.f @x.y@z.w", ["a@b.c", "_d@e.f", "x.y@z.w"]), ("1.2.3.4.5.6.7.8 999.1.1.1", ["1.2.3.4", "5.6.7.8"]),
    ("write to ann [at] example [dot] org", ["ann [at] example [dot] org"]), ("ann at mail dot example dot org", ["ann at mail dot example dot org"]),
    ("４１１１ １１１１ １１１１ １１１１", ["４１１１ １１１１ １１１１ １１１１"]), ("аnn@exаmple.org", ["аnn@exаmple.org"]),
    ("plus one five five five zero one zero nine nine nine nine", ["plus one five five five zero one zero nine nine nine nine"]),
    ("ann at example.com", ["ann at example.com"]), ("ann at firma dot ch", ["ann at firma dot ch"]),
    ("host 192 dot 168 dot 0 dot 1 is up", ["192 dot 168 dot 0 dot 1"]), ("on one nine two dot one six eight dot zero dot one.", ["one nine two dot one six eight dot zero dot one"]),
    ("ten [dot] two, 10 [dot] one.two dot 3", ["10 [dot] one.two dot 3"]), ("4111 one one one one 1111 1111", ["4111 one one one one 1111 1111"]),
    ("mail аnn@example.org", ["аnn@example.org", "nn@example.org"]), ("ann@example.org, 10.0.0.1 and é", ["ann@example.org", "10.0.0.1"]),
    ("look at the dot matrix", []), ("look at the dot in it", []), ("more at www.example.com or at example.com/page", []), ("1" * 100_000, []), ("a" * 100_000 + "@", []), (None, []),
])
def test_personal_data_spans(text, found):  # all addresses and numbers here are made up
    assert [text[span.start:span.stop] for span in personal_data.find_spans(text)] == found


def test_shards_are_complete_and_stable(spark, folder):
    rows = shards.shard_plan(spark, folder, n_shards=3).collect()
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
        text = (TEXTS[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(text) + 1, zlib.crc32(text)) and row.grown_shard in (row.shard, 3)
    assert len(rows) == len(TEXTS) and all(sorted(taken) == list(range(len(taken))) for taken in slots.values())


def test_shared_lines_stay_in_the_last_document(spark, folder):
    holders = defaultdict(set)
    key = lambda line: line.strip(SPACE).translate(FOLD)
    for i, text in enumerate(TEXTS):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    for row in lines.line_dedup_report(spark, folder).collect():
        found = (TEXTS[row.doc_id] or "").split("\n")
        left = [line for line in found if len(key(line)) < 20 or len(holders[key(line)]) < 3 or max(holders[key(line)]) == row.doc_id]
        assert (row.n_lines, row.n_dropped) == (len(found), len(found) - len(left))
        assert row.kept_sha256 == hashlib.sha256("\n".join(left).encode()).hexdigest()


def test_license_phrases_and_labels(spark, folder):
    rows = {row.doc_id: row for row in licenses.license_report(spark, folder).collect()}
    assert len(rows) == len(TEXTS) and all(row.n_words == len(ALNUM.findall((TEXTS[i] or "").translate(FOLD))) for i, row in rows.items())
    row = rows[16]
    assert (row.n_base, row.first_word, row.last_word, row.base_labels) == (5, 3, 19, "apache,cc-by,gpl,mit")
    assert {"apache-2.0", "cc-by-4.0"} <= set(row.labels.split(",")) and rows[4].labels == "" and rows[4].score == 0


def readings(pattern):
    """Texts that a rule's pattern matches: each branch, with optional parts and without."""
    head = re.match(r"\(\?:((?:[^()]|\((?:[^()])*\))*)\)(\??)|(\[[^]]*\]|\\d|.)([?+]?)", pattern)
    if not head:
        return [""]
    group, optional, char, count = head.groups()
    if group is not None:
        parts = [text for branch in re.split(r"\|(?![^(]*\))", group) for text in readings(branch)]
    else:
        parts = [{"\\d": "1"}.get(char, char[1] if char[0] == "[" else char)]
    rest = readings(pattern[head.end():])
    return [part + tail for part in parts + [""] * ("?" in (optional, count)) for tail in rest]


def test_every_license_rule_passes_its_prefilter(spark):
    rows, expected = [], {}
    notices = {"Do What The Fun You Want To Public License": "wtfpl", "distributed without warranties of any kind": "warranty-disclaimer",
               "Copyright © 2020 Ann": "copyright-notice", "Copyright ©2020 Ann": "copyright-notice"}
    for text, label in notices.items():
        expected[len(rows)] = label
        rows.append((len(rows), text))
    for rule in licenses.RULES:
        inner = rule.pattern.removeprefix("(?<= )").removesuffix("(?= )")
        for text in readings(inner):
            assert re.fullmatch(inner, text) and rule.keyword in text, (rule, text)
        expected[len(rows)] = rule.label
        rows.append((len(rows), text))
    found = defaultdict(set)
    for row in licenses.find_licenses(with_row_key(spark.createDataFrame(rows, "doc_id long, text string"))).collect():
        found[row.row_id].add(row.label)
    assert not [(label, rows[i][1], found[i]) for i, label in expected.items() if label not in found[i]]


def test_packed_pieces_restore_every_document(docs):
    vocabulary, pieces, sequences = subwords(), defaultdict(list), defaultdict(list)
    for row in packing.pack(docs).collect():
        pieces[row.doc_id].append((row.start, row.ids))
        sequences[row.sequence_id].append((row.offset, row.length))
        assert zlib.crc32(np.array(row.ids, "<u4").tobytes()) == row.ids_crc32
    for i, text in enumerate(TEXTS):
        ids = [x for _, part in sorted(pieces[i]) for x in part]
        assert ids == vocabulary.encoding.encode_ordinary(text or "") + [packing.END_ID]
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= packing.LENGTH


def test_near_duplicate_components(spark, folder):
    sets = {}
    for i, text in enumerate(TEXTS):
        words = WORD.findall((text or "").translate(FOLD))
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    component[i] = min(component[i], component[j])
    rows = near_duplicates.near_duplicate_report(spark, folder).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in rows} == {
        i: (len(s), component[i], component[i] == i) for i, s in sets.items()}


@pytest.mark.parametrize("percent", [80, 85])
def test_linked_sets_make_the_same_edits(percent):
    rng = np.random.default_rng(11)
    pivot, linked = np.arange(0, 400, 2, dtype=np.uint64), 0
    for _ in range(3000):
        # Two sets that share many changes to the pivot and have a few of their own.
        common = rng.integers(0, 400, rng.integers(0, 70))
        x, y = (np.setxor1d(pivot, np.unique(np.append(common, rng.integers(0, 400, rng.integers(0, 25)))).astype(np.uint64)) for _ in "xy")
        shared = len(np.intersect1d(x, y))
        # Any edits may count as usual ones.
        usual = np.unique(rng.integers(0, 400, rng.integers(0, 60))).astype(np.uint64)
        made = rng.integers(2, 60, len(usual)).astype(np.uint8)
        (role_x, first_x, further_x), (role_y, first_y, further_y) = (near_duplicates.edits(pivot, z, percent, usual, made) for z in (x, y))
        if 100 * shared >= percent * (len(x) + len(y) - shared) and near_duplicates.FAR in (role_x, role_y):
            linked += 1
            if role_x != role_y:
                first_x, first_y = np.append(first_x, further_x), np.append(first_y, further_y)
            assert len(np.intersect1d(first_x, first_y))
    assert linked > 300


@pytest.mark.parametrize("percent", [80, 85])
def test_many_half_alike_copies(spark, percent):
    rng, words = np.random.default_rng(5), [f"w{i}" for i in range(160)]
    texts = []
    for i in range(150):  # made-up copies around the limit, some of them edited further
        copy = list(words if i % 3 else texts[rng.integers(len(texts))].split() if texts else words)
        for place in rng.integers(0, 160, rng.integers(0, 5)):
            copy[place] = f"x{rng.integers(60)}"
        texts.append(" ".join(copy))
    sets = [set(zip(*[text.split()[i:] for i in range(5)])) for text in texts]
    component = list(range(len(texts)))
    for _ in range(20):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if 100 * len(a & b) >= percent * len(a | b):
                    component[i] = min(component[i], component[j])
    found = near_duplicates.near_duplicates(with_row_key(spark.createDataFrame(enumerate(texts), "doc_id long, text string")), percent)
    assert {row.row_id: row.component for row in found.collect()} == dict(enumerate(component))


def test_near_copies_leave_the_corpus_by_row(spark):
    words = [f"word{i}" for i in range(104)]
    near = " ".join(words[:50] + ["other", "one"] + words[52:70] + ["more"] + words[71:])  # 11 of 100 shingles differ: similarity 0.80
    lone = [" ".join(f"{name}{i}" for i in range(30)) for name in "abcd"]
    rows = [(1, " ".join(words)), (2, near), (2, lone[0]), (2, lone[0]), (None, lone[1]), (None, lone[1]), (None, lone[2]), (3, lone[2]), (4, lone[3])]
    left = corpus_pipeline.remove_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, left), key=str) == sorted([rows[0], rows[2], rows[4], rows[6], rows[8]], key=str)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    found = {row.node: row.component for row in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_benchmark_passages(spark, folder):
    items = {7: PASSAGE, 8: "cat sat", 9: BODY[:90]}
    for row in decontaminate.contamination_report(spark, folder).collect():
        words = ALNUM.findall((TEXTS[row.doc_id] or "").translate(FOLD))
        hit, found = set(), set()
        for item, text in items.items():
            passage = ALNUM.findall(text.translate(FOLD))
            size = min(10, len(passage))
            windows = {tuple(passage[i:i + size]) for i in range(len(passage) - size + 1)}
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found.add(str(item))
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (len(words), len(hit), len(found), bool(hit))
        assert row.items_sha256 == hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()


def without_repeats(rows):
    """Brute force: (id, bytes, removed bytes, removed runs, hash of the rest) of each (id, text)."""
    size, first = repeats.LENGTH, {}
    texts = [(i, (text or "").encode()) for i, text in rows]
    for i, raw in texts:
        for j in range(len(raw) - size + 1):
            first[raw[j:j + size]] = min(i, first.get(raw[j:j + size], i))
    for i, raw in texts:
        gone = bytearray(len(raw))
        for j in range(len(raw) - size + 1):
            if first[raw[j:j + size]] < i:
                gone[j:j + size] = b"\1" * size
        runs = len(re.findall(b"\1+", gone))
        yield i, len(raw), sum(gone), runs, hashlib.sha256(bytes(b for b, out in zip(raw, gone) if not out)).hexdigest()


def test_repeated_passages_go_from_later_documents(spark, folder):
    assert sorted(map(tuple, repeats.repeat_report(spark, folder).collect())) == sorted(without_repeats(enumerate(TEXTS)))


def test_repeats_of_every_length_and_repeated_ids(spark, tmp_path):
    rng = np.random.default_rng(3)
    letters = lambda n: "".join(rng.choice(list("abé "), n))
    source = letters(400)
    rows = [(5, source), (5, source[:200]), (7, "a" * 300), (8, "a" * 49), (9, "b" + "a" * 50)]
    for i in range(60):
        start, size = rng.integers(0, 300), rng.integers(30, 70)
        rows.append((int(rng.integers(0, 40)), letters(rng.integers(0, 60)) + source[start:start + size] + letters(rng.integers(0, 60))))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(map(tuple, repeats.repeat_report(spark, str(tmp_path)).collect())) == sorted(without_repeats(rows))


def test_null_and_repeated_ids(spark):
    rows = [(None, BODY), (None, BODY), (None, None), (3, BODY), (3, "other text"), (3, BODY)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert lines.drop_shared_lines(docs).count() == len(rows)
    assert near_duplicates.near_duplicates(with_row_key(docs)).where("component IS NULL").isEmpty()
    assert repeats.remove_repeats(docs).count() == len(rows)
    benchmark = spark.createDataFrame([(None, PASSAGE)], "item_id long, text string")
    assert decontaminate.contamination(docs, benchmark).count() == len(rows)


def test_subwords_at_odd_white_space():
    texts = ["a  b", "a \n", " a  ", "", "x\n\n Foo", "don't 's", "　 z é  ü\t\tq", "tail  ", " 1 2  3", "€ 5 “hi” ’s  \n  x", None]
    ids, bounds = subwords().encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [subwords().encoding.encode_ordinary(text or "") for text in texts]


def test_repeated_passages_leave_few_stored_tables(spark, folder):
    runs = Path(fresh_work_path(spark, "any")).parent
    before = {path.name for path in runs.glob("*")}
    marks = repeats.repeated_strings(with_row_key(documents(spark, folder)))
    assert marks.count()
    left = {path.name.rsplit("-", 1)[0] for path in runs.glob("*") if path.name not in before}
    assert left == {"owned-strings", "single-strings"}
