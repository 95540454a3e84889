"""Exact duplicates, the Merkle manifest and hard negatives against brute-force versions."""

from __future__ import annotations

import hashlib
import math
import zlib

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from genocall.llm import exact_duplicates, hard_negatives, manifest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size long, digest string"
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_documents(count: int) -> list[tuple]:
    """Rows with null, empty, very long and repeated texts, in groups of uneven size."""
    texts = [None, "", "One text", "ONE text", "É", "é", "a : b", "long " * 50_000]
    langs = [None, "", "en", "en", "en", "en", "éo", "de"]
    return [(i, texts[i % 8] if i % 3 else f"Own text {i}", langs[i * i % 8], None if i % 5 == 0 else "web", i, -i, "x") for i in range(count)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    spark.createDataFrame(made_up_documents(700), DOCS).repartition(5).write.parquet(f"{path}/documents.parquet")
    return path


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("none"))
    spark.createDataFrame([], DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(f"{path}/embeddings.parquet")
    return path


@pytest.mark.parametrize("report", [exact_duplicates.duplicate_report, manifest.manifest_report, hard_negatives.hard_negative_report])
def test_empty_tables_give_no_rows(spark, empty, report):
    assert report(spark, empty).count() == 0


def test_duplicates_equal_reference_sql(spark, folder):
    found = exact_duplicates.duplicate_report(spark, folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet/*.parquet'")
    reference = con.execute(exact_duplicates.DUPLICATE_REPORT_SQL)
    assert found.columns == [column[0] for column in reference.description]
    assert sorted(map(tuple, found.collect())) == sorted(reference.fetchall())


def test_bytes_decide_when_hashes_collide(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    weak = exact_duplicates.exact_duplicates(docs, hashed=lambda text: F.octet_length(text))
    assert sorted(weak.collect()) == sorted(exact_duplicates.exact_duplicates(docs).collect())


def test_dropping_duplicates_keeps_one_whole_row(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    no_ids = spark.createDataFrame([(None, "Same", "en", None, 1, 1, None)] * 3, DOCS)
    kept = exact_duplicates.drop_exact_duplicates(docs.union(docs).union(no_ids))
    assert kept.columns == docs.columns
    first = {}
    for row in made_up_documents(700) + [(None, "Same", "en", None, 1, 1, None)]:
        first.setdefault((row[1] or "").translate(FOLD), row)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(first.values(), key=str)


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels_of(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def siblings(levels: list[list[str]], place: int) -> list[tuple[str, str]]:
    found = []
    for level in levels[:-1]:
        start = place // 8 * 8
        found.append(("".join(level[start:place]), "".join(level[place + 1:start + 8])))
        place //= 8
    return found


@pytest.mark.parametrize("levels", [1, 4])
def test_manifest_equals_a_tree_built_in_memory(spark, folder, levels):
    # With one level for each task even a small tree passes through several rounds.
    field = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    groups = {}
    for id_, text, lang, source, n_chars, *_ in made_up_documents(700):
        changed = text.translate(FOLD) if text is not None and zlib.crc32(str(id_).encode()) % 3 == 0 else text
        leaf, found = (digest(*map(field, (id_, source, lang, n_chars, body))) for body in (text, changed))
        groups.setdefault(lang, []).append((id_, leaf, found))
    trees = {lang: levels_of([leaf for _, leaf, _ in rows]) for lang, rows in groups.items()}
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    top = levels_of([trees[lang][-1][0] for lang in order])
    expected = {}
    for n, lang in enumerate(order):
        for place, (id_, leaf, found) in enumerate(groups[lang]):
            proof, root = siblings(trees[lang], place) + siblings(top, n), found
            for left, right in proof:
                root = digest(left, root, right)
            expected[id_] = (leaf, trees[lang][-1][0], top[-1][0], digest(*(a + b for a, b in proof)), root, root == top[-1][0])
    rows = manifest.manifest_report(spark, folder, levels).collect()
    assert {row.doc_id: tuple(row)[1:] for row in rows} == expected and len(rows) == 700
    assert 0 < sum(row.verified for row in rows) < 700


def test_repeated_rows_and_null_ids_have_their_own_leaves(spark):
    leaf = digest("a")
    rows = spark.createDataFrame([(None, "t", leaf, leaf), (1, "t", leaf, leaf), (1, "t", leaf, leaf)], "id long, tree string, digest string, found string")
    checked = manifest.manifest(rows).collect()
    assert len(checked) == 3 and all(row.verified and row.root == digest(leaf, leaf, leaf) for row in checked)


def made_up_vectors() -> list[tuple]:
    """Random vectors with equal ones, rare labels, nulls and non-finite components."""
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(900, 20)) * rng.choice([0.2, 1.0], size=(900, 1))
    vectors[300:600] = vectors[301]
    rows = [(i, vector.tolist(), 10 if i in (50, 70) else i % 3 if i < 600 else i % 7) for i, vector in enumerate(vectors)]
    rows += [(1000, None, 1), (1050, [math.nan] * 20, 1), (1100, [None] * 20, 1), (1150, [0.1] * 20, None), (1200, [math.inf] * 20, 1),
             (None, [0.1] * 20, 1), (1250, [0.0] * 20, 2), (1300, [0.5] * 12, 2), (1300, [0.5] * 12, 2)]
    return rows


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 200)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 7)
    rows = spark.createDataFrame(made_up_vectors(), "vec_id long, embedding array<double>, label int")
    found = hard_negatives.hard_negatives(hard_negatives.searchable(rows), "vec_id % 50 = 0").collect()
    used = {id_: ([math.floor(256 * x) for x in vector] + [0] * (20 - len(vector)), label) for id_, vector, label in made_up_vectors()
            if None not in (id_, vector, label) and all(x is not None and math.isfinite(x) for x in vector)}
    expected = []
    for anchor, (vector, label) in used.items():
        if anchor % 50:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), id_, kind) for id_, (other, kind) in used.items() if id_ != anchor)
        for positive, positive_id, _ in [row for row in scored if row[2] == label][:5]:
            window = [row for row in scored if row[2] != label and 50 * -positive <= 100 * -row[0] <= 95 * -positive][:3]
            expected += [(anchor, positive_id, rank, id_, -positive, -score) for rank, (score, id_, _) in enumerate(window, 1)]
    assert sorted(map(tuple, found)) == sorted(expected) and len(expected) > 100
