"""The stages of the corpus pipeline on small made-up tables: odd rows, repeated rows, empty tables, clashing names."""

import os
from collections import Counter

import pytest

import corpus_pipeline

PASSAGE = "these ten plain words in a row stand in one item"
PROSE = "A clear account of how the harbour was rebuilt after the storm, with names, dates and sources for every claim made."
JUNK = "%%% &&& $$$ !!! buy %%% now &&& click $$$ here !!! %%% &&&"
TEXTS = [f"{PROSE} Part {i} tells of the {i}th year and what it cost." for i in range(12)]
ROWS = [
    *enumerate(TEXTS),
    (12, TEXTS[3].replace(" ", "  ")),  # equal but for white space
    (3, TEXTS[3]),  # repeated with its identifier
    (13, f"Before {PASSAGE} and after"),
    (14, None),
    (15, ""),
    (None, "no identifier here"),
    (16, JUNK),
    (17, " ".join(f"w{i}" for i in range(300))),
    (18, " ".join(f"w{i}" for i in range(300)) + " more"),
    (19, "long " * 50_000),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(i, 1) for i in range(12)] + [(16, 0), (14, None)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark):
    # the last columns have names that stages use themselves
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "x", 1, "x") for i, t in ROWS], "doc_id long, text string, lang string, source string, n_chars long, text_sha256 string, c0 int, owner string").repartition(3)


def _run(spark, docs, folder, name):
    return dict(corpus_pipeline.STAGES)[name](spark, docs, folder)


@pytest.mark.parametrize("name", ["quality", "exact_dedup", "near_dedup", "decontaminate"])
def test_filters_keep_columns_and_rows_as_they_are(spark, docs, folder, name):
    left = _run(spark, docs, folder, name)
    assert left.columns == docs.columns
    assert not Counter(map(tuple, left.collect())) - Counter(map(tuple, docs.collect()))
    assert _run(spark, docs.limit(0), folder, name).count() == 0


def test_exact_copies_leave_one_row(spark, docs, folder):
    left = _run(spark, docs, folder, "exact_dedup").collect()
    assert Counter(" ".join((r.text or "").split(" ")).replace("  ", " ") for r in left).most_common(1)[0][1] == 1
    assert sorted(r.doc_id for r in left if r.doc_id is not None) == [*range(12), 13, 14, 16, 17, 18, 19]


def test_near_copies_leave_one_row(spark, docs, folder):
    ids = {r.doc_id for r in _run(spark, docs, folder, "near_dedup").collect()}
    assert len(ids & {17, 18}) == 1 and {13, 14, 15, 16} <= ids


def test_benchmark_passages_go(spark, docs, folder):
    left = [r.doc_id for r in _run(spark, docs, folder, "decontaminate").collect()]
    assert 13 not in left and len(left) == len(ROWS) - 1


def test_tokens_give_the_text_back(spark, docs, folder):
    rows = _run(spark, docs, folder, "tokens").collect()
    assert Counter((r.doc_id, r.text or "") for r in rows) == Counter((i, t or "") for i, t in ROWS)
    assert all(r.n_tokens == len(r.ids) for r in rows)


def test_run_applies_every_stage(spark, docs, folder, tmp_path):
    for table in ("benchmark", "labels"):
        os.symlink(f"{folder}/{table}.parquet", tmp_path / f"{table}.parquet")
    docs.select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    ids = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert 13 not in ids and 12 not in ids and len(ids & {17, 18}) == 1
