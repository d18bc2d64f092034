"""New archives: every line in order, damaged ones reported, and the corpus extended once.  All reviews are made up."""

import io
import json
import zipfile
from datetime import datetime

import pytest

from reviewlens.plans import archives, ingest
from reviewlens.plans.common import clean_corpus


def _zip(members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members:
            z.writestr(name, data)
    return out.getvalue()


def _review(text, overall=5):
    return json.dumps({"reviewText": text, "overall": overall}, ensure_ascii=False)


OLD = "This lamp was landed long ago, with the first lines."
NEW = "A kettle that boils quickly and pours well every time."
LATER = "The second archive brings one more honest opinion."
ARCHIVES = [
    (30, "b.zip", _zip([("x.json", "\n".join([_review(NEW, 1), _review(LATER), _review("Rated with a word only, sadly.", "good")]))])),
    (10, "a.zip", _zip([("dir/", ""), ("dir/z.txt", f"a\r\n\nb c\u0085"), ("empty", ""), ("dir/a", _review(OLD) + "\n" + _review(NEW) + "\n" + _review(NEW) + "\n")])),
    (20, "cut.zip", _zip([("x.json", _review("Never to be seen, as this file is cut short."))])[:60]),
    (40, "none.zip", _zip([])),
]


@pytest.fixture
def landed(spark, tmp_path):
    when = datetime(2026, 10, 1)
    spark.createDataFrame([(i, n, when, c) for i, n, c in ARCHIVES], "archive_id long, archive string, landed_at timestamp, content binary").write.parquet(f"{tmp_path}/review_archives.parquet")
    lines = [(5, _review(OLD, 2)), (9, "no json")]
    spark.createDataFrame([(i, "old.zip", 1, "m", i, x, when) for i, x in lines], "line_id long, archive string, member_no int, member string, line_no int, line string, landed_at timestamp").write.parquet(f"{tmp_path}/review_lines.parquet")
    return str(tmp_path)


def test_lines_come_in_archive_order(spark, landed):
    rows = archives.scan_review_archives(spark, landed).orderBy("line_id").collect()
    assert [(r.archive_id, r.member_no, r.member, r.line_no) for r in rows] == [
        *((10, 2, "dir/z.txt", i) for i in (1, 2, 3)),
        *((10, 4, "dir/a", i) for i in (1, 2, 3)),
        *((30, 1, "x.json", i) for i in (1, 2, 3)),
    ]
    assert [r.line for r in rows[:3]] == ["a\r", "", "b c\u0085"]
    assert rows[0].line_id > 9 and len({r.line_id for r in rows}) == len(rows)
    folder = archives._landed(spark, landed)
    failed = spark.read.parquet(f"{folder}/unreadable_archives.parquet").collect()
    assert [(r.archive_id, r.member_no) for r in failed] == [(20, None)] and "BadZipFile" in failed[0].error
    # the extracted lines are a table that the ingest job reads
    assert {r.text for r in ingest.review_ingest(spark, folder).collect()} == {OLD, NEW, LATER}


def test_reviews_join_the_corpus_once(spark, landed):
    before = sorted(map(tuple, clean_corpus(spark, landed).collect()))
    want = {10: (True, 6, 1, 2, 3), 20: (False, 0, 0, 0, 0), 30: (True, 3, 1, 1, 1), 40: (True, 0, 0, 0, 0)}
    for _ in range(2):
        report = archives.ingest_new_archives(spark, landed).collect()
        assert {r.archive_id: (r.readable, r.lines, r.added, r.duplicates, r.rejected) for r in report} == want
        corpus = archives.whole_corpus(spark, landed).collect()
        assert {(r.text, r.overall) for r in corpus} == {(OLD, 2), (NEW, 5), (LATER, 5)} and len(corpus) == 3
    assert sorted(map(tuple, clean_corpus(spark, landed).collect())) == before


def test_given_archives_equal_the_ingest_of_all_lines(spark, sf0001, isolated_dir, tmp_path):
    data = isolated_dir(sf0001)
    report = archives.ingest_new_archives(spark, data).collect()
    given = spark.read.parquet(f"{sf0001}/review_archives.parquet").select("archive_id", "content").collect()
    assert {r.archive_id for r in report} == {r.archive_id for r in given}
    assert {r.archive_id for r in report if not r.readable} == {r.archive_id for r in given if not zipfile.is_zipfile(io.BytesIO(r.content))}
    new = archives.scan_review_archives(spark, data)
    old = spark.read.parquet(f"{sf0001}/review_lines.parquet").select("line_id", "line")
    both = tmp_path / "both"
    old.unionByName(new.select("line_id", "line")).write.parquet(f"{both}/review_lines.parquet")
    whole = ingest.review_ingest(spark, str(both))
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, archives.whole_corpus(spark, data).collect()))
    reasons = {r.reason: r["count"] for r in ingest.reject_review_lines(spark, str(both)).join(new, "line_id").groupBy("reason").count().collect()}
    assert sum(r.duplicates for r in report) == reasons.pop("duplicate") and sum(r.rejected for r in report) == sum(reasons.values())
