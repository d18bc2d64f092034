"""Queries without reference SQL, checked against straightforward single-process versions."""

import collections
import json
import unicodedata

import duckdb
import numpy as np
import pytest
import regex

import brute
from reviewlens.plans import features, ingest, models, reports


def _lines(path):
    rows = duckdb.connect().execute(f"SELECT line_id, line FROM '{path}/review_lines.parquet'").fetchall()
    return [(a, b) for a, b in rows if b is not None]


def _strict(line):
    try:
        obj = json.loads(line, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def test_parse_review_lines_fields(spark, sf001):
    want = {}
    for line_id, line in _lines(sf001):
        obj = _strict(line)
        if obj is None:
            continue

        def s(key, obj=obj):
            return obj.get(key) if isinstance(obj.get(key), str) else None

        vote = s("vote")
        ok_vote = vote is not None and regex.fullmatch(r"[0-9]+|[0-9]{1,3}(,[0-9]{3})+", vote)
        when = obj.get("unixReviewTime")
        want[line_id] = (
            s("reviewText"),
            brute.read_rating(obj.get("overall")) if obj.get("overall") is not None else None,
            s("summary"),
            s("reviewerID"),
            s("reviewerName"),
            s("asin"),
            obj.get("verified") if isinstance(obj.get("verified"), bool) else None,
            int(vote.replace(",", "")) if ok_vote else None,
            int(when) if isinstance(when, (int, float)) and not isinstance(when, bool) else None,
        )
    got = {}
    for r in ingest.parse_review_lines(spark, sf001).collect():
        ts = None if r.review_time is None else int((r.review_time - r.review_time.__class__(1970, 1, 1)).total_seconds())
        got[r.line_id] = (r.review_text, r.overall, r.summary, r.reviewer_id, r.reviewer_name, r.asin, r.verified, r.vote, ts)
    assert got == want


def test_term_counts_match_python_regex(spark, sf001):
    clean, _ = brute.classify(_lines(sf001))
    want = {}
    for rid, (_, _, _, _, text) in clean.items():
        toks = regex.findall(r"[\p{L}\p{N}_]{2,}", text.lower())
        terms = toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])]
        for t, n in collections.Counter(terms).items():
            want[(rid, t)] = n
    got = {(r.review_id, r.term): r["count"] for r in features.review_term_counts(spark, sf001).collect()}
    assert got == want


def test_profile_matches_numpy(spark, sf001):
    clean, _ = brute.classify(_lines(sf001))
    lengths = np.array([len(t[4]) for t in clean.values()], dtype=float)
    prof = ingest.corpus_profile(spark, sf001).first()
    assert prof["n_samples"] == len(lengths)
    assert prof["text_length_mean"] == pytest.approx(lengths.mean())
    assert prof["text_length_std"] == pytest.approx(lengths.std(ddof=1))
    assert prof["text_length_p95"] == pytest.approx(np.percentile(lengths, 95))
    shares = collections.Counter(t[2] for t in clean.values())
    assert prof["sentiment_dist"] == pytest.approx({k: v / len(lengths) for k, v in shares.items()})
    approx = ingest.approx_length_profile(spark, sf001).first()
    ordered = np.sort(lengths)
    n = len(ordered)
    ranks = np.nonzero(ordered == approx["text_length_p95"])[0] + 1
    assert ranks.size and min(abs(r - 0.95 * n) for r in ranks) <= 0.01 * n


def test_latency_quantiles_rank_error(spark, sf001):
    events = reports.service_log_events(spark, sf001).where("event = 'predict' AND latency_ms IS NOT NULL")
    lat = np.sort(np.array([r.latency_ms for r in events.select("latency_ms").collect()]))
    row = [r for r in reports.approx_latency_quantiles(spark, sf001).collect() if r.host == "all"][0]
    assert row.events == len(lat)
    for q, v in ((0.5, row.p50), (0.9, row.p90), (0.95, row.p95), (0.99, row.p99)):
        ranks = np.nonzero(lat == v)[0] + 1
        assert ranks.size and min(abs(r - q * len(lat)) for r in ranks) <= 0.01 * len(lat) + 1


def test_class_weights_law(spark, sf0001):
    rows = ingest.class_weights(spark, sf0001).collect()
    train = ingest.training_split(spark, sf0001).where("split = 'train'").count()
    assert sum(r["count"] * r["weight"] for r in rows) == pytest.approx(train)


def test_log_by_date_round_trip_is_idempotent(spark, sf0001, isolated_dir):
    sf0001 = isolated_dir(sf0001)  # scoring jobs may have extended the log of the shared folder
    first = reports.write_prediction_log_by_date(spark, sf0001)
    again = reports.write_prediction_log_by_date(spark, sf0001)
    log = spark.read.parquet(f"{sf0001}/prediction_log.parquet")
    assert first.count() == again.count() == log.count()
    assert again.select(*log.columns).exceptAll(log).count() == 0
    day = again.select("log_date").first()[0]
    assert again.where(again.log_date == day).count() == log.where(
        f"to_date(timestamp) = DATE'{day}'"
    ).count()


def test_saved_model_scores_as_trained(spark, sf0001, isolated_dir):
    data = isolated_dir(sf0001)
    trained = sorted(map(tuple, models.train_linear_classifier(spark, data, vocab_size=500).collect()))
    evaluated = sorted(map(tuple, models.evaluate_saved_model(spark, data).collect()))
    assert trained == evaluated


def test_recent_preview_percent(spark):
    from pyspark.sql import functions as F

    from reviewlens.functions.scoring import percent_text

    df = spark.createDataFrame([(0.5996,), (0.6,), (0.12345,), (0.0625,), (1.0,)], "c DOUBLE")
    got = [r[0] for r in df.select(percent_text(F.col("c"))).collect()]
    assert got == ["60.0%", "60.0%", "12.3%", "6.3%", "100.0%"]


def _basic_wordpiece(text, vocab, max_len=128):
    """Independent statement of the WordPiece rules, one text at a time."""
    text = text.lower()
    text = "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn")
    out = []
    for ch in text:
        cat = unicodedata.category(ch)
        if ch in "\t\n\r" or cat == "Zs":
            out.append(" ")
        elif cat in ("Cc", "Cf", "Cn", "Co", "Cs") or ord(ch) in (0, 0xFFFD):
            continue
        elif (
            (33 <= ord(ch) <= 47 or 58 <= ord(ch) <= 64 or 91 <= ord(ch) <= 96 or 123 <= ord(ch) <= 126)
            or cat.startswith("P")
            or 0x4E00 <= ord(ch) <= 0x9FFF
            or 0x3400 <= ord(ch) <= 0x4DBF
            or 0xF900 <= ord(ch) <= 0xFAFF
        ):
            out.append(f" {ch} ")
        else:
            out.append(ch)
    ids = []
    for word in "".join(out).split():
        if len(word) > 100:
            ids.append(vocab["[UNK]"])
            continue
        pieces, start = [], 0
        while start < len(word):
            end = len(word)
            while end > start:
                piece = word[start:end] if start == 0 else "##" + word[start:end]
                if piece in vocab:
                    break
                end -= 1
            if end == start:
                pieces = [vocab["[UNK]"]]
                break
            pieces.append(vocab[piece])
            start = end
        ids.extend(pieces)
    return [vocab["[CLS]"], *ids[: max_len - 2], vocab["[SEP]"]]


def test_wordpiece_matches_rules(spark, sf0001):
    vocab = {r[0]: r[1] for r in spark.read.parquet(f"{sf0001}/wordpiece_vocab.parquet").select("token", "token_id").collect()}
    clean, _ = brute.classify(_lines(sf0001))
    enc = {r.review_id: r for r in models.wordpiece_encode_reviews(spark, sf0001).collect()}
    want = {rid: _basic_wordpiece(t[4], vocab) for rid, t in clean.items()}
    width = max(len(v) for v in want.values())
    for rid, ids in want.items():
        assert enc[rid].input_ids == ids + [0] * (width - len(ids))
        assert enc[rid].attention_mask == [1] * len(ids) + [0] * (width - len(ids))
