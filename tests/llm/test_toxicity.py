"""Toxicity on made-up text: disguised words are restored, and labelled insults are recognised in texts held out."""

import random

import pytest

from reviewlens.llm import toxicity

_RANDOM = random.Random(5)
WORDS = ["".join(_RANDOM.choices(["ba", "re", "to", "lin", "sha", "mo", "ne"], k=_RANDOM.randint(1, 3))) for _ in range(300)]
INSULTS = ["blockhead", "nitwit", "scoundrel", "halfwit"]  # stand-ins for offensive words


def _text(n, toxic=False, change=str):
    words = _RANDOM.choices(WORDS, k=n)
    if toxic:
        for w in _RANDOM.sample(INSULTS, 2):
            words.insert(_RANDOM.randrange(len(words)), change(w))
    return " ".join(words)


ROWS = [(i, _text(_RANDOM.randint(5, 80), i % 4 == 0), int(i % 4 == 0)) for i in range(600)]


@pytest.fixture(scope="module")
def model(spark):
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in ROWS] + [(None, "x", 0.0), (1000, None, 0.0), (1, "", 0.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, k) for i, _, k in ROWS] + [(1000, 1), (2, None), (3, 7), (None, 1), (5000, 0)], "doc_id long, toxic int")
    return docs, labels, toxicity.fit_toxicity(docs, labels)


@pytest.mark.parametrize(
    ("written", "read"),
    [
        ("a bl0ckh3ad!!", "a blockhead"),
        ("n1tw1t", "nitwit"),
        ("Sc*undrel", "scoundrel"),
        ("nitwiiiiit here", "nitwit here"),
        ("so h a l f w i t now", "so halfwit now"),
        ("n.i.t.w.i.t", "nitwit"),
        ("call 555 at 10:30", "call 555 at 10:30"),
        ("réne, (bare)", "réne, (bare)"),
        ("", ""),
    ],
)
def test_restores_disguised_words(model, written, read):
    restored = toxicity.Restorer(model[2].language).restore(written.encode()).decode()
    assert restored.split() == read.split()


def test_tells_held_out_texts_apart(spark, model):
    docs, _, fitted = model
    rows = toxicity.score_toxicity(docs, fitted).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    score = {r.doc_id: r.score for r in rows}
    assert all((score[i] >= 0.5) == bool(k) for i, _, k in ROWS if i != 1)
    assert score[1000] < 0.5


def test_disguised_insults_count(model):
    scorer = toxicity.Scorer(model[2])
    hide = [lambda w: w.replace("i", "1").replace("o", "0"), lambda w: " ".join(w), lambda w: w.replace("l", "llll").replace("t", "7")]
    texts = [_text(40, True, h).encode() for h in hide for _ in range(10)]
    assert (scorer.scores(texts) >= 0.5).mean() >= 0.9


def test_without_labels_of_both_kinds(spark, model):
    docs, labels, _ = model
    for known, low, high in ((labels.limit(0), 0.5, 0.5), (labels.where("toxic = 0"), 0.0, 0.1)):
        scores = {r.score for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, known)).collect()}
        assert len(scores) == 1 and low <= scores.pop() <= high
    assert toxicity.score_toxicity(docs.limit(0), toxicity.fit_toxicity(docs.limit(0), labels)).count() == 0


def test_long_text_without_spaces(model):
    scorer = toxicity.Scorer(model[2])
    assert len(scorer.scores([b"a" * 500_000, b"a " * 200_000, b"a1" * 200_000])) == 3
