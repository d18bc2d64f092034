"""Find personal data with fixed patterns and with a classifier trained by weak supervision.

Fixed patterns report e-mail addresses, IP addresses, card numbers and international phone numbers.  Other strings of
digits may also be personal: national phone numbers, bank accounts, identity numbers.  For these, labelers vote yes, no
or not at all: patterns look at the form, gazetteers at country and dialling codes, and context labelers at the words
before.  Expectation-maximisation estimates from the votes alone how reliable each labeler is and how likely every
combination of votes is personal; a logistic classifier is trained on that, with the form of the string as further
input, and decides.

Everything runs as column expressions.  The driver sees one count for each combination of features, of which there are
at most 3 to the power of the labelers times 2 to that of the forms.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

KINDS = ("email", "ip", "card", "phone", "other")
# Look-behinds and possessive repetition give the same matches as the plain patterns, in time linear in the text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "other": r"(?<![A-Za-z0-9+.@_-])(?:[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?|\(?[0-9][0-9()./\x20-]{6,22}[0-9])(?![A-Za-z0-9@_])",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"

#: Country codes of bank accounts, and first digits of national phone numbers with an area code.
ACCOUNT_COUNTRIES = "AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE"
PERSONAL_WORDS = "phone|tel|telefon|téléphone|teléfono|mobile|mobil|handy|call|fax|whatsapp|ssn|social security|passport|iban|account|konto|compte|cuenta|contact|kontakt"
OTHER_WORDS = "version|order|invoice|isbn|issn|part|page|pages|date|year|since|between|from|item|sku|build|ticket|total|price"

_VOTES: dict[str, tuple[Callable[[Column, Column], Column], Callable[[Column, Column], Column]]] = {
    # name: (votes yes, votes no) for a string and the text before it
    "form": (lambda s, _: s.rlike(r"^(?:\(?0?[0-9]{2,4}\)?[ /.-][0-9]{3,4}[ .-]?[0-9]{3,4}|[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{2}[0-9]{2}.{12,})$"), lambda s, _: s.rlike(r"^(?:[0-9]{4}[-/.][0-9]{1,2}[-/.][0-9]{1,2}|[0-9]{1,2}[-/.][0-9]{1,2}[-/.][0-9]{4}|[0-9]{4}\s?-\s?[0-9]{4})\b")),
    "gazetteer": (lambda s, _: s.rlike(rf"^(?:{ACCOUNT_COUNTRIES})[0-9]{{2}}"), lambda s, _: s.rlike(r"^[A-Z]{2}") & ~s.rlike(rf"^(?:{ACCOUNT_COUNTRIES})")),
    "context": (lambda _, b: b.rlike(rf"(?i)\b(?:{PERSONAL_WORDS})\b"), lambda _, b: b.rlike(rf"(?i)\b(?:{OTHER_WORDS})\b")),
    "lead": (lambda _, b: b.rlike(r"(?i)\b(?:my|me|mein|meine|mon|ma|mi|her|his|at|unter|au)\b[^.]{0,20}$"), lambda _, b: b.rlike(r"[$€£#=/]\s?$")),
}
_FORMS: dict[str, Callable[[Column], Column]] = {
    "letters": lambda s: s.rlike("^[A-Z]"),
    "separated": lambda s: s.rlike("[0-9][ ().-]+[0-9]"),
    "long": lambda s: F.length(F.regexp_replace(s, "[^0-9]", "")) >= 9,
}


def _spans(text: Column, kind: str, before: int = 0) -> Column:
    """start, end, the match, and the text before it, for each match of a kind; offsets are code points.

    The parts between the matches, in order, tell where the matches stand.
    """
    pattern = PATTERNS[kind]
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    zipped = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda m, g: F.struct(m.alias("match"), F.length(g).alias("skip"), F.right(g, F.lit(before)).alias("before")))
    kinds = "array<struct<start:int,end:int,match:string,before:string>>"
    zero = F.struct(F.lit(0).alias("at"), F.array().cast(kinds).alias("spans"))

    def step(state, m):
        start = state["at"] + m["skip"]
        end = start + F.length(m["match"])
        span = F.struct(start.alias("start"), end.alias("end"), m["match"].alias("match"), m["before"].alias("before"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    return F.aggregate(zipped, zero, step, lambda state: state["spans"])


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether the digits, every second doubled from the right, add up to a multiple of ten."""
    def add(total, place):
        d = F.substring(digits, -place, F.lit(1)).cast("int")
        twice = d * 2
        return total + F.when(place % 2 == 1, d).when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


_VALID: dict[str, Callable[[Column], Column]] = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: m.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
    "card": lambda m: F.when(F.length(_digits(m)).between(13, 19), _passes_luhn(_digits(m))).otherwise(False),
    "phone": lambda m: F.length(_digits(m)).between(9, 15),
}
#: A text without this can't match.
_NEEDS = {"email": "@", "ip": ".", "phone": "+"}


def fixed_spans(text: Column, kind: str) -> Column:
    """The matches of a fixed pattern that are valid."""
    spans = F.filter(_spans(text, kind), lambda s: _VALID[kind](s["match"]))
    none = F.array().cast("array<struct<start:int,end:int,match:string,before:string>>")
    return F.when(F.contains(text, F.lit(_NEEDS[kind])), spans).otherwise(none) if kind in _NEEDS else spans


def _features(span: Column) -> Column:
    """Votes (1, -1 or 0) and then forms (1 or 0) of a candidate, as an array."""
    match, before = span["match"], span["before"]
    votes = [F.when(yes(match, before), 1).when(no(match, before), -1).otherwise(0) for yes, no in _VOTES.values()]
    return F.array(*votes, *[form(match).cast("int") for form in _FORMS.values()])


def _candidates(docs: DataFrame) -> DataFrame:
    """``docs`` with the strings that no fixed pattern reports, and their features."""
    apart = lambda s: ~F.exists(F.concat(*[F.col(k) for k in KINDS[:-1]]), lambda f: (f["start"] < s["end"]) & (s["start"] < f["end"]))
    other = F.filter(_spans(F.col("text"), "other", 40), lambda s: apart(s) & (F.length(_digits(s["match"])) >= 7))
    return docs.withColumn("other", other).withColumn("other", F.transform("other", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), _features(s).alias("features"))))


def estimate_reliability(counts: dict[tuple[int, ...], int], steps: int = 50) -> dict[tuple[int, ...], float]:
    """For each combination of votes the probability of yes, by expectation-maximisation over all.

    A labeler is described by how often it votes yes, no or not at all on each of the two classes.
    """
    n = len(next(iter(counts), ()))
    chance = {v: 1 / (1 + math.exp(-1.5 * sum(v) + 0.5)) for v in counts}  # the majority to begin with
    for _ in range(steps):
        mass = {c: sum(k * (chance[v] if c else 1 - chance[v]) for v, k in counts.items()) + 1e-9 for c in (0, 1)}
        rate = {(c, i, x): (1 + sum(k * (chance[v] if c else 1 - chance[v]) for v, k in counts.items() if v[i] == x)) / (mass[c] + 3) for c in (0, 1) for i in range(n) for x in (-1, 0, 1)}
        for v in counts:
            odds = math.log(mass[1] / mass[0]) + sum(math.log(rate[1, i, x] / rate[0, i, x]) for i, x in enumerate(v))
            chance[v] = 1 / (1 + math.exp(-max(-40, min(40, odds))))
    return chance


def train_classifier(counts: dict[tuple[int, ...], int], steps: int = 300) -> list[float]:
    """Weights of a constant and of each feature, fitted to the estimated probabilities by gradient descent."""
    n, votes = len(_VOTES) + len(_FORMS), {}
    for features, k in counts.items():
        votes[features[: len(_VOTES)]] = votes.get(features[: len(_VOTES)], 0) + k
    weights = [-3.0] + [0.0] * n  # without candidates nothing is personal
    chance, total = estimate_reliability(votes), sum(counts.values())
    for _ in range(steps if total else 0):
        slope = [0.002 * w for w in weights]
        for features, k in counts.items():
            x = (1, *features)
            p = 1 / (1 + math.exp(-sum(a * b for a, b in zip(weights, x, strict=True))))
            for i, value in enumerate(x):
                slope[i] += k / total * (p - chance[features[: len(_VOTES)]]) * value
        weights = [w - 1.0 * s for w, s in zip(weights, slope, strict=True)]
    return weights


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """Per row: doc_id and for each kind an array of spans with start and end, in order.

    Null and empty texts have none.  Repeated rows are searched one by one.  Other columns are not read.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    rows = _candidates(rows.select("*", *[fixed_spans(F.col("text"), k).alias(k) for k in KINDS[:-1]]))
    counts = rows.select(F.explode("other.features").alias("features")).groupBy("features").count().collect()
    weights = train_classifier({tuple(r.features): r["count"] for r in counts})
    bar = math.log(threshold / (1 - threshold)) - weights[0]
    score = lambda s: sum((s["features"][i] * w for i, w in enumerate(weights[1:])), F.lit(0.0))
    chosen = F.filter("other", lambda s: score(s) >= bar)
    plain = lambda spans: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    return rows.select("doc_id", *[plain(F.col(k)).alias(k) for k in KINDS[:-1]], plain(chosen).alias("other"))
