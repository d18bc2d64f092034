"""Straightforward single-process versions of the ingest rules, used as test oracles.

They follow the rules line by line with Python's json module, with no Spark,
so the distributed jobs can be compared with an independent implementation.
"""

from __future__ import annotations

import json
import math
import re

ASPECTS = (
    ("price", ("price", "cost", "expensive", "cheap", "affordable", "worth", "value")),
    ("quality", ("quality", "material", "build", "durable", "broke", "excellent", "poor")),
    ("delivery", ("shipping", "delivery", "arrived", "dispatch", "late", "fast", "slow")),
    ("service", ("service", "support", "return", "refund", "customer", "helpful", "rude")),
)
_DECIMAL = re.compile(r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\Z")


def _strict_loads(line):
    def no_constants(name):
        raise ValueError(name)

    return json.loads(line, parse_constant=no_constants)


def read_rating(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, str) and _DECIMAL.match(value):
        return float(value.strip(" "))
    return None


def truncate(value):
    if value is None or math.isnan(value) or abs(value) >= 2**31:
        return None
    return int(value)


def sentiment(r):
    return "positive" if r >= 4 else "neutral" if r == 3 else "negative"


def aspect(text):
    low = text.lower()
    for name, words in ASPECTS:
        if any(w in low for w in words):
            return name
    return "general"


def classify(lines):
    """(line_id, line) pairs -> (clean rows by review_id, reason by line_id)."""
    reasons = {}
    candidates = []
    for line_id, line in sorted(lines):
        try:
            obj = _strict_loads(line)
        except ValueError:
            reasons[line_id] = "not_json"
            continue
        if not isinstance(obj, dict):
            reasons[line_id] = "not_object"
            continue
        text = obj.get("reviewText")
        if not isinstance(text, str):
            reasons[line_id] = "no_text"
            continue
        if obj.get("overall") is None:
            reasons[line_id] = "no_rating"
            continue
        if len(text) <= 20:
            reasons[line_id] = "too_short"
            continue
        candidates.append((line_id, text, obj.get("overall")))
    seen = set()
    clean = {}
    for line_id, text, overall in candidates:
        if text in seen:
            reasons[line_id] = "duplicate"
            continue
        seen.add(text)
        rating = truncate(read_rating(overall))
        if rating is None:
            reasons[line_id] = "bad_rating"
            continue
        clean[line_id] = (line_id, rating, sentiment(rating), aspect(text), text.strip())
    return clean, reasons
