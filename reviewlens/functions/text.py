"""Column expressions that label and normalise review text.

All of these are native Catalyst expressions, so they stay inside whole-stage
code generation and run on every row of a table without Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Aspect lexicon: aspect name and its keywords, in priority order.  The first
# aspect with a keyword occurring as a substring of the lower-cased text wins.
DEFAULT_ASPECTS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("price", ("price", "cost", "expensive", "cheap", "affordable", "worth", "value")),
    ("quality", ("quality", "material", "build", "durable", "broke", "excellent", "poor")),
    ("delivery", ("shipping", "delivery", "arrived", "dispatch", "late", "fast", "slow")),
    ("service", ("service", "support", "return", "refund", "customer", "helpful", "rude")),
)
DEFAULT_ASPECT = "general"

# The five aspects the dashboard reports, in display order.
DASHBOARD_ASPECTS = ("price", "quality", "delivery", "service", "general")

# The three sentiment classes in display order, and in index order (alphabetical).
SENTIMENTS = ("positive", "neutral", "negative")
SENTIMENT_INDEX_ORDER = ("negative", "neutral", "positive")

# Code points with the Unicode White_Space property.
UNICODE_WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Code points Python's str.strip() removes: Unicode white space plus the
# information separators U+001C..U+001F.
STRIP_CHARS = UNICODE_WHITESPACE + "\u001c\u001d\u001e\u001f"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove Unicode white space (and U+001C..U+001F) at both ends."""
    return F.btrim(col_of(c), F.lit(STRIP_CHARS))


def is_blank(c: Column | str) -> Column:
    """True for an empty string or one of Unicode white space only; null for null."""
    return F.length(F.btrim(col_of(c), F.lit(UNICODE_WHITESPACE))) == 0


def code_points(c: Column | str) -> Column:
    """Length in Unicode code points."""
    return F.char_length(col_of(c))


def rating_sentiment(rating: Column | str) -> Column:
    """4 or more is positive, 3 neutral, anything else negative; null stays null."""
    r = col_of(rating)
    return (
        F.when(r >= 4, F.lit("positive"))
        .when(r == 3, F.lit("neutral"))
        .when(r.isNotNull(), F.lit("negative"))
    )


def keyword_aspect(
    text: Column | str,
    lexicon: Sequence[tuple[str, Sequence[str]]] = DEFAULT_ASPECTS,
    default: str = DEFAULT_ASPECT,
) -> Column:
    """First aspect, in lexicon order, with a keyword inside the lower-cased text."""
    lowered = F.lower(col_of(text))
    expr = None
    for aspect, keywords in lexicon:
        hit = None
        for k in keywords:
            cond = lowered.contains(k)
            hit = cond if hit is None else (hit | cond)
        expr = F.when(hit, F.lit(aspect)) if expr is None else expr.when(hit, F.lit(aspect))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


# A sentence ends after a run of these marks that white space follows.
SENTENCE_END = rf"(?<=[.!?])(?=[{UNICODE_WHITESPACE}])"


def aspect_passages(
    text: Column | str,
    lexicon: Sequence[tuple[str, Sequence[str]]] = DEFAULT_ASPECTS,
    default: str = DEFAULT_ASPECT,
) -> Column:
    """What a text says about each aspect, as an array of (aspect, passage) in lexicon order.

    A sentence belongs to every aspect with a keyword inside it.  A text
    without any keyword is one passage about ``default``.
    """
    sentences = F.transform(F.split(col_of(text), SENTENCE_END), strip_text)

    def about(keywords: Sequence[str]) -> Column:
        return F.filter(sentences, lambda s: F.lower(s).rlike("|".join(keywords)))

    passages = F.array(*[F.struct(F.lit(a).alias("aspect"), F.array_join(about(k), " ").alias("passage")) for a, k in lexicon])
    # a sentence with a keyword isn't empty
    found = F.filter(passages, lambda p: p["passage"] != "")
    whole = F.array(F.struct(F.lit(default).alias("aspect"), col_of(text).alias("passage")))
    return F.when(F.size(found) > 0, found).otherwise(whole)


# A decimal number written as text: optional sign, digits with an optional
# fraction (or a bare fraction) and an optional exponent, spaces around.
DECIMAL_TEXT = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def decimal_from_text(c: Column | str) -> Column:
    """A string holding one decimal number as a double, else null."""
    s = col_of(c)
    return F.when(s.rlike(DECIMAL_TEXT), F.trim(s).try_cast("double"))


def truncate_rating(value: Column | str) -> Column:
    """Truncate a double toward zero into an INT; values that do not fit give null."""
    v = col_of(value)
    return F.when(F.isnan(v) | (F.abs(v) >= 2147483648.0), F.lit(None).cast("int")).otherwise(
        v.try_cast("int")
    )
