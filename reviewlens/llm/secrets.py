"""Find secrets in source code, configuration and prose.

Three fixed patterns report assignments to well-known names, access key identifiers and long hexadecimal strings.  A
lexer adds what they miss: it reads each ``name = literal`` or ``name: literal``, follows names that stand for earlier
literals, and scores a literal by how sensitive its target's name is and how random it looks.  Under any sensitive name
a literal also counts if it doesn't read like words, and under names of passwords if it is a phrase.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .words import pieces

KINDS = ("assign", "access", "hex", "literal")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

_OPERATOR = re.compile(r"(?::=|=>|[:=])(?![:=])[ \t]*")
_QUOTED = re.compile(r""""[^"\n]*"|'[^'\n]*'""")
_UNQUOTED = re.compile(r"""[^\s"',;#(){}\[\]<>]+""")
_LONG = 2000  # characters; longer ends of an unquoted run are scored together
_NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_.-]*", re.A)
_NAME_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_.-")
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
#: How sensitive a target is by the parts of its name.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "credential": 0.9, "credentials": 0.9,
    "token": 0.9, "apikey": 0.9, "bearer": 0.8, "auth": 0.6, "private": 0.5, "access": 0.4, "api": 0.4, "key": 0.5, "pass": 0.6,
}
#: Names whose values may be phrases of several words.
PHRASES = frozenset(("password", "passwd", "pwd", "passphrase", "secret", "pass"))
#: Pairs of letters that are common in words.
_COMMON_PAIRS = frozenset(
    "th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi ri ro ic ne ea ra ce li ch ll be ma si om ur ca el ta la ns di fo ho pe ec pr no ct us "
    "ac ot il tr ly nc et ut ss so rs un lo wa ge ie wh ee wi em ad ol rt po we na ul ni ts mo ow pa im mi ai sh ir su id os iv ia am fi ci vi pl ig tu ev ld ry mp fe bl ab gh ty op wo sa ay ex ke "
    "fr oo av ag if ap gr od bo sp rd do uc bu ei ov by rm ep tt oc fa ef cu rn sc gi da yo cr cl du ga qu ue ff ba ey ls va um pp up".split()
)
_NUMBER = re.compile(r"[0-9]{6,}")
_HEX_ONLY = re.compile(r"[0-9a-f]+|[0-9A-F]+")
_OPEN_PLACEHOLDER = re.compile(r"(?i)example|your|[$%]")  # placeholders that may go on with anything
_PLACEHOLDER = re.compile(r"(?i)^(?:change.?me|example.*|placeholder|none|null|true|false|undefined|your.*|x+|\*+|\.+|\$\{?.*|%.*%?)$")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def fixed_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, by start and then kind; offsets are code points."""
    spans, low = [], text.lower()
    if any(name in low for name in _ASSIGN_NAMES):
        spans += [Span("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [Span("access", m.start(), m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [Span("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


class Assignment(NamedTuple):
    name: str
    value: str
    start: int
    end: int
    quoted: bool
    looks: tuple[float, float] | None = None  # randomness and strangeness of the value, where known


def assignments(text: str) -> Iterator[Assignment]:
    """Each name with the literal or name assigned to it, and where that stands.

    An unquoted literal may hold further assignments, as in a query string; its end is looked for once.  Long literals
    of that kind come with their looks and without their value, so the text of a run isn't copied for each of its parts.
    """
    run_end, looks = 0, {}
    for operator in _OPERATOR.finditer(text):
        end = operator.start()
        while end and text[end - 1] in " \t":
            end -= 1
        if end and text[end - 1] in "\"'":
            end -= 1
        start = end
        while start and text[start - 1] in _NAME_CHARACTERS:
            start -= 1
        at = operator.end()
        if at >= run_end and (run := _UNQUOTED.match(text, at)):
            run_end = run.end()
            looks = _looks_of_ends(text, at, run_end) if run_end - at > _LONG else {}
        if start == end or not _NAME.fullmatch(text, start, end):
            continue
        if at < run_end:
            value = "" if at in looks and _OPERATOR.search(text, at, run_end) else text[at:run_end]
            yield Assignment(text[start:end], value, at, run_end, False, looks.get(at))
        elif value := _QUOTED.match(text, at):
            yield Assignment(text[start:end], value[0][1:-1], at + 1, value.end() - 1, True)


def _name_parts(name: str) -> list[str]:
    return [p.lower() for p in _NAME_PART.findall(name)]


def name_weight(name: str) -> float:
    """How sensitive a target of this name is, from 0 to 1."""
    return min(1.0, sum(SENSITIVE.get(p, 0.0) for p in _name_parts(name)))


def _bits(value: str) -> float:
    """Bits per character."""
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def randomness(value: str) -> float:
    """Bits per character over five, at most 1; 0 for placeholders, short values and values with white space."""
    if len(value) < 8 or not value.isascii() or any(c.isspace() for c in value) or _PLACEHOLDER.match(value):
        return 0.0
    classes = sum(any(f(c) for c in value) for f in (str.islower, str.isupper, str.isdigit))
    if classes < 2:
        return 0.0
    return min(1.0, _bits(value) / 5)


def strangeness(value: str) -> float:
    """How little a value reads like words or numbers, from 0 to 1; 0 where ``randomness`` is for its form or length.

    This is the share of neighbouring characters that are rare in words, times the bits per character as a share of
    what a value of that length and alphabet can reach.
    """
    if len(value) < 8 or not value.isascii() or any(c.isspace() for c in value) or _PLACEHOLDER.match(value):
        return 0.0
    hexadecimal = not value.isdigit() and _HEX_ONLY.fullmatch(value)  # has long runs of digits by chance
    plain = value if hexadecimal else _NUMBER.sub(lambda m: "." * len(m[0]), value)
    rare = _rare_pairs(plain) / (len(value) - 1)
    return min(1.0, rare * _bits(value) / min(math.log2(len(value)), 4 if hexadecimal else 5))


def _rare_pairs(text: str) -> int:
    """Neighbouring characters that are rare in words."""
    pairs = [a + b for a, b in zip(text, text[1:]) if a.isalnum() and b.isalnum() or a in "+/" or b in "+/"]
    # words in camel case change from lower to upper case between them, so case is not looked at
    return sum(p.lower() not in _COMMON_PAIRS for p in pairs)


def _looks_of_ends(text: str, start: int, end: int) -> dict[int, tuple[float, float]]:
    """``randomness`` and ``strangeness`` of a run and of what follows each operator in it, for all longer than ``_LONG``.

    Going from right to left, each part of the run is counted once.  A part begins after an operator, so no number goes
    across its edge, and whatever holds an operator is neither hexadecimal nor a finished placeholder.
    """
    starts = [start, *(m.end() for m in _OPERATOR.finditer(text, start, end) if end - m.end() > _LONG)]
    value = text[starts[-1] : end]
    looks = {starts[-1]: (randomness(value), strangeness(value))}
    counts, total, rare, after = Counter(), 0.0, 0, end  # total: the sum of n * log2(n) over the characters' counts
    for at in reversed(starts):
        part = text[at:after]
        if not part.isascii():
            return looks | {s: (0.0, 0.0) for s in starts if s <= at}
        for c, n in Counter(part).items():
            before = counts[c]
            counts[c] = before + n
            total += counts[c] * math.log2(counts[c]) - (before * math.log2(before) if before else 0.0)
        rare += _rare_pairs(_NUMBER.sub(lambda m: "." * len(m[0]), part) + text[after : min(after + 1, end)])
        after = at
        if at not in looks:
            size = end - at
            bits = math.log2(size) - total / size
            classes = sum(any(f(c) for c in counts) for f in (str.islower, str.isupper, str.isdigit))
            known = not _OPEN_PLACEHOLDER.match(text, at)
            looks[at] = (min(1.0, bits / 5) if known and classes > 1 else 0.0, min(1.0, rare / (size - 1) * bits / 5) if known else 0.0)
    return looks


def is_phrase(value: str) -> bool:
    """Whether a value has several words and none that names a secret, as messages about passwords do."""
    words = [w.strip(".,:;!?").lower() for w in value.split()]
    return len(value) >= 8 and len(words) > 1 and not _PLACEHOLDER.match(value) and not any(w in SENSITIVE for w in words)


def literal_score(name: str, value: str, looks: tuple[float, float] | None = None) -> float:
    """How likely a literal with a target of this name is a secret, from 0 to 1; ``looks`` as in ``Assignment``."""
    weight = name_weight(name)
    if not weight:
        return 0.0
    if looks is None:
        if not PHRASES.isdisjoint(_name_parts(name)) and is_phrase(value):
            return weight
        looks = randomness(value), strangeness(value)
    return max(weight * looks[0], looks[1])


def literal_spans(text: str, threshold: float = 0.5) -> list[Span]:
    """Literals that reach a sensitive name, directly or through other names, with a score of ``threshold`` or more."""
    known: dict[str, Assignment] = {}
    found = set()
    for a in assignments(text):
        origin = a if a.quoted else known.get(a.value, a)
        known[a.name] = origin
        if literal_score(a.name, origin.value, origin.looks) >= threshold:
            found.add(Span("literal", origin.start, origin.end))
    return sorted(found, key=lambda s: s.start)


def secret_spans(text: str, threshold: float = 0.5) -> list[Span]:
    """All fixed spans, and the lexer's where no fixed span overlaps them, by start and then kind."""
    fixed = fixed_spans(text)
    starts, reach = [f.start for f in fixed], [0, *accumulate((f.end for f in fixed), max)]  # how far the first spans go
    more = [s for s in literal_spans(text, threshold) if reach[bisect_left(starts, s.end)] <= s.start]
    return sorted(fixed + more, key=lambda s: (s.start, KINDS.index(s.kind)))


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.5) -> DataFrame:
    """doc_id and spans (array of kind, start, end) of every row, in order; null and empty texts have none.

    Repeated rows are scanned one by one; other columns are not read.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches):
        for b in pieces(batches, "text"):
            spans = [[s._asdict() for s in secret_spans(t, threshold)] if t else [] for t in b.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(spans, pa.list_(span))], ["doc_id", "spans"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(scan, f"doc_id {kind}, spans array<struct<kind:string,start:bigint,end:bigint>>")
