"""The prefix tree of conversations against a plain version, on made-up chat turns."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from reviewlens.llm import conversation_trie as tries

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth string, range int, node string"


def _plain(rows):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in rows:
        turns = tuple((r or "", t or "") for r, t in turns or ())
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
            if d:
                children[turns[: d - 1]].add(turns[:d])
        ends[turns].append(conv)
    leaves, saved = Counter(), Counter()
    for path, own in members.items():
        words = len(re.findall("[^\x20\x09-\x0d]+", path[-1][1])) if path else 0
        for d in range(len(path) + 1):
            saved[path[:d]] += (len(own) - 1) * words
            leaves[path[:d]] += not children[path]
    return Counter(
        (min(own), len(p), min(members[p[:-1]]) if p else None, len(own), len(children[p]), leaves[p], saved[p], hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest())
        for p, own in members.items()
    )


def _conversations(seed, n):
    rng = random.Random(seed)
    turn = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["hi", "hi  there", "", None, "one two three"]))
    opening = [("system", "be  brief"), ("user", "hello")]
    rows = [(i, (opening if rng.random() < 0.5 else []) + [turn() for _ in range(rng.randint(0, 4))]) for i in range(n)]
    rows += [(n + i, rows[3][1]) for i in range(40)]  # one very common conversation
    rows += [(2000, [("user", "long")] * 300), (2001, [("user", "long")] * 299), (-5, None), (7, rows[7][1])]
    return rows


@pytest.mark.parametrize("size", [8 << 20, 4000, 300])
def test_equals_the_plain_version(spark, size):
    rows = _conversations(size, 150)
    table = spark.createDataFrame([(i, t, "x", 1, "x") for i, t in rows] + [(None, [("user", "lost")], "x", 1, "x")], SCHEMA).repartition(3)
    got = tries.prefix_nodes(table, size=size).collect()
    assert Counter(map(tuple, got)) == _plain(rows)


def test_no_conversations(spark):
    assert tries.prefix_nodes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_exit_nodes_are_found_by_their_handles():
    rng = random.Random(1)
    symbols = [bytes([i]) * 20 for i in range(3)]
    known, trie = [], tries.ZFastTrie()
    for i in range(400):
        turns = b"".join(rng.choices(symbols, k=rng.randint(0, 12)))
        shared = max((tries.shared_turns(turns, k) for k in known), default=0)
        hashes = tries._prefixes(turns)
        assert trie.exit_node(turns, hashes)[1] == shared
        trie.insert(turns, i, hashes)
        known.append(turns)
    assert [tries.two_fattest(*x) for x in ((0, 7), (4, 7), (5, 6), (7, 9))] == [4, 6, 6, 8]
