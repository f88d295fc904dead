"""The prefix trie against a dictionary of all beginnings."""

import hashlib

import numpy as np
import pytest

from lakegate.llm.prefix_trie import prefix_trie


def plain_trie(chats):
    members, ends = {}, {}
    for conv, turns in chats.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
        ends.setdefault(tuple(turns), []).append(conv)
    children = {}
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        below = children.get(path, [])
        leaves[path] = sum(leaves[c] for c in below) or 1
        saved[path] = sum(saved[c] for c in below) + (len(members[path]) - 1) * (len(path[-1][1].split()) if path else 0)
    digest = lambda path: hashlib.sha256(",".join(map(str, sorted(ends.get(path, [])))).encode()).hexdigest()
    above = lambda path: min(members[path[:-1]]) if path else None
    rows = [(min(m), len(p), above(p), len(m), len(children.get(p, [])), leaves[p], saved[p], digest(p)) for p, m in members.items()]
    return sorted(rows, key=str)


def check(spark, chats, parts):
    """Made-up conversations, written with odd columns and in any order."""
    rows = [(conv, n, role or None, text or None, "clash", 0) for conv, turns in chats.items() for n, (role, text) in enumerate(turns)]
    order = np.random.default_rng(0).permutation(len(rows))
    frame = spark.createDataFrame([rows[n] for n in order], "conv_id long, turn int, role string, text string, path string, node int")
    ids = spark.createDataFrame([(c, "x") for c in [*chats, None]], "conv_id long, words string")
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = sorted((tuple(r) for r in prefix_trie(frame, ids).collect()), key=str)
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
    assert found == plain_trie(chats)


@pytest.mark.parametrize("seed, parts", [(1, 1), (2, 5), (3, 40)])
def test_trie_matches_a_dictionary_of_beginnings(spark, seed, parts):
    rng, chats = np.random.default_rng(seed), {}
    for conv in rng.permutation(400).tolist():
        chats[conv] = [(["user", "", "tool"][int(t) % 3], ["one two", "", " a  b\tc ", "x"][int(t) % 4]) for t in rng.integers(0, 3, int(rng.integers(0, 7)))]
    same = [("user", "copied text here"), ("assistant", "yes")]
    chats |= {conv: same for conv in range(1000, 1200)}  # one conversation many times over
    chats |= {2000: same + [("user", "more")], 2001: same[:1], 2002: [("user", f"turn {n}") for n in range(300)], 2003: [("user", f"turn {n}") for n in range(290)]}
    check(spark, chats, parts)


def test_trie_of_one_turnless_and_no_conversation(spark):
    check(spark, {7: []}, 3)
    check(spark, {7: [("user", "a")], 9: [("usera", "")]}, 3)
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie(none).count() == 0
    nameless = spark.createDataFrame([(None, 1, "user", "x")], "conv_id long, turn int, role string, text string")
    assert prefix_trie(nameless).count() == 0
