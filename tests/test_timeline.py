"""The join to the next mark in time, against a plain search."""

import datetime as dt
import random

import pytest

from lakegate.operators.timeline import with_following

START = dt.datetime(2026, 3, 1)


def at(seconds):
    return None if seconds is None else START + dt.timedelta(seconds=seconds)


@pytest.mark.parametrize("ranges", [1, 2, 7, 60])
def test_next_mark_matches_a_plain_search(spark, ranges):
    rng = random.Random(ranges)
    # A third of all rows share one instant, one lies far ahead of the others, some have no time.
    asked = [(n, rng.choice([500, None, rng.randrange(1000), rng.randrange(1000)])) for n in range(300)] + [(300, 10**9), (301, -(10**6))]
    marks = [(rng.randrange(1000), n) for n in range(20)] + [(500, 98), (500, 97), (None, 99)]
    rows = spark.createDataFrame([(n, at(t), "kept") for n, t in asked], "n int, asked_at timestamp, said string")
    said = spark.createDataFrame([(at(t), n) for t, n in marks], "marked_at timestamp, mark int")
    found = with_following(rows, "asked_at", said, "marked_at", carry=["mark"], ranges=ranges)
    assert found.columns == ["n", "asked_at", "said", "marked_at", "mark"]
    timed = sorted(m for m in marks if m[0] is not None)
    want = {n: next((m for m in timed if t is not None and m[0] >= t), (None, None)) for n, t in asked}
    assert {r.n: (r.marked_at, r.mark) for r in found.collect()} == {n: (at(t), mark) for n, (t, mark) in want.items()}


def test_without_marks_or_rows(spark):
    rows = spark.createDataFrame([(1, at(5))], "n int, asked_at timestamp")
    none = spark.createDataFrame([], "marked_at timestamp")
    assert [tuple(r) for r in with_following(rows, "asked_at", none, "marked_at").collect()] == [(1, at(5), None)]
    assert with_following(rows.limit(0), "asked_at", none, "marked_at").count() == 0
