"""Importance resampling and source mixing against plain Python, on rows with odd values and ties."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakegate.llm.jobs import source_mix
from lakegate.llm.mixing import mix_sources, schedule, target_sizes
from lakegate.llm.ranges import with_sum_before
from lakegate.llm.resampling import cutoff, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text, longest):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return [" ".join(words[n : n + k]) for k in range(1, longest + 1) for n in range(len(words) - k + 1)], len(words)


def plain_resample(documents, target, percent, longest, buckets):
    bucket = lambda run: zlib.crc32(run.encode()) % buckets
    s, t = (Counter(bucket(r) for x in texts for r in runs(x, longest)[0]) for texts in ([x for _, x in documents], target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    rows = []
    for doc_id, text in documents:
        found, words = runs(text, longest)
        weight = sum(gain(bucket(r)) for r in found)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), words))
    able = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = able[: len(able) * percent // 100]
    return sorted((*r[:4], n + 1) for n, r in enumerate(drawn)), Counter(r[:4] for r in rows)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: two themes, odd ones, and one row many times over."""
    rng = np.random.default_rng(8)
    draw = lambda start, size: " ".join(f"Word{n}" for n in rng.integers(start, start + 60, size))
    rows = [(n, draw(0 if n % 3 else 40, int(rng.integers(5, 90)))) for n in range(300)]
    odd = [(300, None), (301, ""), (302, " \t\n"), (303, "é日本 ß,x-Y_z\x00" * 30), (304, "long " * 20_000), (None, draw(40, 30)), (5, rows[5][1])]
    return rows + odd + [(77, draw(40, 50))] * 40


@pytest.mark.parametrize("longest, buckets", [(1, 10_000), (3, 50)])
def test_resampling_matches_plain_python(spark, texts, longest, buckets):
    frame = spark.createDataFrame([(i, t, 1, "c") for i, t in texts], "doc_id long, text string, score int, words string").repartition(5)
    target = spark.createDataFrame([("Word41 word55 Word90 word41",), (None,), ("word99",)], "text string")
    rows = [tuple(r) for r in resample(frame, target, 10, longest=longest, buckets=buckets).collect()]
    drawn, every = plain_resample(texts, [r.text for r in target.collect()], 10, longest, buckets)
    assert sorted(r for r in rows if r[4] is not None) == drawn
    assert Counter(r[:4] for r in rows) == every


def test_resampling_of_few_and_no_rows(spark):
    few = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert [r["rank"] for r in resample(few, few).collect()] == [None]
    assert resample(few.limit(0), few).count() == 0
    assert resample(few, few.limit(0)).count() == 1


def test_cutoff_counts_rows_below_it(spark):
    values = [int(v) for v in np.random.default_rng(1).integers(-5000, 5000, 900)] + [7] * 300 + [-(2**63), 2**63 - 1]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    for keep in (1, 2, 450, 700, 1201, 1202):
        want = sorted(values)[keep - 1]
        assert cutoff(rows, F.col("v"), keep) == (want, sum(v < want for v in values))


def test_sums_before_each_row_by_group(spark):
    rows = spark.createDataFrame([(g, n, n % 4) for g in range(3) for n in range(200)], "g long, n long, size long")
    found = {(r.g, r.n): r.before for r in with_sum_before(rows, [F.col("g"), F.col("n")], "size", within="g").collect()}
    assert found == {(g, n): sum(k % 4 for k in range(n)) for g in range(3) for n in range(200)}


def test_targets_stop_at_the_limit_and_reshare():
    assert target_sizes([100, 100, 100], [5, 2, 1], 1.0, 3) == pytest.approx([187.5, 75, 37.5])
    assert target_sizes([10, 100, 190], [5, 2, 1], 1.0, 3) == pytest.approx([30, 180, 90])
    assert target_sizes([10, 20, 970], [5, 5, 1], 1.0, 3) == pytest.approx([30, 60, 910])
    assert target_sizes([10, 10], [1, 1], 5.0, 3) == pytest.approx([30, 30])  # more than all can give
    assert target_sizes([0, 0], [1, 2], 1.0, 3) == [0, 0]


def test_schedule_spreads_each_source_evenly(spark):
    blocks = [50, 0, 7, 200, 1]
    slots = sorted((r.slot, r.source_no, r.block) for r in schedule(spark, blocks).collect())
    for source, count in enumerate(blocks):
        own = [n for n, slot in enumerate(slots) if slot[1] == source]
        assert [slots[n][2] for n in own] == list(range(count))
        # At any point of the mix a source has come up about as often as its share.
        assert all(abs(rank - place * count / len(slots)) <= 4 for rank, place in enumerate(own))


def test_mix_takes_whole_streams_in_blocks(spark):
    """Made-up sources: one holds most rows, one is short and repeats, one is null, one has no words."""
    rows = [(n, "hot", "w " * (n % 37)) for n in range(400)] + [(n, "short", "a b c") for n in range(400, 410)]
    rows += [(None, None, "x " * 50), (5, None, None), (6, "blank", " "), (7, "long", "y " * 30_000), *[(9, "hot", "same text")] * 20]
    frame = spark.createDataFrame([(*r, "c") for r in rows], "doc_id long, source string, text string, size string").repartition(4)
    weigh = lambda names: [{"short": 50}.get(name, 1) for name in names]
    mix = mix_sources(frame, weigh, block_words=64)
    pieces = mix.collect()
    assert {p.row: p.doc_id for p in pieces}.__len__() == len(rows)
    held, by_source, slots = Counter(), Counter(), Counter()
    for p in pieces:
        assert (p.slot is None) == (p.length == 0) and 0 <= p.start and p.start + p.length <= p.size
        held[p.row] += p.length
        by_source[p.source] += p.length
        slots[p.slot] += p.length
    for p in pieces:
        assert held[p.row] <= 3 * p.size and abs(by_source[p.source] - p.target) <= 0.5
    assert by_source["short"] == 3 * 30
    del slots[None]
    assert max(slots.values()) == 64 and sum(n < 64 for n in slots.values()) <= 5
    pieces_of = lambda frame: Counter(map(tuple, mix_sources(frame, weigh, block_words=64).drop("row").collect()))
    assert pieces_of(frame.repartition(7)) == Counter(map(tuple, mix.drop("row").collect()))
    assert mix_sources(frame.limit(0), weigh).count() == 0
    assert mix_sources(frame.where("doc_id = 6 and source = 'blank'"), weigh).count() == 1


def test_documents_of_the_mix(spark, odd_tables):
    rows = source_mix(spark, odd_tables).collect()
    assert len(rows) == spark.read.parquet(f"{odd_tables}/documents.parquet").count()
    assert sum(r.taken for r in rows) == pytest.approx(sum(r["size"] for r in rows), abs=20)
