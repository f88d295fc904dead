"""Both searches against plain loops, on rows with ties, repeats, nulls and clashing columns."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakegate.llm.neighbours import hilbert_keys, nearest_neighbours
from lakegate.llm.top_k import exact_top_k
from lakegate.sources.files import read_table

SCHEMA = "id long, vector array<double>, score string, query_id int"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "other", 7) for i, v in rows], SCHEMA)


@pytest.fixture(scope="module")
def some():
    rng = np.random.default_rng(3)
    rows = [(n, [float(x) for x in rng.integers(-3, 4, 6)]) for n in range(300)]
    rows += [(n, rows[5][1]) for n in range(300, 400)]  # one vector many times over
    return rows


def test_exact_top_k_matches_a_plain_loop(spark, some):
    rows = vectors(spark, [*some, (None, [1.0] * 6), (900, None), (7, some[7][1])]).withColumn("vector", F.col("vector").cast("array<long>"))
    found = {}
    for r in exact_top_k(rows.where("id % 50 = 0"), rows, 5).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert sorted(found) == list(range(0, 400, 50))
    for query, best in found.items():
        own = dict(some)[query]
        want = sorted(((-int(np.dot(own, v)), i) for i, v in some if i != query))[:5]
        assert [best[n + 1] for n in range(5)] == [(i, -s) for s, i in want]


def test_few_and_no_candidates(spark):
    two = vectors(spark, [(0, [1.0, 2.0]), (1, [3.0])])
    longs = two.withColumn("vector", F.col("vector").cast("array<long>"))
    assert [tuple(r) for r in exact_top_k(longs.where("id = 0"), longs, 5).collect()] == [(0, 1, 1, 3)]
    assert [tuple(r) for r in nearest_neighbours(two.where("id = 0"), two, 10).collect()] == [(0, 1, 1, pytest.approx(8**0.5))]
    none = two.limit(0)
    assert exact_top_k(none.withColumn("vector", F.col("vector").cast("array<long>")), longs).count() == 0
    assert nearest_neighbours(none, none).count() == 0


def test_neighbours_are_exact_distances_and_skip_unusable_vectors(spark, some):
    bad = [(901, None), (902, [0.0] * 6), (903, [float("nan")] * 6), (904, [float("inf")] + [0.0] * 5), (None, [1.0] * 6), (905, [None] * 6)]
    rows = vectors(spark, [*some, *bad])
    usable = {i: np.array(v) for i, v in some if any(v)}
    result = nearest_neighbours(rows.where("id % 100 = 0"), rows, 10, curves=4, ranges=2).collect()
    assert {r.query_id for r in result} == {q for q in range(0, 400, 100) if q in usable}
    for query in {r.query_id for r in result}:
        got = [(r.score, r.vec_id) for r in sorted((r for r in result if r.query_id == query), key=lambda r: r["rank"])]
        want = sorted((float(np.sqrt(((v - usable[query]) ** 2).sum())), i) for i, v in usable.items() if i != query)[:10]
        assert [i for _, i in got] == [i for _, i in want]
        assert np.allclose([s for s, _ in got], [s for s, _ in want])


def test_an_id_with_many_near_rows_takes_one_place(spark, some):
    crowd = [(1000, [float(n), 0.0, 0.0, 0.0, 0.0, 0.1]) for n in range(1, 31)]
    rows = vectors(spark, [*some[:60], *crowd, (1001, [1.0, 0.0, 0.0, 0.0, 0.0, 0.0])])
    nearest = {}
    for i, v in [*some[:60], *crowd]:
        if any(v):
            nearest[i] = min(nearest.get(i, np.inf), float(np.sqrt(((np.array(v) - [1, 0, 0, 0, 0, 0]) ** 2).sum())))
    found = nearest_neighbours(rows.where("id = 1001"), rows, 10, curves=2, ranges=1).orderBy("rank").collect()
    want = sorted((d, i) for i, d in nearest.items())[:10]
    assert [r.vec_id for r in found] == [i for _, i in want]
    assert np.allclose([r.score for r in found], [d for d, _ in want])


def test_neighbours_in_a_small_table_are_all_found(spark):
    rng = np.random.default_rng(5)
    rows = vectors(spark, [(n, [float(x) for x in rng.normal(size=64)]) for n in range(11)])
    found = {(r.query_id, r.vec_id) for r in nearest_neighbours(rows, rows, 10).collect()}
    assert found == {(a, b) for a in range(11) for b in range(11) if a != b}


def test_neighbours_find_nine_in_ten(spark, data_root):
    rows = read_table(spark, f"{data_root}/sf0.1", "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    table = {r.id: np.array(r.vector, float) for r in rows.collect()}
    ids, every = np.array(list(table)), np.stack(list(table.values()))
    found = {(r.query_id, r.vec_id) for r in nearest_neighbours(rows.where("id % 20 = 0"), rows, 10).collect()}
    hits = total = 0
    for query in ids[ids % 20 == 0]:
        near = ids[np.argsort(((every - table[query]) ** 2).sum(axis=1))][1:11]
        hits, total = hits + sum((query, i) in found for i in near), total + 10
    assert hits / total >= 0.9


def test_hilbert_curve_visits_every_cell_by_single_steps():
    grid = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    keys = hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
