"""Near-duplicates, the language model and the classifiers against brute force and held-out labels."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from lakegate.llm.jobs import learnable, quality_scores, toxicity_scores
from lakegate.llm.language_model import _answer, _pack, _unpack, score_texts
from lakegate.llm.quality import fit, fit_quality, with_quality
from lakegate.llm.samples import labelled_sample
from lakegate.llm.simhash import close_links, component_roots, drop_near_duplicates, near_duplicates
from lakegate.llm.toxicity import fit_label_model, fit_toxicity, terms, with_toxicity
from lakegate.sources.files import read_table


def words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def plain_simhash(text):
    found = words(text)
    parts = [" ".join(found[n : n + 4]) for n in range(max(1, len(found) - 3))] if found else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, distance):
    root = list(range(len(values)))

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in range(len(values)):
        for b in range(a):
            if (values[a] ^ values[b]).bit_count() <= distance:
                high, low = max(top(a), top(b)), min(top(a), top(b))
                root[high] = low
    return [top(n) for n in range(len(values))]


@pytest.fixture(scope="module")
def copies(spark):
    """Made-up texts: an original with many near copies, exact copies, short, blank and null ones."""
    rng = np.random.default_rng(0)
    vocabulary = [f"w{n}" for n in range(500)]
    long = list(rng.choice(vocabulary, 600))
    texts = [" ".join(long)] * 5
    for n in range(60):
        changed = list(long)
        changed[n * 9] = "OTHER"
        texts.append(" ".join(changed))
    texts += [" ".join(rng.choice(vocabulary, 30)) for _ in range(60)] + [None, "", " \t\n", "One", "one", "two words", "É Z é z", "x " * 300]
    return texts


def test_groups_match_brute_force(spark, copies):
    frame = spark.createDataFrame([(n, t, "c") for n, t in enumerate(copies)], "doc_id long, text string, simhash string").repartition(4)
    rows = sorted(near_duplicates(frame.select("doc_id", "text", F.lit(1).alias("root"))).collect())
    prints = [plain_simhash(t) for t in copies]
    assert [int(r.fingerprint, 16) for r in rows] == prints
    assert [r.component_id for r in rows] == components(prints, 4)
    kept = drop_near_duplicates(frame).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(components(prints, 4))) and {r.simhash for r in kept} == {"c"}
    assert near_duplicates(frame.limit(0)).count() == 0


def test_null_and_repeated_ids_keep_one_row_a_group(spark):
    frame = spark.createDataFrame([(None, "only here"), (4, "a b c d e"), (4, "a b c d e"), (None, "a b c d e")], "doc_id long, text string")
    assert sorted(((r.doc_id, r.component_id) for r in near_duplicates(frame).collect()), key=str) == [(4, 4), (4, 4), (None, 4), (None, None)]
    assert sorted((r.text for r in drop_near_duplicates(frame).collect())) == ["a b c d e", "only here"]


def test_links_connect_chains_of_close_values(spark):
    rng = np.random.default_rng(4)
    values = [int(v) for v in rng.integers(-(2**63), 2**63, 300)]
    for n in range(200):  # each differs in up to 4 bits from one before it
        flips = sum(1 << int(b) for b in set(rng.integers(0, 63, 4).tolist()))
        values.append(values[-1 if n % 5 else int(rng.integers(0, 300))] ^ flips)
    values = sorted(set(values))
    frame = spark.createDataFrame([(v,) for v in values], "simhash long")
    roots = dict(component_roots(close_links(frame, 4)).collect())
    want = [values[n] for n in components([v & (2**64 - 1) for v in values], 4)]
    assert [roots.get(v, v) for v in values] == want


def test_language_model(spark):
    rng = np.random.default_rng(2)
    chain = {n: rng.integers(0, 60, 3) for n in range(60)}  # made-up language: three words may follow each

    def text():
        now, out = int(rng.integers(0, 60)), []
        for _ in range(40):
            now = int(chain[now][rng.integers(0, 3)])
            out.append(f"Word{now}")
        return " ".join(out)

    texts = [text() for _ in range(300)] + [None, "", "Unseen only", "Word1 unseen"]
    frame = spark.createDataFrame([(n, t, "c") for n, t in enumerate(texts)], "doc_id long, text string, word string").repartition(3)
    held, rows = (lambda n: n % 7 == 2 or n >= 302), {}
    for row in score_texts(frame, F.expr("doc_id % 7 = 2 or doc_id >= 302"), F.expr("doc_id % 7 = 3")).collect():
        rows[row.doc_id] = row
    counts = Counter(w for n, t in enumerate(texts) if not held(n) for w in [*words(t), None])
    total, distinct = sum(counts.values()), len(counts)
    assert len(rows) == len(texts)
    for n, t in enumerate(texts):
        tokens, row = [*words(t), None], rows[n]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens))
    fresh = [rows[n] for n in range(300) if held(n)]
    assert sum(r.score for r in fresh) > 0.5 * sum(r.base_score for r in fresh)  # far likelier than by single words
    assert score_texts(frame.limit(0), F.lit(False), F.lit(False)).count() == 0
    assert score_texts(frame.limit(2), F.lit(True), F.lit(True)).where("isnan(score) or score > 0").count() == 0


def test_totals_beyond_32_bits_are_exact():
    most, keys = 2**32 - 1, _pack(np.array([4, 2], np.uint64))  # keys 4 and 6, as steps
    asked = pa.table({"chunk": [1, 2, 3], "bucket": [0] * 3, "keys": [keys] * 3, "counts": [_pack(np.array([most, n], np.uint32)) for n in (1, 2, 0)]})
    assert [_unpack(t).tolist() for t in _answer(asked)["totals"].to_pylist()] == [[3 * most, 3]] * 3


@pytest.mark.parametrize("job, label, least", [(quality_scores, "quality", 0.97), (toxicity_scores, "toxic", 0.97)])
def test_classifiers_on_held_out_labels(spark, data_root, job, label, least):
    tables = f"{data_root}/sf0.1"
    labels = read_table(spark, tables, "labels").where(F.col(label).isNotNull()).select("doc_id", label)
    scored = job(spark, tables)
    assert scored.count() == read_table(spark, tables, "documents").count()
    right = scored.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
    assert right >= least


def test_classifiers_take_odd_rows(spark):
    rows = [(n, t, 0.5) for n, t in enumerate([None, "", " ", "word", "word", "x" * 100_000, "é 日本 \x00"])] + [(None, "no id", 0.1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, label double")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for scored in (with_quality(frame, fit_quality(frame, none, learnable())), with_toxicity(frame, fit_toxicity(frame, none, learnable()))):
        assert scored.count() == len(rows) and scored.where("score is null or score < 0 or score > 1").count() == 0
        assert scored.columns == ["doc_id", "text", "label", "score"]


def test_pairwise_terms_equal_the_plain_sum():
    rng = np.random.default_rng(0)
    x, labels = rng.normal(size=(200, 530)).astype(np.float32), rng.integers(0, 2, 200).astype(float)
    machine = fit(x, labels, epochs=2)
    row = rng.normal(size=530)
    pairs = sum(row[a] * row[b] * (machine.factors[a] @ machine.factors[b]) for a in range(530) for b in range(a))
    assert machine._margin(row[None])[0] == pytest.approx(machine.bias + row @ machine.weights + pairs)


def test_pipeline_stages_on_odd_tables(spark, odd_tables):
    documents = read_table(spark, odd_tables, "documents").withColumns({"score": F.lit("own"), "simhash": F.lit("own")})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, documents, odd_tables)
        assert kept.columns == documents.columns
        assert kept.where("score != 'own' or simhash != 'own'").isEmpty()
        before, documents = documents, kept.persist()
        assert 0 < documents.count() < before.count(), name
    packed = corpus_pipeline.pack(spark, documents, odd_tables)
    assert packed.where("piece = 0").count() == documents.count()


def test_beginnings_shared_by_several_words_are_terms_of_their_own():
    found = terms("Gromling, gromlich! gromling ünder".encode())
    assert {b"gromling", b"gromlich", b"groml*", b"groml**", "ünd*".encode()} <= found
    assert b"gromlin**" not in found and b"gromlin*" in found and "ünd**".encode() not in found
    assert terms(b"") == set()


def test_few_voters_suffice_where_most_are_silent():
    """Eight voters speak on half of the toxic texts and three on the others; none on clean texts."""
    rng, votes = np.random.default_rng(1), np.zeros((400, 12))
    for text, speaking in enumerate([8] * 20 + [3] * 20):
        votes[text, rng.choice(12, speaking, replace=False)] = 1
    toxic = fit_label_model(votes, prior=0.1).posterior(votes) >= 0.5
    assert toxic[:40].all() and not toxic[40:].any()


def test_a_repeated_document_is_learnt_from_once(spark):
    # Made-up documents: one id has many rows.
    documents = spark.createDataFrame([(1, f"copy {n}") for n in range(10, 60)] + [(2, "other"), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, 0), (3, 0)], "doc_id long, toxic int")
    sample = labelled_sample(documents, labels, "toxic", F.lit(True), 100).collect()
    assert sorted(map(tuple, sample)) == [(1, "copy 10", 1.0), (2, "other", 0.0), (3, "", 0.0)]
