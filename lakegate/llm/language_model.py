"""Language-model scores by deleted interpolation.

A word's probability mixes three estimates: how often it followed the word before it, how often it
occurs at all, and an even share. The mixing weights depend on how often the word before it was
seen, and expectation-maximisation learns them on texts whose own counts are deleted.

Texts are kept as chunks of about a million tokens. Each chunk sends its distinct words and word
pairs, with their counts, to buckets of n-grams; a bucket sums them over the corpus and answers
every chunk with the totals. A frequent n-gram thus costs one entry per chunk, and no task or
driver ever holds the corpus's n-grams.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lakegate.session import run_folder

CHUNK_TOKENS = 1 << 20
BUCKET_TOKENS = 1 << 21
END = np.uint64(xxh64_intdigest(b""))  # the hash of no word
LEVELS = 24  # context-frequency buckets: powers of two
STEP = 4.0  # estimates are grouped to a quarter of a power of two when weights are learnt
ZSTD = pa.Codec("zstd", compression_level=1)
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _pack(values: np.ndarray) -> bytes:
    """An unsigned array as compressed byte planes, behind its item size and length."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return bytes([values.itemsize]) + len(values).to_bytes(8, "little") + ZSTD.compress(planes.tobytes(), asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    item, size = data[0], int.from_bytes(data[1:9], "little")
    planes = np.frombuffer(ZSTD.decompress(data[9:], item * size, asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(item, size).T).reshape(-1).view({4: np.uint32, 8: np.uint64}[item])


def _chunks(batches):
    """Tokenised documents, those for tuning apart from the others."""
    task, number = TaskContext.get().partitionId(), 0
    waiting = {True: [], False: []}

    def chunk(tuning: bool):
        doc_ids, held, hashes = zip(*waiting[tuning], strict=True)
        lengths = [len(h) for h in hashes]
        words, tokens, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        rank = np.argsort(-counts, kind="stable")  # frequent words get small numbers, which pack well
        place = np.empty(len(rank), np.uint32)
        place[rank] = np.arange(len(rank), dtype=np.uint32)
        learnt = sum(n for n, h in zip(lengths, held, strict=True) if not h)
        values = [(task << 32) + number, tuning, list(doc_ids), list(held), lengths, sum(lengths), learnt, _pack(words[rank]), _pack(place[tokens])]
        kinds = [pa.int64(), pa.bool_(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
        names = ["chunk", "tuning", "doc_ids", "held_out", "lengths", "tokens", "learnt", "words", "text"]
        waiting[tuning] = []
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names=names)

    sizes = {True: 0, False: 0}
    for batch in batches:
        columns = (batch["doc_id"].to_pylist(), batch["held_out"].to_pylist(), batch["tuning"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist())
        for doc_id, held, tuning, text in zip(*columns, strict=True):
            words = (text or b"").lower().split()
            hashes = np.fromiter(map(xxh64_intdigest, [*words, b""]), np.uint64, len(words) + 1)
            waiting[tuning].append((doc_id, held, hashes))
            sizes[tuning] += len(hashes)
            if sizes[tuning] >= CHUNK_TOKENS:
                yield chunk(tuning)
                sizes[tuning], number = 0, number + 1
    for tuning in (True, False):
        if waiting[tuning]:
            yield chunk(tuning)
            number += 1


@dataclass
class _Grams:
    """A chunk's tokens with their contexts, and its distinct n-grams in the order of their keys."""

    tokens: np.ndarray
    context: np.ndarray
    lengths: np.ndarray
    held_out: np.ndarray  # per token
    pair: np.ndarray  # per token, the number of its distinct pair
    n_words: int
    order: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, row: dict) -> _Grams:
        words, tokens = _unpack(row["words"]), _unpack(row["text"]).astype(np.int64)
        lengths = np.array(row["lengths"], np.int64)
        context = np.empty_like(tokens)
        context[1:] = tokens[:-1]
        context[np.cumsum(lengths) - lengths] = np.flatnonzero(words == END)[0]
        pairs, pair = np.unique(context * len(words) + tokens, return_inverse=True)
        first, second = words[pairs // len(words)], words[pairs % len(words)]
        mixed = (first * SPREAD) ^ (second + (first >> np.uint64(29)))
        mixed = (mixed ^ (mixed >> np.uint64(32))) * SPREAD
        keys = np.concatenate([words & ~np.uint64(1), mixed | np.uint64(1)])  # words are even, pairs odd
        order = np.argsort(keys)
        return cls(tokens, context, lengths, np.repeat(np.array(row["held_out"], bool), lengths), pair, len(words), order, keys[order])

    def counts(self) -> np.ndarray:
        """How often each n-gram occurs in texts to learn from, in the order of the keys."""
        learnt = ~self.held_out
        words, pairs = np.bincount(self.tokens[learnt], minlength=self.n_words), np.bincount(self.pair[learnt], minlength=len(self.keys) - self.n_words)
        return np.concatenate([words, pairs])[self.order].astype(np.uint32)

    def totals(self, answers: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Corpus counts per token: of the word, of its context, and of the pair."""
        totals = np.empty(len(self.keys), np.int64)
        totals[self.order] = np.concatenate([_unpack(a) for a in answers])
        return totals[self.tokens], totals[self.context], totals[self.n_words + self.pair]


def _ask(buckets: int):
    def ask(batches):
        for batch in batches:
            for row in batch.to_pylist():
                grams = _Grams.of(row)
                counts = grams.counts()
                bucket = ((grams.keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
                starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
                out = [(int(bucket[a]), row["chunk"], _pack(np.diff(grams.keys[a:b], prepend=np.uint64(0))), _pack(counts[a:b])) for a, b in zip(starts, [*starts[1:], len(bucket)], strict=True)]
                kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*out, strict=True), kinds, strict=True)], names=["bucket", "chunk", "keys", "counts"])

    return ask


def _answer(asked: pa.Table) -> pa.Table:
    """Sum a bucket's n-grams over all chunks, and answer each chunk in the order it asked."""
    keys = [np.cumsum(_unpack(x), dtype=np.uint64) for x in asked["keys"].to_pylist()]
    counts = np.concatenate([_unpack(x) for x in asked["counts"].to_pylist()])
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(place, counts, len(distinct)).astype(np.uint64)
    answers = np.split(totals[place], np.cumsum([len(k) for k in keys])[:-1])
    known_words = int(((totals > 0) & (distinct & np.uint64(1) == 0)).sum())
    vocabulary = [known_words] + [0] * (len(keys) - 1)
    return pa.table({"chunk": asked["chunk"], "bucket": asked["bucket"], "totals": pa.array(map(_pack, answers), pa.binary()), "vocabulary": pa.array(vocabulary, pa.int64())})


def _level(context_counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(context_counts + 1).astype(np.int64), LEVELS - 1)


def learn_weights(level: np.ndarray, pair: np.ndarray, word: np.ndarray, even: float, count: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Mixing weights (pair, word, even) per level by expectation-maximisation on held-out counts."""
    estimates = np.stack([pair, word, np.full(len(pair), even)], axis=1)
    weights = np.full((LEVELS, 3), 1 / 3)
    weights[0] = [0, 0.5, 0.5]
    for _ in range(rounds):
        share = weights[level] * estimates
        share *= (count / share.sum(axis=1))[:, None]
        mass = np.stack([np.bincount(level, share[:, k], LEVELS) for k in range(3)], axis=1)
        mass = mass + weights.mean(axis=0) * 0.5  # levels seldom seen lean on the others
        mass[0, 0] = 0
        weights = mass / mass.sum(axis=1, keepdims=True)
    return np.maximum(weights, 1e-9)


def score_texts(documents: DataFrame, held_out: Column, tuning: Column) -> DataFrame:
    """log10 probability of every whole text under a model learnt from those not held out.

    Needs doc_id and text; ``held_out`` and ``tuning`` are conditions on the documents. Tokens are
    words between white space, with A-Z lower-cased, then one end. Returns doc_id, held_out,
    n_tokens, n_known (tokens seen in learning), train_tokens, base_score (add-one estimates of
    single words) and score. Null texts count as empty and score their end; repeated rows are
    learnt and scored as often as they occur; an empty table gives no rows.

    All counts cover every text to learn from; the weights are learnt on the ``tuning`` ones among
    them, each without its own counts. Words are told apart by 64-bit hashes.
    """
    spark = documents.sparkSession
    flags = [F.coalesce(held_out, F.lit(False)).alias("held_out"), (F.coalesce(tuning, F.lit(False)) & ~F.coalesce(held_out, F.lit(False))).alias("tuning")]
    layout = "chunk long, tuning boolean, doc_ids array<long>, held_out array<boolean>, lengths array<long>, tokens long, learnt long, words binary, text binary"

    def written(frame: DataFrame, name: str) -> DataFrame:
        folder = run_folder(spark, name)
        frame.write.option("compression", "uncompressed").parquet(folder)
        return spark.read.parquet(folder)

    chunks = written(documents.select(F.col("doc_id").cast("long"), *flags, "text").mapInArrow(_chunks, layout), "lm-texts")
    tokens, learnt = chunks.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("learnt"), F.lit(0))).first()
    asked = chunks.mapInArrow(_ask(-(-tokens // BUCKET_TOKENS) or 1), "bucket long, chunk long, keys binary, counts binary")
    answers = written(asked.groupBy("bucket").applyInArrow(_answer, "chunk long, bucket long, totals binary, vocabulary long"), "lm-counts")
    vocabulary = answers.agg(F.coalesce(F.sum("vocabulary"), F.lit(0))).first()[0]
    even = 1 / (vocabulary + 1)

    def answered(texts: pa.Table, answers: pa.Table):
        row = texts.to_pylist()[0]
        grams = _Grams.of(row)
        return row, grams, *grams.totals(answers.sort_by("bucket")["totals"].to_pylist())

    def evidence(texts: pa.Table, answers: pa.Table) -> pa.Table:
        """Held-out estimates of the tuning texts, grouped, with the number of their tokens."""
        found = [np.empty(0, np.int64)] * 4
        if texts.num_rows and answers.num_rows:
            _, grams, word, context, pair = answered(texts, answers)
            document = np.repeat(np.arange(len(grams.lengths)), grams.lengths)

            def own(numbers: np.ndarray) -> np.ndarray:
                _, place, counts = np.unique(document * (numbers.max() + 1) + numbers, return_inverse=True, return_counts=True)
                return counts[place]

            word, context, pair = word - own(grams.tokens), context - own(grams.context), pair - own(grams.pair)
            grouped = lambda share: np.where(share > 0, np.round(STEP * np.log2(np.maximum(share, 1e-300))), 1).astype(np.int64)
            cells = np.stack([_level(context), grouped(pair / np.maximum(context, 1)), grouped(word / max(1, learnt))], axis=1)
            cells, counts = np.unique(cells, axis=0, return_counts=True)
            found = [*cells.T, counts]
        return pa.table(dict(zip(("level", "pair", "word", "count"), found, strict=True)))

    sides = lambda texts: texts.groupBy("chunk").cogroup(answers.select("chunk", "bucket", "totals").groupBy("chunk"))
    # At most LEVELS times the few hundred grouped estimates come to the driver, whatever the corpus.
    kept = answers.join(chunks.where("tuning").select("chunk"), "chunk", "left_semi").select("chunk", "bucket", "totals")
    counted = chunks.where("tuning").groupBy("chunk").cogroup(kept.groupBy("chunk")).applyInArrow(evidence, "level long, pair long, word long, count long")
    cells = counted.groupBy("level", "pair", "word").agg(F.sum("count").alias("count")).toArrow()
    level, pair, word, count = (cells[c].to_numpy() for c in ("level", "pair", "word", "count"))
    share = lambda grouped: np.where(grouped > 0, 0.0, 2.0 ** (grouped / STEP))
    weights = learn_weights(level, share(pair), share(word), even, count.astype(np.float64))

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return pa.table({name: pa.array([], kind) for name, kind in result.items()})
        row, grams, word, context, pair = answered(texts, answers)
        mix = weights[_level(context)]
        probability = mix[:, 0] * pair / np.maximum(context, 1) + mix[:, 1] * word / max(1, learnt) + mix[:, 2] * even
        starts = np.cumsum(grams.lengths) - grams.lengths
        summed = lambda values: np.add.reduceat(values, starts)
        columns = [
            row["doc_ids"],
            row["held_out"],
            grams.lengths,
            summed((word > 0).astype(np.int64)),
            np.full(len(starts), learnt),
            summed(np.log10((word + 1) / (learnt + vocabulary + 1))),
            summed(np.log10(probability)),
        ]
        return pa.table({name: pa.array(values, kind) for (name, kind), values in zip(result.items(), columns, strict=True)})

    result = {"doc_id": pa.int64(), "held_out": pa.bool_(), "n_tokens": pa.int64(), "n_known": pa.int64(), "train_tokens": pa.int64(), "base_score": pa.float64(), "score": pa.float64()}
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return sides(chunks).applyInArrow(score, schema)
