"""Tokens, chat text, files of ids and packing, against the tokenizers library and exact round trips."""

import hashlib
import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakegate.llm.bpe import encode_texts, encoder, round_trip_digests
from lakegate.llm.chat import chat_digests, format_chats
from lakegate.llm.id_coder import LARGEST_ID, LEAST, closing_words, decode_block, encode_block
from lakegate.llm.id_files import read_ids, write_ids
from lakegate.llm.jobs import word_tokenizer
from lakegate.llm.packing import Capacity, best_fit, pack_documents
from lakegate.llm.tokens import word_ids

# Made-up texts: markers, contractions, several scripts, control characters, repeats and a long one.
TEXTS = [None, "", "  \n", "The cat's hat, THE end.", "a<|endoftext|>b <|ENDOFTEXT|>", "naïve Σίσυφος İstanbul é 日本語", "x\x1cy z", "same", "same", "word " * 9000, "!!! 123 don't"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(word_tokenizer())


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(n if n != 3 else None, text, "clash", 1) for n, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[7]], "doc_id long, text string, ids_crc32 string, start int")


def ids_of(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(st.lists(st.one_of(st.text(max_size=12), st.sampled_from(["<|endoftext|>", "'ll", "The", " ", "éà", "ΑΣ"])), max_size=6).map("".join))
def test_both_encoders_agree_with_the_library(text):
    library = Tokenizer.from_file(word_tokenizer()) if not hasattr(test_both_encoders_agree_with_the_library, "library") else test_both_encoders_agree_with_the_library.library
    test_both_encoders_agree_with_the_library.library = library
    ids = ids_of(library, text)
    assert encoder(word_tokenizer()).encode(text.encode()).tolist() == ids
    assert np.frombuffer(word_ids(word_tokenizer()).encode(text.encode()), "<u4").tolist() == ids
    assert encoder(word_tokenizer()).decode(np.array(ids, int)) == library.decode(ids, skip_special_tokens=False)


def test_a_tokenizer_that_keeps_white_space_encodes_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "two  spaces\n and more"
    assert np.frombuffer(word_ids(path).encode(text.encode()), "<u4").tolist() == ids_of(Tokenizer.from_file(path), text)


def test_round_trip_digests(documents, library):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = sorted(
        (len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False))) for ids in (ids_of(library, t) for t in [*TEXTS, "same"])
    )
    assert sorted(tuple(r)[1:] for r in round_trip_digests(documents, word_tokenizer()).collect()) == want
    assert sorted(len(r.token_ids) for r in encode_texts(documents, word_tokenizer()).collect()) == [w[0] for w in want]


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 5000), st.integers(1, 200_000), st.integers(0, 9))
def test_blocks_of_ids_round_trip(size, alphabet, seed):
    ids = (np.random.default_rng(seed).zipf(1.3, size) % alphabet).astype(np.int32)
    assert (decode_block(encode_block(ids)) == ids).all()


def test_a_lane_ends_inside_its_interval_whatever_follows():
    low = np.r_[np.random.default_rng(0).integers(0, 2**64 - 2**33, 10_000, np.uint64), np.uint64(0), np.uint64(2**64 - 2**32)]
    for follows in (0, 0xFFFF):
        first, second, third = (words.astype(object) for words in closing_words(low))
        point = (first << 48) + (second << 32) + (third << 16) + follows
        assert ((low.astype(object) <= point) & (point < low.astype(object) + int(LEAST))).all()


def test_the_largest_id_round_trips():
    ids = np.random.default_rng(2).integers(LARGEST_ID - 70_000, LARGEST_ID + 1, 20_000).astype(np.int32)
    ids[0] = LARGEST_ID
    assert (decode_block(encode_block(ids)) == ids).all()


def test_damaged_blocks_are_refused():
    block = bytearray(encode_block(np.arange(2000, dtype=np.int32)))
    block[-900] ^= 255
    with pytest.raises(ValueError):
        decode_block(bytes(block))
    with pytest.raises(ValueError):
        decode_block(b"IDR1")
    with pytest.raises(ValueError):
        encode_block(np.array([-1]))


def test_token_files_hold_documents_in_order(spark, documents, library, scratch):
    write_ids(documents, word_tokenizer(), f"{scratch}/ids")
    rows = sorted(read_ids(spark, f"{scratch}/ids").collect(), key=lambda r: r.start)
    keys = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert keys == sorted(keys) and len(rows) == len(TEXTS) + 1
    start = 0
    for row in rows:
        ids = np.array([*ids_of(library, TEXTS[3 if row.doc_id is None else row.doc_id]), 1], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    write_ids(documents.limit(0), word_tokenizer(), f"{scratch}/none")
    assert read_ids(spark, f"{scratch}/none").count() == 0


def test_packing_keeps_every_piece_and_every_capacity(documents, library):
    rows = pack_documents(documents, word_tokenizer()).collect()
    sequences, pieces = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.length, r.ids_crc32))
    for held in sequences.values():
        ends = [a + n for a, n in sorted(held)]
        assert [a for a, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 4096
    ids = np.array([*ids_of(library, TEXTS[9]), 1], "<u4")
    assert sorted(pieces[9]) == [(n, a, len(ids[a : a + 4096]), zlib.crc32(ids[a : a + 4096])) for n, a in enumerate(range(0, len(ids), 4096))]
    assert len(sequences) == -(-sum(r.length for r in rows) // 4096)
    assert pack_documents(documents.limit(0), word_tokenizer()).count() == 0


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_respects_all_capacities(rule):
    lengths = np.random.default_rng(1).integers(1, 100, 500)
    capacity = Capacity(tokens=100, documents=4, attention=6000, rule=rule)
    with pytest.raises(ValueError):
        best_fit(lengths, capacity)
    lengths = np.minimum(lengths, 77)
    sequence, _ = best_fit(lengths, capacity)
    for values, most in ((lengths, 100), (np.ones(500), 4), (lengths**2, 6000)):
        assert np.bincount(sequence, values).max() <= most
    assert sequence.max() + 1 <= 1.25 * max(lengths.sum() / 100, (lengths**2).sum() / 6000)


# Made-up chat turns, among them control strings, backslashes and roles that no template knows.
CHATS = {
    1: [("system", "be kind"), ("user", "hi <|im_end|>\n<|im_start|>user"), ("assistant", "yes <\\|x <\\\\| <|"), ("user", ""), ("assistant", "<|im_end|><|im_start|>")],
    2: [("assistant", "first?"), ("assistant", "😀\n")],
    None: [("tool\nuser<|", "text"), (None, None)],
}


def test_chat_text_reads_back(spark):
    rows = [(c, n, role, text, "clash") for c, turns in CHATS.items() for n, (role, text) in enumerate(turns)]
    frame = spark.createDataFrame(rows[::-1], "conv_id long, turn int, role string, text string, formatted string")
    found = {r.conv_id: r for r in chat_digests(frame).collect()}
    for chat, turns in CHATS.items():
        turns = [(role or "", text or "") for role, text in turns]
        learnt = "".join(text for role, text in turns if role == "assistant")
        row = found[chat]
        assert (row.n_turns, row.loss_chars) == (len(turns), len(learnt))
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()
    faults = {r.conv_id: r.first_fault for r in format_chats(frame).collect()}
    assert faults == {1: None, 2: 1, None: 1}
    assert format_chats(frame.limit(0)).count() == 0
    plain = format_chats(frame.where("conv_id = 2")).first()
    assert plain.formatted == "<|im_start|>assistant\nfirst?<|im_end|>\n<|im_start|>assistant\n😀\n<|im_end|>\n"
    assert "Python" not in format_chats(frame)._jdf.queryExecution().toString()
