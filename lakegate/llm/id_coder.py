"""Adaptive context-mixing range coder for blocks of token ids.

A block is cut into lanes, stretches of consecutive ids that are coded side by side: at every step
each lane codes one id under the block's shared model, and then the model learns from all of them.
The model predicts an id from the two ids before it (order 2), from the one before (order 1), and
from how often each id occurred (order 0). Adaptive weights, kept per confidence of the first two
predictions, mix the three orders into one interval of a carry-less range coder.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

HEADER = struct.Struct("<4sIIIII")  # mark, ids, lanes, alphabet, words, checksum of ids
MARK = b"IDR1"
LARGEST_ID = (1 << 18) - 1
STEPS = 128  # ids in a lane, about
SLOTS = 1 << 17  # order-2 contexts share so many slots
RENEW = 32  # steps between renewals of the order-0 intervals
MIX_BITS = 12
U = np.uint64
SHIFT, TOP, LEAST = U(16), U(1 << 48), U(1 << 32)


class _Model:
    """Predictions and mixing weights; encoder and decoder drive it through the same steps.

    A prediction is one integer: four times the expected id, plus its confidence from 0 to 3.
    """

    def __init__(self, alphabet: int, reads: bool):
        self.after_one, self.after_two = np.zeros(alphabet, np.int64), np.zeros(SLOTS, np.int64)
        self.weights = np.tile(np.array([4, 2, 8], np.int64), (32, 1))
        self.counts, self.age, self.reads = np.ones(alphabet, np.int64), 0, reads
        self.bits = max(19, (alphabet - 1).bit_length() + 2)
        self.total_bits = U(MIX_BITS + self.bits)
        self.ends = np.zeros(alphabet + 1, np.int64)
        self._mix()
        self._renew()

    def _mix(self) -> None:
        """Intervals of the three outcomes per context: order 2 is right, order 1 is right, neither."""
        ends = np.zeros((32, 4), np.int64)
        np.cumsum(self.weights, axis=1, out=ends[:, 1:])
        self.bounds = (ends * ((1 << MIX_BITS) - 3) // ends[:, 3:] + np.arange(4)).ravel()

    def _renew(self) -> None:
        np.cumsum(self.counts, out=self.ends[1:])
        scale = ((1 << self.bits) - len(self.counts)) / self.ends[-1]
        self.ends = (self.ends * scale).astype(np.int64) + np.arange(len(self.ends))
        self.ends[-1] = 1 << self.bits
        if self.reads:
            self.at = np.repeat(np.arange(len(self.counts), dtype=np.int32), np.diff(self.ends))

    def predict(self, before: np.ndarray, last: np.ndarray) -> None:
        self.last, self.slot = last, (before * 40503 + last * 30011) & (SLOTS - 1)
        self.two, self.one = self.after_two[self.slot], self.after_one[last]
        self.first, self.second = self.two >> 2, self.one >> 2
        self.context = ((self.two & 3) * 8 + (self.one & 3) * 2 + (self.first == self.second)) * 4

    def learn(self, ids: np.ndarray, outcome: np.ndarray, escaped: np.ndarray) -> None:
        self.weights += 2 * np.bincount(self.context + outcome, minlength=128).reshape(32, 4)[:, :3]
        if self.age % 4 == 0:
            self._mix()
        for table, at, held, said in ((self.after_two, self.slot, self.two, self.first), (self.after_one, self.last, self.one, self.second)):
            right, trust = said == ids, held & 3
            wrong = ~right
            fresh = held + (right & (trust < 3)) - wrong
            lost = np.flatnonzero(wrong & (trust == 0))
            fresh[lost] = ids[lost] << 2
            table[at] = fresh
        np.add.at(self.counts, escaped, 24)
        self.age += 1
        if self.age % RENEW == 0 or self.age in (1, 2, 4, 8):
            self._renew()


class _Lanes:
    """The coder's interval in every lane."""

    def __init__(self, n: int):
        self.low, self.span = np.zeros(n, np.uint64), np.full(n, ~U(0))

    def narrow(self, part: np.ndarray, start: np.ndarray, size: np.ndarray):
        """Shrink to [start, start + size) of parts; yields lanes and bases while their top is settled."""
        self.low += part * start.view(np.uint64)
        np.multiply(part, size.view(np.uint64), out=self.span)
        lanes = np.flatnonzero(((self.low ^ (self.low + self.span)) < TOP) | (self.span < LEAST))
        base, width = self.low[lanes], self.span[lanes]
        while len(lanes):
            cramped = np.flatnonzero((base ^ (base + width)) >= TOP)
            if len(cramped):
                width[cramped] = (~base[cramped] + U(1)) & (LEAST - U(1))
            yield lanes, base
            base, width = base << SHIFT, width << SHIFT
            self.low[lanes], self.span[lanes] = base, width
            more = np.flatnonzero(((base ^ (base + width)) < TOP) | (width < LEAST))
            lanes, base, width = lanes[more], base[more], width[more]


def _lanes(n_ids: int) -> tuple[int, int]:
    """Number of lanes, and ids in each; the last lane is padded."""
    length = max(1, min(n_ids, STEPS))
    return -(-n_ids // length), length


def closing_words(low: np.ndarray) -> list[np.ndarray]:
    """The three words that end each lane.

    A lane's last interval starts at ``low`` and is at least LEAST wide. The words name a point so
    near its start that whatever the decoder reads as the fourth word leaves it inside.
    """
    fourth = (U(1) << SHIFT) - U(1)
    rest = (low + fourth) & ~fourth
    return [(rest >> U(down)).astype(np.uint16) for down in (48, 32, 16)]


def encode_block(ids: np.ndarray) -> bytes:
    """One self-contained block of ids (any number, each from 0 to LARGEST_ID)."""
    ids = np.ascontiguousarray(ids, "<i4")
    if not len(ids):
        return HEADER.pack(MARK, 0, 0, 0, 0, 0)
    if ids.min() < 0 or ids.max() > LARGEST_ID:
        raise ValueError(f"ids must lie between 0 and {LARGEST_ID}")
    n_lanes, length = _lanes(len(ids))
    steps = np.zeros(n_lanes * length, np.int64)
    steps[: len(ids)] = ids
    steps = np.ascontiguousarray(steps.reshape(n_lanes, length).T)
    alphabet = int(ids.max()) + 1
    model, lanes = _Model(alphabet, reads=False), _Lanes(n_lanes)
    written: list[tuple[np.ndarray, np.ndarray]] = []
    before = last = np.zeros(n_lanes, np.int64)
    for now in steps:
        model.predict(before, last)
        missed = now != model.first
        outcome = missed.astype(np.int64) + (missed & (now != model.second))
        at = model.context + outcome
        start = model.bounds[at]
        size = (model.bounds[at + 1] - start) << model.bits
        start <<= model.bits
        escaped = np.flatnonzero(outcome == 2)
        said = now[escaped]
        share, first = size[escaped] >> model.bits, model.ends[said]
        start[escaped] += share * first
        size[escaped] = share * (model.ends[said + 1] - first)
        for settled, base in lanes.narrow(lanes.span >> model.total_bits, start, size):
            written.append((settled, (base >> U(48)).astype(np.uint16)))
        model.learn(now, outcome, said)
        before, last = last, now
    written += [(np.arange(n_lanes), words) for words in closing_words(lanes.low)]
    places, words = (np.concatenate(x) for x in zip(*written, strict=True))
    words = words[np.argsort(places.astype(np.uint16) if n_lanes < 1 << 16 else places, kind="stable")]
    sizes = np.bincount(places, minlength=n_lanes).astype("<u4")
    head = HEADER.pack(MARK, len(ids), n_lanes, alphabet, len(words), zlib.crc32(ids))
    return head + sizes.tobytes() + words.astype("<u2").tobytes()


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block; raises ValueError where the block is damaged."""
    mark, n_ids, n_lanes, alphabet, n_words, checksum = HEADER.unpack_from(block.ljust(HEADER.size, b"\0"))
    if mark != MARK or len(block) != HEADER.size + 4 * n_lanes + 2 * n_words:
        raise ValueError("not a block of token ids")
    if not n_ids:
        return np.empty(0, np.int32)
    length = _lanes(n_ids)[1]
    sizes = np.frombuffer(block, "<u4", n_lanes, HEADER.size).astype(np.int64)
    # A lane looks one word beyond its own end; what stands there does not matter.
    words = np.zeros(n_words + 8 * length, np.uint64)
    words[:n_words] = np.frombuffer(block, "<u2", n_words, HEADER.size + 4 * n_lanes)
    at = np.cumsum(sizes) - sizes
    model, lanes, code = _Model(alphabet, reads=True), _Lanes(n_lanes), np.zeros(n_lanes, np.uint64)
    for _ in range(4):
        code = (code << SHIFT) | words[at]
        at += 1
    steps = np.empty((length, n_lanes), np.int64)
    before = last = np.zeros(n_lanes, np.int64)
    for now in steps:
        model.predict(before, last)
        part = lanes.span >> model.total_bits
        value = np.minimum((code - lanes.low) // part, (U(1) << model.total_bits) - U(1)).view(np.int64)
        coarse = value >> model.bits
        outcome = (coarse >= model.bounds[model.context + 1]).astype(np.int64) + (coarse >= model.bounds[model.context + 2])
        where = model.context + outcome
        start = model.bounds[where]
        size = (model.bounds[where + 1] - start) << model.bits
        start <<= model.bits
        np.copyto(now, model.second)
        np.copyto(now, model.first, where=outcome == 0)
        escaped = np.flatnonzero(outcome == 2)
        share = size[escaped] >> model.bits
        # Both are below 2**32, where a division of floats finds the whole part exactly.
        said = model.at[((value[escaped] - start[escaped]) / share).astype(np.int64)].astype(np.int64)
        now[escaped] = said
        first = model.ends[said]
        start[escaped] += share * first
        size[escaped] = share * (model.ends[said + 1] - first)
        for settled, _ in lanes.narrow(part, start, size):
            place = at[settled]
            code[settled] = (code[settled] << SHIFT) | words[place]
            at[settled] = place + 1
        model.learn(now, outcome, said)
        before, last = last, now
    ids = steps.T.astype("<i4").ravel()[:n_ids]
    if zlib.crc32(ids) != checksum:
        raise ValueError("the block's checksum does not match its ids")
    return ids
