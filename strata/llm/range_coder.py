"""An adaptive context-mixing range coder for token ids.

Each block of ids is coded on its own, from a fresh model, so any block can be
read without the others.  For every id the model makes one guess: the id that
last followed the two ids before (order 2), else the one before (order 1),
else the most persistent id so far (order 0).  Each order has adaptive
probabilities that the guess is right, by its record and by whether it would
guess the same; they are mixed with weights that learn as well.  A wrong guess
is followed by the id itself, under adaptive order-0 frequencies of id classes.

Blocks are coded side by side: one array operation takes the same step in all
of them.  The model computes in integers only, so that every machine decodes
what another one encoded.
"""

from __future__ import annotations

import math
import zlib

import numpy as np

LARGEST_ID = 65_535
BLOCK_IDS = 8_192
LEAST_BLOCK_IDS = 1_024
SIDE_BY_SIDE = 1_024

_SLOTS = 4_096
_ONE = 4_096  # probabilities are counted in 1/4096
# The span left after settling holds the three choices made for one id: 12, 18 and 8 bits.
_TOP, _LOW = np.uint64(1 << 48), np.uint64(1 << 40)
_WORD = np.uint64(16)
_REFRESH = 128

# Log odds in 1/256 for a probability, and back.
_STRETCH = np.array([round(256 * math.log((p + 0.5) / (_ONE - p - 0.5))) for p in range(_ONE)], dtype=np.int64)
_SQUASH = np.array([min(max(round(_ONE / (1 + math.exp(-x / 256))), 16), _ONE - 16) for x in range(-2047, 2048)],
                   dtype=np.int64)

# Classes of ids: eight ids each among the first 2048, then 256 each.
_FINE = 2_048
_CLASS_START = np.array([*range(0, _FINE, 8), *range(_FINE, LARGEST_ID + 1, 256)], dtype=np.int64)
_CLASS_SIZE = np.diff(np.append(_CLASS_START, LARGEST_ID + 1))
_CLASSES = 512  # with room to search in 16 groups of 32


def _class_of(ids: np.ndarray) -> np.ndarray:
    return np.where(ids < _FINE, ids >> 3, (_FINE >> 3) + ((ids - _FINE) >> 8))


class _Model:
    """What the coder knows after some ids, for ``lanes`` blocks at once.

    A guess is kept as four times its id plus its record, from 0 to 3; -4 stands for none.
    """

    def __init__(self, lanes: int):
        self.rows = np.arange(lanes)
        self.one, self.two = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.order0 = np.full(lanes, -4, np.int64)
        self.order1, self.order2 = np.full((2, lanes * _SLOTS), -4, np.int32)
        self.chance = np.full(3 * lanes * 8, _ONE // 4, np.int64)
        self.chance_at = (np.arange(3)[:, None] * lanes + self.rows) * 8
        self.weight = np.full((3, lanes), 24_000, np.int64)
        self.seen = np.zeros((lanes, _CLASSES), np.int64)
        self.step = 0
        self.refresh()

    def refresh(self) -> None:
        """Bring the class frequencies up to date."""
        usable = np.arange(_CLASSES) < len(_CLASS_START)
        self.sums = np.zeros((len(self.seen), _CLASSES + 1), np.int64)
        np.cumsum(self.seen * 16 + usable, axis=1, out=self.sums[:, 1:])

    def guess(self, lanes: int) -> tuple[np.ndarray, np.ndarray]:
        """The guessed id of each of the first ``lanes`` blocks, and the chance that it is right."""
        one, two, start = self.one[:lanes], self.two[:lanes], self.rows[:lanes] * _SLOTS
        mixed = one * 40_503
        self.at1 = start + ((mixed >> 4) & (_SLOTS - 1))
        self.at2 = start + (((mixed + two * 60_493) >> 3) & (_SLOTS - 1))
        self.kept = np.array([self.order0[:lanes], self.order1.take(self.at1), self.order2.take(self.at2)])
        self.ids = self.kept >> 2
        zero, first, second = self.ids
        pick = np.where(second >= 0, second, np.where(first >= 0, first, zero))
        # States 0 to 3 are records of orders that agree, 4 is another guess, 5 is none.
        state = np.where(self.ids == pick, self.kept & 3, 4 + (self.ids < 0))
        self.state = state + self.chance_at[:, :lanes]
        self.odd_chance = self.chance.take(self.state)
        self.odds = _STRETCH.take(self.odd_chance)
        total = (self.odds * self.weight[:, :lanes]).sum(axis=0) >> 16
        self.mixed = _SQUASH.take(total + 2047, mode="clip")
        return pick, self.mixed

    def learn(self, ids: np.ndarray, groups: np.ndarray, right: np.ndarray) -> None:
        """Take note of the ids, their classes and whether the guesses were right."""
        lanes, goal = len(ids), right * _ONE
        self.chance[self.state] = self.odd_chance + ((goal - self.odd_chance) >> 4)
        self.weight[:, :lanes] += (self.odds * ((goal - self.mixed) * 10) + 0x8000) >> 16
        # A guess is replaced when its record is used up.
        record, same = self.kept & 3, self.ids == ids
        kept = np.where(same, self.kept + (record < 3), np.where(record > 0, self.kept - 1, ids * 4))
        self.order0[:lanes], self.order1[self.at1], self.order2[self.at2] = kept
        self.seen[self.rows[:lanes], groups] += 1
        self.two[:lanes] = self.one[:lanes]
        self.one[:lanes] = ids
        self.step += 1
        if self.step % _REFRESH == 0 or self.step in (8, 32):
            self.refresh()


def _settle(low: np.ndarray, span: np.ndarray, lanes: np.ndarray, move) -> None:
    """Shift out the leading 16 bits of the first ``lanes`` while they are settled or the span is too small."""
    here, width = low[:len(lanes)], span[:len(lanes)]
    while len(lanes):
        settled = (here ^ (here + width)) < _TOP
        short = ~settled & (width < _LOW)
        if short.any():
            span[lanes[short]] = (~here[short] + np.uint64(1)) & (_LOW - np.uint64(1))
        lanes = lanes[settled | short]
        if len(lanes):
            move(lanes)
            here, width = low[lanes] << _WORD, span[lanes] << _WORD
            low[lanes], span[lanes] = here, width


def _narrow(low, span, lanes, start, size, total) -> None:
    part = span[lanes] // total.astype(np.uint64)
    low[lanes] += part * start.astype(np.uint64)
    span[lanes] = part * size.astype(np.uint64)


def encode_blocks(ids: np.ndarray) -> list[tuple[int, int, bytes]]:
    """Code ids from 0 to ``LARGEST_ID``: number of ids, their CRC-32 and the coded bytes of each block."""
    ids = np.asarray(ids, dtype=np.int64)
    if not len(ids):
        return []
    if ids.min() < 0 or ids.max() > LARGEST_ID:
        raise ValueError(f"ids must be from 0 to {LARGEST_ID}")
    # Short inputs get shorter blocks, so that there are still many to code side by side.
    length = min(BLOCK_IDS, max(LEAST_BLOCK_IDS, -(-len(ids) // SIDE_BY_SIDE)))
    lanes = -(-len(ids) // length)
    table = np.zeros((lanes, length), dtype=np.int64)
    table.ravel()[:len(ids)] = ids
    table, last = np.ascontiguousarray(table.T), len(ids) - (lanes - 1) * length
    groups, model, rows = _class_of(table), _Model(lanes), np.arange(lanes)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    out, written = np.zeros((lanes, 2 * length + 64), dtype=">u2"), np.zeros(lanes, np.int64)

    def put(who):
        out[who, written[who]] = low[who] >> np.uint64(48)
        written[who] += 1

    for step in range(length):
        active = lanes if step < last else lanes - 1
        if not active:
            break
        if written.max() + 8 > out.shape[1]:
            out = np.concatenate([out, np.zeros_like(out)], axis=1)
        now, every = table[step, :active], rows[:active]
        guess, chance = model.guess(active)
        right = guess == now
        _narrow(low, span, every, np.where(right, 0, chance), np.where(right, chance, _ONE - chance),
                np.full(active, _ONE))
        wrong = every[~right]
        if len(wrong):
            group = groups[step, wrong]
            start = model.sums[wrong, group]
            _narrow(low, span, wrong, start, model.sums[wrong, group + 1] - start, model.sums[wrong, -1])
            _narrow(low, span, wrong, now[wrong] - _CLASS_START[group], np.ones(len(wrong)), _CLASS_SIZE[group])
        _settle(low, span, every, put)
        model.learn(now, groups[step, :active], right)
    for _ in range(4):
        put(rows)
        low <<= _WORD
    raw = ids.astype("<u2").tobytes()
    return [(min(length, len(ids) - i * length), zlib.crc32(raw[2 * i * length:2 * (i + 1) * length]),
             out[i, :written[i]].tobytes()) for i in range(lanes)]


def decode_blocks(blocks: list[tuple[int, int, bytes]]) -> np.ndarray:
    """The ids of coded blocks, in order.  Raises ``ValueError`` if a checksum does not match."""
    if not blocks:
        return np.zeros(0, dtype=np.int64)
    order = sorted(range(len(blocks)), key=lambda i: -blocks[i][0])
    counts = np.array([blocks[i][0] for i in order])
    lanes, length = len(blocks), int(counts[0])
    words = np.zeros((lanes, max(len(b[2]) for b in blocks) // 2 + 8), dtype=np.uint64)
    for row, i in enumerate(order):
        data = np.frombuffer(blocks[i][2][:len(blocks[i][2]) // 2 * 2], dtype=">u2")
        words[row, :len(data)] = data
    model, rows = _Model(lanes), np.arange(lanes)
    low, span, read = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64), np.full(lanes, 4)
    code = (words[:, 0] << np.uint64(48)) | (words[:, 1] << np.uint64(32)) | (words[:, 2] << _WORD) | words[:, 3]
    table = np.zeros((length, lanes), dtype=np.int64)

    def take(who):
        # A damaged block may ask for more than there is; its checksum tells.
        code[who] = (code[who] << _WORD) | words[who, np.minimum(read[who], words.shape[1] - 1)]
        read[who] += 1

    def target(who, total):
        total = total.astype(np.uint64)
        part = np.maximum(span[who] // total, np.uint64(1))
        return np.minimum((code[who] - low[who]) // part, total - np.uint64(1)).astype(np.int64)

    for step in range(length):
        active = int(np.searchsorted(-counts, -step, "left"))
        every = rows[:active]
        guess, chance = model.guess(active)
        full = np.full(active, _ONE)
        right = target(every, full) < chance
        _narrow(low, span, every, np.where(right, 0, chance), np.where(right, chance, _ONE - chance), full)
        now, groups, wrong = guess.copy(), _class_of(guess), every[~right]
        if len(wrong):
            total = model.sums[wrong, -1]
            at = target(wrong, total)[:, None]
            coarse = (model.sums[wrong, 32:_CLASSES:32] <= at).sum(axis=1) * 32
            fine = model.sums[wrong[:, None], coarse[:, None] + np.arange(1, 32)]
            group = np.minimum(coarse + (fine <= at).sum(axis=1), len(_CLASS_START) - 1)
            start = model.sums[wrong, group]
            _narrow(low, span, wrong, start, model.sums[wrong, group + 1] - start, total)
            inner = target(wrong, _CLASS_SIZE[group])
            _narrow(low, span, wrong, inner, np.ones(len(wrong)), _CLASS_SIZE[group])
            now[wrong], groups[wrong] = _CLASS_START[group] + inner, group
        _settle(low, span, every, take)
        model.learn(now, groups, right)
        table[step, :active] = now
    found = [None] * lanes
    for row, i in enumerate(order):
        found[i] = table[:counts[row], row]
        if zlib.crc32(found[i].astype("<u2").tobytes()) != blocks[i][1]:
            raise ValueError(f"block {i} is damaged: its checksum does not match")
    return np.concatenate(found)
