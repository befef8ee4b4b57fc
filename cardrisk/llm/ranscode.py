"""A static range asymmetric numeral system for token ids, on many interleaved lanes at once.

Frequent ids take few bits.  A table scales the ids' counts to a total of
2**18.  Neighbouring ids go to neighbouring lanes, each with a 64-bit state of
its own, so NumPy codes thousands of ids per step.  States that would overflow
shed 32 bits into one shared stream, in the order in which decoding needs them.
"""

from __future__ import annotations

import numpy as np

SCALE = 18
LANES = 2048
_LOW = np.uint64(1 << 31)
_BITS, _MASK, _WORD = np.uint64(SCALE), np.uint64((1 << SCALE) - 1), np.uint64(32)


class FrequencyTable:
    """Shares of the ids that occur, scaled so that each has at least one slot."""

    def __init__(self, ids: np.ndarray, shares: np.ndarray):
        self.ids, self.shares = ids.astype(np.int64), shares.astype(np.uint64)
        self.starts = np.concatenate([[0], np.cumsum(self.shares)[:-1]]).astype(np.uint64)

    @classmethod
    def of(cls, values: np.ndarray) -> FrequencyTable:
        ids, counts = np.unique(values, return_counts=True)
        if len(ids) > 1 << SCALE:
            raise ValueError(f"more than {1 << SCALE} different ids")
        if not len(ids):
            return cls(ids, counts)
        shares = 1 + counts * ((1 << SCALE) - len(ids)) // counts.sum()
        shares[np.argmax(counts)] += (1 << SCALE) - shares.sum()
        return cls(ids, shares)

    def encode(self, values: np.ndarray) -> tuple[bytes, bytes]:
        """Final states of the lanes, and the shared stream."""
        place = np.zeros(int(self.ids.max(initial=0)) + 1, np.int64)
        place[self.ids] = np.arange(len(self.ids))
        place = place[values]
        states = np.full(min(LANES, len(values)), _LOW)
        shed = []
        for lo in range((len(values) - 1) // LANES * LANES, -1, -LANES) if len(values) else ():
            at = place[lo : lo + LANES]
            share, x = self.shares[at], states[: len(at)]
            full = x >= share << np.uint64(63 - SCALE)
            shed.append(x[full].astype("<u4")[::-1])
            x = np.where(full, x >> _WORD, x)
            states[: len(at)] = (x // share << _BITS) + x % share + self.starts[at]
        return states.astype("<u8").tobytes(), np.concatenate(shed)[::-1].tobytes() if shed else b""

    def decode(self, states: bytes, stream: bytes, count: int) -> np.ndarray:
        """The ``count`` ids that ``encode`` was given."""
        x, words, read = np.frombuffer(states, "<u8").astype(np.uint64), np.frombuffer(stream, "<u4"), 0
        slots = np.repeat(np.arange(len(self.ids)), self.shares.astype(np.int64))
        out = np.empty(count, np.int64)
        for lo in range(0, count, LANES):
            y = x[: min(LANES, count - lo)]
            slot = y & _MASK
            at = slots[slot]
            y = self.shares[at] * (y >> _BITS) + slot - self.starts[at]
            short = y < _LOW
            n = int(short.sum())
            y[short] = y[short] << _WORD | words[read : read + n]
            read += n
            x[: len(y)] = y
            out[lo : lo + LANES] = at
        return self.ids[out]
