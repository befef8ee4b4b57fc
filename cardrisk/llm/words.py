"""Words, shingles and windows of many texts at once, as 64-bit hashes.

The functions take a block of texts as one byte buffer, so that NumPy works on
millions of bytes per call whether the texts are short or long.  A word's hash
comes from running sums of a polynomial over its bytes; a window's hash comes
from running sums over its words.  Equal sequences always get equal hashes, and
different ones collide with a probability near 2**-64.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Bytes of text to take at once where tasks share little memory: the arrays over a block take over a hundred times as much.
BLOCK = 1 << 19

_BASE = 0x9E3779B97F4A7C15 | 1
_SPAN = 0xD6E8FEB86659FD93 | 1
_TABLE = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=np.uint64)

#: Bytes that part words: space and the control characters from tab to carriage return.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII character but digits and lower-case letters.
NOT_ALNUM = bytes(b for b in range(0x80) if not (0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A))
LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base % 2**64, np.uint64)
    if n:
        steps[0] = 1
    return np.multiply.accumulate(steps)


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, extended when longer blocks come."""

    def __reduce__(self):  # the tables stay where they are when a task is shipped
        return _Powers, (self.base,)

    def __init__(self, base: int):
        self.base, self.inverse, self.up, self.down = base, pow(base, -1, 2**64), _powers(base, 1), _powers(1, 1)

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            # A little more than needed: blocks are of about equal size, and the tables stay in memory.
            n += n // 8
            self.up, self.down = _powers(self.base, n), _powers(self.inverse, n)
        return self.up, self.down


_BYTES, _WORDS = _Powers(_BASE), _Powers(_SPAN)


@dataclass
class Words:
    """The words of a block of texts: hashes and byte ranges, and where each text's words begin."""

    hashes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray  # of length texts + 1
    stems: np.ndarray | None = None  # hashes of the words' first bytes, if asked for

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text number of every word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def encode(texts, lower: bool = False) -> list[bytes]:
    """UTF-8 bytes of every text; null gives no bytes.  Lone surrogates survive as they are."""
    out = [t.encode("utf-8", "surrogatepass") if isinstance(t, str) else b"" for t in texts]
    return [t.translate(LOWER) for t in out] if lower else out


def split_words(texts: list[bytes], parting: bytes = SPACES, stem: int = 0) -> Words:
    """Find and hash the maximal runs of bytes that are not in ``parting``, and their first ``stem`` bytes if that is not 0."""
    gap = parting[:1]
    block = np.frombuffer(gap + gap.join(texts) + gap, np.uint8)
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=starts[1:])
    inside = np.ones(256, bool)
    inside[list(parting)] = False
    edge = np.flatnonzero(np.diff(inside[block].view(np.int8)))
    begin, end = edge[0::2] + 1, edge[1::2] + 1
    up, down = _BYTES.of(len(block))
    sums = np.zeros(len(block) + 1, np.uint64)
    np.cumsum(_TABLE[block] * up[: len(block)], out=sums[1:])

    def hashed(end):
        return mix((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64))

    stems = hashed(np.minimum(end, begin + stem)) if stem else None
    return Words(hashed(end), begin - 1, end - 1, np.searchsorted(begin - 1, starts), stems)


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every run of ``n`` neighbouring words, whatever text they belong to."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    up, down = _WORDS.of(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=sums[1:])
    return mix((sums[n:] - sums[:-n]) * down[: len(hashes) - n + 1] + np.uint64(n))


def spans(hashes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of word runs of any lengths, given by their first word and the one after their last."""
    up, down = _WORDS.of(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=sums[1:])
    return mix((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64))


def text_windows(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that lie within one text: their hashes and the position of their first word."""
    at = np.arange(max(0, len(words.hashes) - n + 1))
    last = np.repeat(words.first[1:], words.counts)[: len(at)]
    at = at[at + n <= last]
    return windows(words.hashes, n)[at], at


def whole_hash(words: Words, text: int) -> int:
    """The hash of a text's full word sequence, the stand-in for texts shorter than a window."""
    own = words.hashes[words.first[text] : words.first[text + 1]]
    return int(windows(own, len(own))[0])


def shingle_sets(texts: list[bytes], n: int, parting: bytes = SPACES) -> list[np.ndarray]:
    """Each text's sorted distinct ``n``-word shingles; a shorter text has its whole sequence as the only one."""
    words = split_words(texts, parting)
    hashes, at = text_windows(words, n)
    cut = np.searchsorted(at, words.first)
    return [
        np.unique(hashes[cut[i] : cut[i + 1]]) if count >= n
        else np.array([whole_hash(words, i)] if count else [], np.uint64)
        for i, count in enumerate(words.counts)
    ]
