"""Slow, plain versions of the text operators, for comparison."""

import hashlib
import re
from collections import defaultdict

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACED = re.compile("[^\x20\x09-\x0D]+")
ALNUM = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha(data) -> str:
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def near_duplicates(docs: dict[int, str | None], n: int = 5) -> dict[int, tuple[int, int]]:
    """Number of shingles and lowest linked id, from all pairs that share a shingle."""
    sets = {}
    for i, text in docs.items():
        words = SPACED.findall((text or "").translate(ASCII_LOWER))
        sets[i] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} or ({tuple(words)} if words else set())
    holders = defaultdict(list)
    for i, shingles in sets.items():
        for s in shingles:
            holders[s].append(i)
    common = defaultdict(int)
    for ids in holders.values():
        for a in range(len(ids)):
            for b in range(a):
                common[ids[a], ids[b]] += 1
    parent = {i: i for i in docs}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for (a, b), both in common.items():
        if 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in docs}


def remove_repeats(docs: dict[int, str | None], n: int = 50) -> dict[int, tuple[int, int, str]]:
    """Words, removed words and digest of the rest."""
    first, out = {}, {}
    words = {i: SPACED.findall(t or "") for i, t in docs.items()}
    for i in sorted(docs):
        for k in range(len(words[i]) - n + 1):
            first.setdefault(tuple(words[i][k : k + n]), i)
    for i, own in words.items():
        gone = set()
        for k in range(len(own) - n + 1):
            if first[tuple(own[k : k + n])] < i:
                gone.update(range(k, k + n))
        out[i] = (len(own), len(gone), sha(" ".join(w for k, w in enumerate(own) if k not in gone)))
    return out


def find_leaks(docs: dict[int, str | None], items: list[tuple], n: int = 10) -> dict[int, tuple[int, int, list[str]]]:
    """Words, hit words and items."""
    wanted = defaultdict(set)
    for item, text in items:
        words = ALNUM.findall((text or "").translate(ASCII_LOWER))
        size = min(n, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            wanted[tuple(words[k : k + size])].add(str(item))
    sizes, out = {len(w) for w in wanted}, {}
    for i, text in docs.items():
        words = ALNUM.findall((text or "").translate(ASCII_LOWER))
        hit, found = set(), set()
        for size in sizes:
            for k in range(len(words) - size + 1):
                if names := wanted.get(tuple(words[k : k + size])):
                    hit.update(range(k, k + size))
                    found |= names
        out[i] = (len(words), len(hit), sorted(found))
    return out
