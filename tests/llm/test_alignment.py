"""Token alignment against the two libraries and plain counting."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from cardrisk.llm import alignment
from cardrisk.llm.tokenfiles import _SPELLING
from tests.llm.conftest import documents

#: Invented text with odd white space, control characters and strings that look like special tokens.
PIECES = ["a", "b", " ", "  ", "\n", "\t", "é", "漢", "字", "　", "\xa0", "!", "'s", "1", "23", "<|endoftext|>", "<s>", "<0x41>", "\x1c", "🙂", "word", " The", ";\r\n", "\x00", "\x85", "x;\r  y"]


def plain(texts):
    """Each text's result, straight from its definition."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte = {chr(b): b for b in range(256)} | {chr(c): b for b, c in _SPELLING.items()}
    rows, counts = [], Counter()
    for text in texts:
        groups, links, data = [], [], f" {text}".encode()
        a = first.encode(f" {text}", add_special_tokens=False) if text else None
        b = second.encode(text) if text else []
        tokens_a = [(i, len(bytes(byte[c] for c in t))) for i, t in zip(a.ids, a.tokens)] if a else []
        spelled = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if text and b"".join(spelled) == data:
            end_b = 0
            left, current, end_a = iter(zip(b, spelled)), ([], []), 0
            for i, size in tokens_a:
                current[0].append(i)
                end_a += size
                while end_b < end_a:
                    j, token = next(left)
                    current[1].append(j)
                    end_b += len(token)
                if end_a == end_b:
                    groups.append(current)
                    current = ([], [])
            links = [(i, j) for ga, gb in groups for i in ga for j in gb]
        counts.update(set(links))
        rows.append((groups, links))
    highest = {}
    for (i, _), n in counts.items():
        highest[i] = max(highest.get(i, 0), n)
    write = lambda ids: ",".join(map(str, ids))
    return [(sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links), ";".join(f"{write(a)}|{write(b)}" for a, b in groups),
             sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links)) for groups, links in rows]


@pytest.mark.parametrize("records", [alignment.RUN_RECORDS, 300])
def test_links_match_plain_counting(spark, records):
    rng = random.Random(records)
    texts = [None, "", " ", "\n", "▁ changed", "same text twice", "same text twice", "a" * 5000]
    texts += ["".join(rng.choices(PIECES, k=rng.randrange(1, 60))) for _ in range(150)]
    files = alignment.read_vocabularies()
    done = alignment.count_links(alignment.align_texts(documents(spark, texts), files, buckets=3, run_records=records, frame_pairs=50), files)
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in done.collect()}
    assert [got[i] for i in range(len(texts))] == plain(texts)


def test_a_run_of_white_space_beyond_what_the_library_splits():
    aligner = alignment.Aligner(alignment.read_vocabularies())
    n_a, n_b, _, _, groups = aligner.align(["a" + " " * 1_500_000 + "b"])[0]
    assert n_a[0] > 1 and n_b[0] > 1 and groups[0]


def test_large_groups_count_every_link(monkeypatch):
    pair = alignment.TokenPair(alignment.read_vocabularies())
    words = [" aaaaaaaaaaaaaaaa漢漢字", " 1234567890", " unbelievably"]
    whole = alignment.align(pair, words)
    monkeypatch.setattr(alignment, "_LARGE_GROUP", 1)
    for a, b in zip(whole, alignment.align(pair, words)):
        assert np.array_equal(a, b)


def test_merged_runs_give_every_run_its_counts():
    rng = np.random.default_rng(4)
    runs = {r: np.unique(rng.integers(0, 400, 120)) for r in range(5)}
    docs = {r: rng.integers(1, 9, len(k)) for r, k in runs.items()}
    frames = {r: [alignment.pack(np.concatenate([np.diff(k[i : i + 7], prepend=0), docs[r][i : i + 7]])) for i in range(0, len(k), 7)] for r, k in runs.items()}
    told = {r: [] for r in runs}
    for r, part in alignment.merge_runs(frames, 20):
        told[r] += part.tolist()
    total = Counter()
    for r, keys in runs.items():
        total.update(dict(zip(keys.tolist(), docs[r].tolist())))
    best = {a: max(n for k, n in total.items() if k // 20 == a) for a in range(20)}
    assert told == {r: [2 * total[k] + (total[k] == best[k // 20]) for k in keys.tolist()] for r, keys in runs.items()}


def test_no_documents(spark):
    files = alignment.read_vocabularies()
    assert alignment.count_links(alignment.align_texts(documents(spark, ["x"]).where("false"), files), files).count() == 0
