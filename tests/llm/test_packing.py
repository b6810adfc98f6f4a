"""Packing of token pieces: the ids of another tokenizer library, and plans close to the least number of sequences."""

import os
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
from tokenizers import Tokenizer

from turnstile.llm import packing

# Invented texts.
TEXTS = [(1, "Hello  world's <|endoftext|> \n\n 12345 é"), (2, None), (3, ""), (4, "word " * 5000), (4, " " * 3000 + "x"), (None, "ß漢字\0")]


def test_pieces_hold_the_ids_of_the_vocabulary_in_json(spark):
    folder = os.environ["TOKENIZER_DIR"]
    df = spark.createDataFrame([(i, t, 7) for i, t in TEXTS], "doc long, body string, ids int")
    found = defaultdict(list)
    for r in packing.token_pieces(df, "doc", "body", f"{folder}/byte_bpe_50k.tiktoken", capacity=100).collect():
        found[r.doc].append((r.piece, r.start, r.length, np.frombuffer(r.ids, "<u4").tolist()))
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    expected = defaultdict(list)
    for doc, text in TEXTS:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        start = 0
        for piece, end in enumerate(range((len(ids) - 1) % 100 + 1, len(ids) + 1, 100)):
            expected[doc].append((piece, start, end - start, ids[start:end]))
            start = end
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in expected.items()}


def test_awkward_lengths_need_few_sequences_at_every_size():
    """Best fit alone takes 22 % more."""
    for scale in (1, 10):
        counts = np.zeros(2049, np.int64)
        counts[[1034, 532, 522, 492]] = np.array([1620, 1620, 1620, 3240]) * scale
        used = packing.plan(counts)
        placed = Counter()
        for pattern, times in used.items():
            assert sum(n * k for n, k in pattern) <= 2048
            placed.update({n: k * times for n, k in pattern})
        assert placed == {int(n): int(counts[n]) for n in np.flatnonzero(counts)}
        assert sum(used.values()) <= 2450 * scale


def fewest(lengths, capacity):
    """The least number of sequences, by trying all ways to fill the next one with the longest piece left."""
    if not lengths:
        return 0
    first, rest = lengths[0], lengths[1:]
    best = len(lengths)
    for k in range(len(rest) + 1):
        for chosen in set(combinations_with_replacement(rest, k)) if k < 4 else ():
            left = Counter(rest)
            left.subtract(chosen)
            if first + sum(chosen) <= capacity and min(left.values(), default=0) >= 0:
                best = min(best, 1 + fewest(tuple(sorted(left.elements(), reverse=True)), capacity))
    return best


def test_small_plans_are_within_one_sequence_of_the_least():
    rng = np.random.default_rng(1)
    for _ in range(20):
        lengths = tuple(sorted(rng.integers(3, 13, 7).tolist(), reverse=True))
        counts = np.bincount(lengths, minlength=13)
        assert sum(packing.plan(counts).values()) <= fewest(lengths, 12) + 1


def test_rows_keep_columns_with_clashing_names_and_leave_no_gap(spark):
    rows = [(k % 5, n, "kept") for k, n in enumerate([3, 5, 5, 7, 10, None, 0, 11, 1, 1, 2])]
    got = packing.pack(spark.createDataFrame(rows, "_bucket int, _length int, _rank string"), ["_bucket"], "_length", 10).collect()
    assert sorted((r._bucket, r._length or -1, r._rank) for r in got) == sorted((a, b or -1, c) for a, b, c in rows)
    places = defaultdict(list)
    for r in got:
        assert (r.sequence_id is None) == (r._length in (None, 0, 11))
        if r.sequence_id is not None:
            places[r.sequence_id].append((r.offset, r._length))
    for placed in places.values():
        placed.sort()
        assert [o for o, _ in placed] == [sum(n for _, n in placed[:k]) for k in range(len(placed))] and sum(n for _, n in placed) <= 10
    assert len(places) == 4
