"""Near-duplicate passages against brute force: every repeated run of 50 words is found, and nothing that isn't similar."""

import numpy as np
import pytest

from turnstile.llm import passages, seeds

WIDTH = 50


def texts():
    """Invented texts: fragments and variants of passages come before the passages themselves."""
    rng = np.random.default_rng(7)

    def new(n):
        return [f"w{x}" for x in rng.integers(0, 10**8, n)]

    shared = [new(60) for _ in range(6)]
    rows = [shared[0][:44] + new(30), new(20) + shared[0][10:] + new(5)]
    # One template whose fields differ, more often than a block of comparisons holds.
    rows += [[w if k % 4 else f"field{doc}x{k}" for k, w in enumerate(shared[1])] + new(9) for doc in range(30)]
    rows += [new(int(rng.integers(0, 60))) + shared[k] + new(int(rng.integers(0, 60))) + shared[(k + 1) % 6][:55] for k in range(6) for _ in range(2)]
    rows += [[], new(49), rows[-1], rows[-1] + rows[-1]]
    return [(k, " ".join(words)) for k, words in enumerate(rows)] + [(None, None), (99, None), (98, " ".join(shared[2]).upper())]


def repeated_words(rows):
    """(doc, word) of every run of 50 words that a smaller id has too."""
    seen, found = {}, set()
    for doc, text in sorted((r for r in rows if r[1]), key=lambda r: r[0]):
        words = text.lower().split()
        for at in range(len(words) - WIDTH + 1):
            if seen.setdefault(tuple(words[at : at + WIDTH]), doc) != doc:
                found |= {(doc, k) for k in range(at, at + WIDTH)}
    return found


@pytest.mark.parametrize("together", [2, 4096])
def test_every_repeated_run_is_found(spark, monkeypatch, together):
    monkeypatch.setattr(passages, "TOGETHER", together)
    rows = texts()
    found = passages.near_duplicate_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    by_id, covered = dict(rows), set()
    for r in found:
        assert r.source_id < r.doc_id
        before, passage = by_id[r.doc_id][: r.start].split(), by_id[r.doc_id][r.start : r.end].lower().split()
        covered |= {(r.doc_id, k) for k in range(len(before), len(before) + len(passage))}
        other = by_id[r.source_id].lower().split()
        shingles = {tuple(other[k : k + 5]) for k in range(len(other))}
        own = [tuple(passage[k : k + 5]) for k in range(len(passage) - 4)]
        assert sum(s in shingles for s in own) >= 0.8 * len(own)
    assert repeated_words(rows) <= covered


def test_places_that_occur_once_take_no_disk(spark, monkeypatch):
    written = []
    monkeypatch.setattr(seeds, "settle", lambda df, label: written.append(df.count()) or df)
    places = spark.createDataFrame([(1, 10), (2, 20), (1, 30), (3, 40)], "seed long, at int")
    assert sorted(r.at for r in seeds.repeated(places, "places").collect()) == [10, 30]
    assert written == [2]
