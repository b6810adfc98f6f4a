"""Fingerprints and groups against plain counting and comparing all pairs."""

import numpy as np
import pytest
import xxhash

from turnstile.llm.simhash import close_groups, fingerprint, simhash_components

# Invented texts: copies, near copies, case and white-space variants, empty and null ones.
BASE = " ".join(f"word{i % 97} of{i % 13}" for i in range(300))
TEXTS = [BASE, BASE.upper(), BASE + " tail", "a b", "A\tb ", "", None, " \n", "é É", "x", BASE, BASE.replace("word5 ", "w ")]


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values, radius):
    names = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= radius:
                    names[i] = names[j] = min(names[i], names[j])
    return names


@pytest.mark.parametrize("text", TEXTS)
def test_fingerprint_is_a_majority_of_shingle_bits(text):
    assert fingerprint(text, 3) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_bit_planes_find_the_links_of_all_pairs(radius):
    rng = np.random.default_rng(radius)
    seeds = rng.integers(0, 2**63, 12, dtype=np.uint64)
    groups = []
    for size in (2, 64, 65, 300):
        flips = [sum(1 << int(b) for b in set(rng.integers(0, 64, rng.integers(0, 5)))) for _ in range(size)]
        groups.append(np.unique(seeds[rng.integers(0, 12, size)] ^ np.array(flips, np.uint64)))
    for group in groups:
        got = {int(v): int(v) for v in group}
        for a, b in close_groups([group], radius):
            got |= dict(zip((a.view(np.uint64)).tolist(), b.view(np.uint64).tolist()))
        expected = plain_components([int(v) for v in group], radius)
        assert [got[int(v)] for v in group] == [int(group[k]) for k in expected]


def test_groups_match_all_pairs(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, "a b", "x"), (None, BASE, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = simhash_components(df, radius=2).collect()
    assert len(got) == len(rows)
    names = plain_components([plain_fingerprint(t) for t in TEXTS], 2)
    assert {(r.doc_id, r.component_id) for r in got} == {(i, n) for i, n in enumerate(names)} | {(None, 0)}


def test_empty_table(spark):
    assert simhash_components(spark.createDataFrame([], "doc_id long, text string")).collect() == []
