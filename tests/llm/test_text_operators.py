"""Operators on texts against brute force on small, odd tables: nulls, empty texts, ties, repeated rows, clashing names."""

import os

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from turnstile.llm import archive, bytebpe, language, lines, packing, passages, substrings

# Invented texts.
LONG = " ".join(f"w{i * i % 1009}x{i % 7}" for i in range(400))
ODD = [(1, LONG), (2, "new start " + LONG[300:1500] + " new end"), (3, None), (4, ""), (5, LONG), (5, LONG), (None, LONG[:700]), (6, "é" * 260), (7, "a"), (8, "lead " + LONG[37:])]


def docs(spark, rows=ODD):
    return spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, body int, start string")


def test_repeated_strings_match_brute_force(spark):
    got = {(r.doc_id, bytes(r.kept)) for r in substrings.remove_repeated(docs(spark), least=100).collect()}
    seen, expected = {}, set()
    for i, text in sorted(ODD, key=lambda r: (r[0] is not None, r[0])):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if seen.setdefault(data[at : at + 100], (i, at)) != (i, at):
                gone[at : at + 100] = b"\1" * 100
        expected.add((i, bytes(b for b, g in zip(data, gone) if not g)))
    assert got == expected


def test_common_prefixes_on_random_bytes():
    rng = np.random.default_rng(3)
    data = rng.integers(97, 99, 3000).astype(np.uint8)
    for least in (1, 5, 12):
        found = substrings.common_prefix_classes(np.append(data, np.zeros(least, np.uint8)), least)[: len(data) - least]
        names = {}
        for at, kind in enumerate(found.tolist()):
            assert names.setdefault(data[at : at + least].tobytes(), kind) == kind
        assert len(set(names.values())) == len(names)


def test_surroundings_that_share_a_string_are_compared():
    """Around one seed, with common bytes on the left, on the right, on both sides, or too few."""
    rng, least = np.random.default_rng(3), 30
    seed = b"0123456789"
    for _ in range(200):
        rows = []
        for _ in range(6):
            left, right = (bytes(rng.choice([97, 98], int(n), p=[0.95, 0.05]).astype(np.uint8)) for n in rng.integers(0, 21, 2))
            rows.append({"bytes": left + seed + right, "inside": len(left)})
        kept = substrings.may_share(rows, least)
        for i, a in enumerate(rows):
            for b in rows[i + 1 :]:
                strings = [{(r["inside"] - s, r["bytes"][s : s + least]) for s in range(len(r["bytes"]) - least + 1)} for r in (a, b)]
                if strings[0] & strings[1]:
                    assert any(r is a for r in kept) and any(r is b for r in kept)


def test_lines_of_repeated_runs_go(spark):
    rows = [(1, "a\nb\n\nc\nd"), (2, "x\na\n b \nc\ny"), (3, None), (4, "a\nb"), (5, ""), (2, "x\na\n b \nc\ny"), (None, "q\nr\ns\nq\nr\ns")]
    got = lines.dedup_lines(docs(spark, rows).withColumnRenamed("start", "lines")).collect()
    assert sorted((r.doc_id or 0, r.text, r.lines_removed) for r in got if r.text is not None) == [
        (0, "q\nr\ns", 3), (1, "a\nb\n\nc\nd", 0), (2, "x\ny", 3), (2, "x\ny", 3), (4, "a\nb", 0), (5, "", 0),
    ]


def test_passages_with_small_changes_are_found(spark):
    words = LONG.split()
    changed = words[100:200]
    changed[50] = "other"
    rows = [(1, LONG), (2, "own words first " + " ".join(changed) + " and then some"), (3, " ".join(f"u{i}" for i in range(300))), (4, None), (5, " ".join(words[:30])), (1, LONG)]
    found = passages.near_duplicate_passages(docs(spark, rows))
    assert {(r.doc_id, r.source_id) for r in found.collect()} == {(2, 1)}
    left = {r.doc_id: r.text for r in passages.without_passages(docs(spark, rows), found).collect()}
    assert left[2].split()[:3] == ["own", "words", "first"] and len(left[2].split()) < 12
    assert left[1] == LONG and left[3] == rows[2][1] and left[4] is None


def test_passages_are_found_though_earlier_documents_have_fragments(spark):
    rng = np.random.default_rng(5)

    def own(n):
        return [f"v{k}" for k in rng.integers(0, 10**9, n)]

    rows, expected = [], set()
    for k in range(0, 400, 10):
        passage = own(50)
        rows += [(k, " ".join(own(30) + passage[:44] + own(30))), (k + 1, " ".join(own(30) + passage[6:] + own(30)))]
        rows += [(k + 2 + i, " ".join(own(30) + passage + own(30))) for i in range(2)]
        expected.add((k + 3, k + 2))
    found = passages.near_duplicate_passages(docs(spark, rows))
    assert expected <= {(r.doc_id, r.source_id) for r in found.collect()}


def test_repeating_text_gives_few_signatures():
    hashes = passages.WordHashes()
    text, seed, _ = passages.signatures([hashes.shingles("the same five words again " * 4000)], 46)
    assert len(text) < 20_000 and len(set(seed.tolist())) <= 75


def test_passages_at_the_end_of_very_long_texts_are_signed():
    shingles = np.random.default_rng(2).integers(1, 2**63, 4_400_000).astype(np.uint64)
    for end in (4_400_000, passages.PART + 20):
        text, seed, at = passages.signatures([shingles, shingles[end - 46 : end]], 46)
        shared = np.isin(seed[text == 0], seed[text == 1])
        assert shared.any() and (at[text == 0][shared] >= end - 46).all()


@pytest.mark.parametrize("counts", [{1: 5}, {2048: 3, 1: 1}, {1500: 10_000, 500: 7000, 48: 20_000}, {683: 9000, 1024: 9000, 341: 9000}, {}])
def test_packing_plan_places_every_piece_once(counts):
    histogram = np.zeros(2049, np.int64)
    for n, k in counts.items():
        histogram[n] = k
    placed = np.zeros(2049, np.int64)
    used = packing.plan(histogram)
    for pattern, times in used.items():
        assert sum(n * k for n, k in pattern) <= 2048
        for n, k in pattern:
            placed[n] += k * times
    assert (placed == histogram).all()
    assert sum(used.values()) <= 1.01 * sum(packing._best_fit(histogram).values())


def test_packed_rows_leave_no_gap(spark):
    rows = [(i % 50, i * 37 % 100 + 1, "x") for i in range(500)] + [(1, None, "x"), (2, 0, "x"), (3, 101, "x")]
    df = spark.createDataFrame(rows, "doc_id long, length long, offset string")
    got = packing.pack(df, ["doc_id", "length"], "length", 100).collect()
    assert len(got) == len(rows) and sum(r.sequence_id is None for r in got) == 3
    ends = {}
    for r in sorted((r for r in got if r.sequence_id is not None), key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 100


def test_byte_pairs_survive_edits():
    parts = [bytes([b]) for b in range(256)] + [b"ab", b"bc", b"abc", b"aa", b"aaa", b" a", b" ab", b"cab", b"bca"]
    known = bytebpe.Vocabulary({p: i for i, p in enumerate(parts)})
    rng = np.random.default_rng(1)
    for _ in range(200):
        data = bytes(rng.choice(list(b"abc "), 30).tolist())
        text = bytebpe.Encoded(known, data[:20])
        text.append(data[20:])
        assert text.ids() == bytebpe.Encoded(known, data).ids() and b"".join(text.tokens()) == data
        assert known.tokens(data) == text.tokens()
        a, b = sorted(rng.integers(0, 30, 2).tolist())
        text.replace(a, b, b"cabba")
        assert text.tokens() == bytebpe.Encoded(known, data[:a] + b"cabba" + data[b:]).tokens()


def test_token_ids_equal_tiktoken_and_decode_to_the_text(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(ranks, "rb") as f:
        known = tiktoken.Encoding("own", pat_str=bytebpe.PIECES.pattern, mergeable_ranks=bytebpe.read_ranks(f.read()), special_tokens={})
    texts = [None, "", " ", "a  b\n\n c\t", "it's 12½ naïve 日本語 🙂", "x" * 500 + " " + "ab" * 40, "nul\0 byte", "end <|endoftext|> ", LONG]
    rows = [(i, texts[i % len(texts)]) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    ids = df.select("doc_id", bytebpe.encode(spark, F.col("text"), ranks).alias("ids"))
    got = ids.select("doc_id", "ids", bytebpe.decode(spark, F.col("ids"), ranks).alias("data")).collect()
    assert {r.doc_id: (r.ids, bytes(r.data)) for r in got} == {i: (known.encode_ordinary(t or ""), (t or "").encode()) for i, t in rows}


def test_language_model_keeps_one_table_and_predicts_every_row(spark):
    model = language.Model({"en": {"the": 50, "thing": 20, "once": 1}, "de": {"der": 50, "nicht": 20}})
    at, table = model.words
    assert sorted(at) == ["der", "nicht", "the", "thing"] and table.shape == (4, 2)
    rows = spark.createDataFrame([(1, "the thing"), (2, "der, nicht"), (3, None), (4, "12 34")], "id int, text string")
    found = rows.select("id", language.predict(rows, "text", model).alias("f")).select("id", "f.lang").collect()
    assert sorted(map(tuple, found)) == [(1, "en"), (2, "de"), (3, "und"), (4, "und")]


def test_language_of_words_seen_and_unseen():
    model = language.Model({"en": {"the": 50, "thing": 20, "with": 20}, "de": {"der": 50, "nicht": 20, "schule": 20}})
    scorer = language.Scorer(model)
    assert scorer.predict("The things within")[0] == "en"
    assert scorer.predict("Schulen nichts")[0] == "de"
    assert scorer.predict("12 ½ !?") == scorer.predict(None) == scorer.predict("") == ("und", 0.0)


def test_archives_give_back_every_page(spark, tmp_path):
    rows = [(3, "http://a.example/ {x}", "same"), (1, None, "same"), (2, "u", None), (4, "v", ""), (5, "w", "é\r\n\r\n"), (5, "w", "é\r\n\r\n")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = archive.read_archives(archive.write_archives(df, str(tmp_path / "warc"), "page_id", "url", "html")).collect()
    assert sorted((int(r.id), r.record_type, r.refers_to, r.payload_bytes) for r in got) == [
        (1, "response", None, 4), (2, "response", None, 0), (3, "revisit", "1", 4), (4, "revisit", "2", 0), (5, "response", None, 6), (5, "response", None, 6),
    ]
    assert {bytes(r.payload).decode() for r in got if r.payload is not None} == {"same", "", "é\r\n\r\n"}


def test_empty_tables(spark, tmp_path):
    none = docs(spark, [])
    assert lines.dedup_lines(none).count() == 0
    assert substrings.remove_repeated(none).count() == 0
    assert passages.near_duplicate_passages(none).count() == 0
    assert language.fit(none, "text", "start").languages == []
    assert packing.pack(none.selectExpr("doc_id", "doc_id length"), ["doc_id"], "length", 10).count() == 0
    assert archive.read_archives(archive.write_archives(none, str(tmp_path), "doc_id", "start", "text")).count() == 0
