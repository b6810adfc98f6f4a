"""Stages of the corpus pipeline on small tables with missing labels and missing or repeated ids."""

import base64
import os

import numpy as np

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, None, "x", len(t or "")) for i, t in rows], COLUMNS)


def text(name, n=80):
    """Invented words that no other name gives."""
    return " ".join(f"{name}{i * i % 1009}" for i in range(n))


def test_unlabelled_documents_stay_if_they_have_a_letter(spark):
    docs = documents(spark, [(1, "plain words"), (2, "слова"), (3, "12 + 3"), (4, None), (5, "")])
    assert sorted(r.doc_id for r in corpus_pipeline.in_known_language(spark, docs, "").collect()) == [1, 2]


def test_different_texts_stay_whatever_their_ids(spark):
    rows = [(None, text("a")), (None, text("b")), (7, text("c")), (7, text("d")), (8, text("d")), (None, text("d")), (9, text("e")), (9, text("e"))]
    kept = corpus_pipeline.one_of_each_group(spark, documents(spark, rows), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, text("a")), (0, text("b")), (7, text("c")), (7, text("d")), (9, text("e"))]


def test_passages_go_from_their_own_text_only(spark):
    shared = text("s")
    rows = [(1, shared), (2, text("a") + " " + shared), (2, text("b", 200)), (None, text("c")), (None, text("d") + " " + text("c"))]
    left = corpus_pipeline.without_repeated_passages(spark, documents(spark, rows), "").collect()
    assert sum(r.text == text("b", 200) for r in left) == 1
    assert sum(shared in r.text for r in left) == 1 and sum(text("c") in r.text for r in left) == 1
    assert all(r.n_chars == len(r.text) for r in left)


def test_texts_can_be_rebuilt_from_the_packed_pieces(spark, tmp_path):
    """The whole pipeline on texts that no stage removes, one of them longer than a sequence; an empty table gives none."""
    rows = [(1, text("a", 3000)), (2, text("b")), (3, "short words, two lines\n\nof text é")]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        token = {int(rank): base64.b64decode(t) for t, rank in map(bytes.split, f)}
    found = {}
    for r in corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "piece").collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and r.offset + r.length <= 2048
        found.setdefault(r.doc_id, []).extend(ids)
    assert all(ids[-1] == 0 for ids in found.values())
    assert {k: b"".join(map(token.get, ids[:-1])).decode() for k, ids in found.items()} == dict(rows)
    documents(spark, []).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
