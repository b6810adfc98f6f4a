"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before kept. All but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm import jobs, language, lines, packing, passages, simhash
from turnstile.session import settle


def _with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs`` and the length of the new text."""
    return changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for every row (``_row``), in the order of ids, null ids last."""
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    return settle(ordered.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def in_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language can be told; only those without a letter go, labelled or not."""
    model = language.fit(docs, "text", "lang")
    if not model.languages:  # no row has a label to learn from
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.predict(docs, "text", model)
    return docs.withColumn("_found", found).where(F.col("_found.lang") != language.UNKNOWN).select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines of three-line runs that stand earlier in the corpus."""
    return _with_text(docs, lines.dedup_lines(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of smallest id of each near-duplicate group, one row even if ids repeat."""
    rows = _numbered(docs)
    groups = simhash.simhash_components(rows, "_row", words_per_shingle=3, radius=2)
    return rows.join(groups.where("_row = component_id").select("_row"), "_row", "left_semi").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages of 50 words or more that an earlier document has too."""
    rows = _numbered(docs)
    found = settle(passages.near_duplicate_passages(rows, "_row"), "passages")
    return _with_text(docs, passages.without_passages(rows, found, "_row"))


def in_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize what is left and place it in sequences of 2048 tokens.

    Each row is a piece of a text with its token ids (little-endian, 32 bits
    each), its sequence and its place there. A null or empty text is the end
    token alone.
    """
    pieces = packing.token_pieces(docs, "doc_id", "text", jobs.vocabulary_file("byte_bpe_50k.tiktoken"), jobs.SEQUENCE)
    return packing.pack(settle(pieces, "pieces"), ["doc_id", "piece"], "length", jobs.SEQUENCE)


STAGES = [
    ("language", in_known_language),
    ("lines", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("passages", without_repeated_passages),
    ("packing", in_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, each written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
