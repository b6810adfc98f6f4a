"""Jobs over a folder of tables: each reads a whole table and returns an operator's full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm import archive, bytebpe, chat, language, lines, manifest, packing, passages, pivots, prefixes, simhash, substrings, vptree
from turnstile.llm.streams import digests_in_order
from turnstile.session import new_scratch_dir, settle

SEQUENCE = 2048


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_file(name: str) -> str:
    """A vocabulary's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces of at most 2048 tokens, each with its sequence and its place there."""
    docs = table(spark, folder, "documents")
    pieces = packing.token_pieces(docs, "doc_id", "text", vocabulary_file("byte_bpe_50k.tiktoken"), SEQUENCE)
    pieces = settle(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces")
    return packing.pack(pieces, ["doc_id", "piece"], "length", SEQUENCE)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from four fifths of the labelled documents; the rest is held out."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang", held_out)
    model = language.fit(docs.where("not held_out"), "text", "lang")
    found = docs.select("doc_id", "held_out", language.predict(docs, "text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count, and digests of its token ids and of the bytes they decode to."""
    ranks = vocabulary_file("byte_bpe_50k.tiktoken")
    docs = table(spark, folder, "documents")
    ids = docs.select("doc_id", bytebpe.encode(spark, F.col("text"), ranks).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(bytebpe.decode(spark, F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines of three-line runs that stand earlier in the corpus."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return lines.dedup_lines(docs)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint over three-word shingles and its near-duplicate group (two bits)."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    groups = simhash.simhash_components(docs, words_per_shingle=3, radius=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 100-byte strings that start earlier in the corpus, as counts and a digest."""
    found = substrings.remove_repeated(table(spark, folder, "documents"), least=100)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["b"] - r["a"])
    return found.select(
        "doc_id",
        (F.length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector, by inner product."""
    vectors = table(spark, folder, "embeddings")
    found = vptree.nearest(vectors, "vec_id", "embedding", F.col("id") % 20 == 0, k=20, factor=3.0)
    return found.withColumnRenamed("id", "vec_id")


def top_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 highest integer scores for every fiftieth vector, components scaled by 256 and rounded down."""
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * 256).cast("double"))
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = table(spark, folder, "embeddings").where(~odd).select("vec_id", scaled.alias("scaled"))
    found = pivots.exact_top_scores(vectors, "vec_id", "scaled", F.col("id") % 50 == 0, k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of 50 words or more that an earlier document has too, up to small changes."""
    return passages.near_duplicate_passages(table(spark, folder, "documents"), least_words=50, similarity=0.8)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from archives that hold all pages: size, digest, and which page it repeats."""
    archives = archive.write_archives(table(spark, folder, "pages"), new_scratch_dir(spark, "warc"), "page_id", "url", "html")
    return archive.read_archives(archives).select(
        F.expr("try_cast(id as bigint)").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def verified_rows(docs: DataFrame) -> DataFrame:
    """Every document's place in a manifest, and whether the copy whose lengths are ``found_n_chars`` still matches it."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    now = manifest.row_digest("doc_id", "source", "lang", "found_n_chars", "text")
    proven = manifest.manifest(docs.withColumn("found", now), columns, "doc_id", "lang", keep=["found"])
    return proven.select(
        "doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")).alias("proof_sha256"),
        manifest.folded(F.col("found"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Every conversation formatted for training and read back: counts, and digests of its turns and of what is learned."""
    pieces = chat.format_chats(conversations).withColumn("back", chat.read_chat("formatted", "loss"))
    said = F.transform("back.turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    found = pieces.select(
        "conv_id", "piece", F.array_join(said, "").alias("turns"), F.array_join("back.learned", "").alias("learned"),
        F.size("back.turns").alias("n_turns"), F.char_length("formatted").alias("formatted_chars"),
    ).withColumn("loss_chars", F.char_length("learned"))
    found = digests_in_order(found, "conv_id", ["piece"], ["turns", "learned"], ["n_turns", "loss_chars", "formatted_chars"])
    return found.select(
        "conv_id", "n_turns", F.col("turns").alias("turns_sha256"), "loss_chars", F.col("learned").alias("loss_sha256"), "formatted_chars"
    )


def shared_beginnings(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations ``ids``, with what training on it once saves."""
    return prefixes.prefix_tree(turns, ids).withColumnRenamed("ends", "ends_sha256")
