"""Each operator applied to a whole `documents` table with production parameters.

Every function takes the session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import divergence, mixing, piece_codec, quality, simhash, token_store, toxicity
from shelfwise.llm.digest_index import DigestIndex
from shelfwise.llm.labelled import held_out
from shelfwise.llm.staging import bound_batches
from shelfwise.session import new_work_dir
from shelfwise.sources.tables import read_table

SOURCE_WEIGHTS = [1, 2, 3]


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """A vocabulary file in `tokenizer_dir`, by default the folder TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def hex_bits(fingerprint: Column) -> Column:
    """A signed 64-bit number as 16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def new_digest_index(spark: SparkSession) -> DigestIndex:
    """An empty digest index under a fresh name."""
    name = new_work_dir(spark, "digest_index").rsplit("/", 1)[-1].replace("-", "_")
    return DigestIndex(spark, name, int(spark.conf.get("spark.sql.shuffle.partitions")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed by source weight: words taken of each."""
    mix = mixing.mix_sources(documents(spark, tables_dir), SOURCE_WEIGHTS)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies", "first_at")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate class of every document."""
    found = simhash.near_duplicates(documents(spark, tables_dir))
    return found.select("doc_id", hex_bits(F.col("fingerprint")).alias("fingerprint"), F.col("component").alias("component_id"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    found = new_digest_index(spark).add(documents(spark, tables_dir))
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return found.select("doc_id", "keep_id", "group_size", "kept", digest)


def stored_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of all documents written to a store and fetched from it again."""
    folder = new_work_dir(spark, "token-store")
    token_store.write_tokens(documents(spark, tables_dir), folder, tokenizer_file("byte_bpe_50k.json", tokenizer_dir), end_id=0)
    stored = token_store.read_tokens(spark, folder)
    return stored.select(
        F.col("key").alias("doc_id"), "start", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def piece_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of all documents, and whether decoding them restores the text."""
    return encoded_pieces(documents(spark, tables_dir), tokenizer_dir).select("doc_id", "pieces", "n_pieces", "restored")


def encoded_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """`docs` with `pieces` (SentencePiece ids), `n_pieces` and `restored`, whether decoding
    gives the text again; columns of these names are replaced."""
    bound_batches(docs.sparkSession)
    model = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    encoded = docs.withColumn("pieces", piece_codec.encode_pieces(F.col("text"), model))
    return encoded.withColumns({"restored": F.col("pieces.restored"), "pieces": F.col("pieces.pieces"), "n_pieces": F.size("pieces.pieces")})


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, with the sentences that cause it."""
    docs = documents(spark, tables_dir)
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "offending")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document."""
    docs = documents(spark, tables_dir)
    model = quality.train(docs, read_table(spark, tables_dir, "labels"))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which."""
    return divergence.audit_sources(documents(spark, tables_dir))
