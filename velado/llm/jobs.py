"""Ready-made jobs over a folder of Parquet tables.

Each takes a session and the folder that holds ``documents.parquet``,
``embeddings.parquet``, ``benchmark.parquet``, ``labels.parquet`` and
``conversations.parquet``, and works on whole tables. Tokenizer files are read
from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velado.llm import benchmark_leaks, byte_bpe, chat, languages, toxicity
from velado.llm.near_duplicates import near_duplicates
from velado.llm.repair import repair_conversations
from velado.llm.repeated_lines import drop_repeated_lines
from velado.llm.repeats import remove_repeats
from velado.llm.shards import pack_shards
from velado.llm.similar_vectors import similar_vectors
from velado.llm.staging import use_text_batches
from velado.llm.token_counts import token_count

SHARDS = 40
TOKEN_LIMIT = 2_048


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_text_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out() -> Column:
    """One document in five, by its id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into shards of nearly equal bytes, tokens and rows; equal texts stay together."""
    return pack_shards(_table(spark, folder, "documents"), SHARDS).select(
        F.col("id").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings of one label whose cosine reaches 0.93."""
    return similar_vectors(_table(spark, folder, "embeddings"), 0.93).withColumnRenamed("id", "vec_id")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether they exceed the context of a model."""
    docs = _table(spark, folder, "documents")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_count(docs, _tokenizer_file("word_bpe_49k.json")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from four fifths of the labels; the rest is held out to test it."""
    docs = _table(spark, folder, "documents")
    scorer = toxicity.train(docs, _table(spark, folder, "labels").where(~_held_out()))
    scored = docs.select("doc_id", _held_out().alias("held_out"), toxicity.toxicity_of(F.col("text"), scorer).alias("found"))
    return scored.select(
        "doc_id",
        "held_out",
        "found.score",
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
        F.slice("found.evidence", 1, 3).alias("evidence"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share at least 80 % of their four-word shingles."""
    found = near_duplicates(_table(spark, folder, "documents"), shingle_words=4, percent=80)
    return found.withColumnRenamed("id", "doc_id")


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Format conversations for training and report what reading them back gives.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``. Lengths are in
    code points; the hashes are SHA-256 of all turns (role and text, each with a
    line feed) and of all text that the model learns to write.
    """
    records = chat.gather_turns(rows)
    pieces = chat.format_turns(chat.canonical_turns(records))
    formatted = records.select("conv_id", pieces.alias("pieces")).select(
        "conv_id",
        F.array_join("pieces.text", "").alias("formatted"),
        chat.unescape(F.array_join(F.filter("pieces", lambda p: p["loss"])["text"], "")).alias("learned"),
    )
    read = formatted.withColumn("turns", chat.read_turns(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document with a multilingual byte-level BPE vocabulary, decode it again, and digest both."""
    shared = byte_bpe.vocabulary(spark, _tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoded = _table(spark, folder, "documents").select("doc_id", byte_bpe.encode(F.col("text"), shared).alias("ids"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("ids"), shared), 256).alias("decoded_sha256"),
    )


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, each with the item and its most similar window."""
    leaks = benchmark_leaks.benchmark_leaks(F.col("text"), _table(spark, folder, "benchmark"))
    found = _table(spark, folder, "documents").select("doc_id", F.explode(leaks).alias("leak"))
    return found.select("doc_id", "leak.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from four fifths of them; the rest is held out to test it."""
    docs = _table(spark, folder, "documents")
    model = languages.train(docs.where(~_held_out()))
    found = docs.select("doc_id", _held_out().alias("held_out"), languages.language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.accepted")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat 20 words in a row from earlier text, and a digest of the words that stay."""
    return remove_repeats(_table(spark, folder, "documents"), window=20).select(
        "doc.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document that at least five documents share, and a digest of the text without them."""
    return drop_repeated_lines(_table(spark, folder, "documents"), least_length=40, least_documents=5).select(
        "doc.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")
    )


def repaired_conversations(rows: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation, with a digest of its turns after the repair."""
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repair_conversations(rows).select(
        "conv_id",
        "gaps",
        "blank",
        "duplicate",
        "truncated",
        "illegal",
        "cost",
        "audit",
        F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"),
    )
