"""From raw documents to token ids: a corpus is cleaned and encoded in five stages.

Each stage takes ``(spark, docs, folder)`` and returns what it keeps of
``docs``; ``folder`` holds the tables ``labels.parquet`` and
``benchmark.parquet``. All but the last return the columns of ``docs``, whatever
their names; an empty table gives an empty one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velado.llm import benchmark_leaks, byte_bpe, toxicity
from velado.llm.near_duplicates import near_duplicates
from velado.llm.repeats import remove_repeats
from velado.llm.staging import staged, use_text_batches


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score 0.5 or more for toxicity.

    Null and empty texts are scored like any other; labels without a document, an id or a value teach nothing."""
    use_text_batches(spark)
    scorer = toxicity.train(docs, spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))
    return docs.where(toxicity.toxicity_of(F.col("text"), scorer)["score"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles.

    Documents without an id or without words stay. Rows that repeat an id are one document, so they stay or go together."""
    use_text_batches(spark)
    dropped = near_duplicates(docs).where("not kept").select(F.col("id").alias("doc_id"))
    return docs.join(dropped, "doc_id", "left_anti")


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 20 words or more that stand earlier in the corpus; documents with nothing left go.

    Null, empty and other texts without repeats stay as they are. Of a row that stands twice, the second one is cut."""
    use_text_batches(spark)
    cut = remove_repeats(docs).where("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("doc.text"))
    changed = F.when(F.col("n_removed") > 0, F.length("kept")).otherwise(F.col("doc.n_chars")).cast("bigint")
    own = {"text": text.alias("text"), "n_chars": changed.alias("n_chars")}
    return cut.select(*(own.get(c, F.col(f"doc.`{c}`")) for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item. Items without words are in no document, and null texts hold none."""
    use_text_batches(spark)
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return docs.where(F.size(benchmark_leaks.benchmark_leaks(F.col("text"), items)) == 0)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document: ``doc_id``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).

    Null and empty texts have no tokens; every row gives one row."""
    use_text_batches(spark)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = docs.select("doc_id", byte_bpe.encode(F.col("text"), byte_bpe.vocabulary(spark, path)).alias("ids"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``folder``; each result is written and read again."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
