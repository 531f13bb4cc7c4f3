"""The corpus pipeline: from raw documents to token ids.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage before it
kept. All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm import bpe, decontamination, near_dedup, pii, quality
from caseflow.llm.common import documents, small_batches, unused
from caseflow.session import run_dir
from caseflow.sources.tables import read_source


def accept_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labelled ones."""
    small_batches(spark)
    net = quality.train(docs, read_source(spark, tables_dir, "labels"))
    score = unused("quality", docs)
    return quality.with_quality(docs, net, score=score).where(F.col(score) >= quality.ACCEPT).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the least doc_id."""
    small_batches(spark)
    return near_dedup.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    small_batches(spark)
    return decontamination.without_leaks(docs, read_source(spark, tables_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with identifiers in their text replaced and ``n_chars`` counted anew."""
    small_batches(spark)
    masked = pii.mask(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each text, their number, and the digest of the text decoded from them."""
    small_batches(spark)
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    return (bpe.decode(bpe.encode(docs, ranks), ranks)
            .select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


STAGES = [
    ("quality", accept_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored and read again."""
    docs, root = documents(spark, tables_dir), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
