"""Reading corpus tables, fold rules and bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.sources.tables import read_source


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers a thousand at a time, as whole documents are long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus: ``doc_id, text`` and its descriptive columns."""
    small_batches(spark)
    return read_source(spark, tables_dir, "documents")


def unused(name: str, docs: DataFrame) -> str:
    """A column name starting with ``name`` that ``docs`` does not have, in upper or lower case."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold: crc32 of its id as text, modulo ``folds`` (null for a null id)."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, keep: Column, rows: int) -> list[tuple[str, int]]:
    """At most ``rows`` labelled texts for fitting a classifier, as (text, label).

    Labelled ids are ordered by a hash and the first ``rows`` taken, so the sample
    is the same on every run and does not depend on how the tables are stored.
    Only the ids are ordered; the texts are fetched with a join against those ids,
    whose number is bounded. Rows with a null id, text or label are not used, and
    an id with contradicting labels counts once, with the larger label.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & keep)
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    found = (docs.select("doc_id", "text").where(F.col("text").isNotNull())
             .join(F.broadcast(chosen), "doc_id")
             .groupBy("doc_id").agg(F.min("text").alias("text"), F.first("_label").alias("_label")))
    return [(r["text"], r["_label"]) for r in sorted(found.collect(), key=lambda r: r["doc_id"])]
