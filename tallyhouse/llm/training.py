"""Sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import sanitize_text


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_examples`` ids, sampled deterministically by hash.

    Labels other than 0 and 1, null ids and ids with conflicting labels are unusable for training and are excluded.
    """
    valid_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = (
        valid_labels.select("doc_id", "label")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn("text", sanitize_text())
    )
