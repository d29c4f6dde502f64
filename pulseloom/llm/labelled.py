"""Label cleaning, fold assignment and size-limited training samples for classifiers."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.llm.corpus import select_texts_with_ids


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` per ``doc_id``. Values other than 0 and 1 are ignored, and 1 takes precedence over 0."""
    valid_labels = labels.filter(
        F.col("label").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    return valid_labels.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))


@dataclass(frozen=True)
class SampleLimits:
    """Row and byte limits for a classifier's training sample. Texts are never truncated.

    positive_boost: how many times more likely a row with label 1 is to be sampled than a row with label 0.
    """

    max_rows: int
    max_bytes: int
    positive_boost: float = 1.0


def sample_labelled(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for a deterministic random sample.

    Sampling uses only ids and sizes, so only the sampled texts are shuffled.
    """
    texts = select_texts_with_ids(docs)
    sizes = texts.groupBy("doc_id").agg(F.max(F.octet_length("text")).alias("n_bytes"))
    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), "doc_id"), 11) / F.pow(
        limits.positive_boost, "label"
    )
    eligible = sizes.filter(F.col("n_bytes") <= limits.max_bytes).join(
        clean_labels(labels), "doc_id"
    )
    sampled = (
        eligible.withColumn("draw", sort_key)
        .orderBy("draw", "doc_id")
        .limit(limits.max_rows)
        .toArrow()
    )
    within_budget = sampled.filter(
        np.cumsum(sampled["n_bytes"].to_numpy(), dtype=np.int64) <= limits.max_bytes
    )
    sampled_labels = F.broadcast(
        docs.sparkSession.createDataFrame(within_budget.select(["doc_id", "label"]))
    )
    return (
        texts.join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
