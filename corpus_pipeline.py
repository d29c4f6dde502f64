"""Build packed training sequences from raw documents: quality filtering, exact and near dedup, mixing and packing.

Each stage takes a session, the previous stage's output and the data directory. Its result is checkpointed
to the cluster's shared storage and read back, so losing an executor does not recompute completed stages.

Every stage handles long texts without truncation, returns no rows for empty input, and accepts extra
columns of any name.
"""

from pyspark.sql import DataFrame, SparkSession

from pulseloom.llm.corpus import read_corpus_table
from pulseloom.llm.exact_duplicates import drop_exact_duplicates
from pulseloom.llm.mixing import cycling_weights, resample_sources
from pulseloom.llm.near_duplicates import drop_near_duplicates
from pulseloom.llm.packing import pack_documents
from pulseloom.llm.quality import drop_low_quality
from pulseloom.llm.queries import read_training_labels
from pulseloom.runtime import scratch_path
from pulseloom.sources.files import escape_glob


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier.

    Each row is scored on its own text, with null treated as empty. Without training labels, all rows are kept.
    """
    return drop_low_quality(docs, read_training_labels(spark, sf_dir, "quality"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the lowest id per text and one row per id.

    Null text is treated as empty. Rows with a null id are kept.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each cluster of near-duplicates.

    Texts with no words form a single cluster. Rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to the weights 1, 2, 3, 1, ..., with the null source last.

    Rows are dropped or repeated up to three times. Null text has zero weight, and rows that share an id
    are kept or dropped together.
    """
    return resample_sources(docs, cycling_weights())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including repeats, into 2048-token sequences. Null or empty text counts as one token."""
    return pack_documents(docs)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mix", mix_to_weights),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Extra columns pass through until packing; empty input gives empty output."""
    scratch_dir = scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(escape_glob(f"{scratch_dir}/{name}"))
    return docs
