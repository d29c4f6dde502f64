"""Helpers for reading corpus tables, processing texts in Arrow batches and filtering documents."""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulseloom.operators.frames import keep_latest
from pulseloom.runtime import broadcast_if_small, materialize
from pulseloom.sources.files import escape_glob

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` table with all its columns."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def select_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and any extra columns, replacing null texts with empty strings."""
    return docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
        *extra_columns,
    )


def select_texts_with_ids(docs: DataFrame) -> DataFrame:
    """Apply ``select_texts`` and drop null ids, for operators whose results reference other documents."""
    return select_texts(docs).filter(F.col("doc_id").isNotNull())


def select_finite_embeddings(embeddings: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` (as doubles), dropping null vectors and any with a null, NaN or infinity."""
    vectors = embeddings.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    return vectors.filter(F.forall("embedding", lambda x: F.abs(x) < math.inf))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` on rows containing full texts while limiting executor off-heap memory use.

    Each batch is buffered several times on its way to Python, so a small batch size is set unless the session
    already configures one. Workers are reused across tasks, so unused Arrow pool memory is released afterwards.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(_ARROW_BATCH_BYTES_KEY, _BATCH_BYTES)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is in ``excluded``. Texts are shuffled only if there are too many ids to broadcast."""
    ids = broadcast_if_small(materialize(excluded.select("doc_id").distinct()))
    return docs.join(ids, "doc_id", "left_anti").select(docs["*"])


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep the row whose text sorts last for each duplicated ``doc_id``. Other rows pass through unchanged."""
    duplicate_ids = materialize(
        docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    ids = broadcast_if_small(duplicate_ids)
    duplicates = docs.select("doc_id", "text", F.struct("*").alias("row")).join(
        ids, "doc_id", "left_semi"
    )
    deduplicated = keep_latest(duplicates, ["doc_id"], ["text"]).select("row.*")
    return deduplicated.unionByName(docs.join(ids, "doc_id", "left_anti"))
