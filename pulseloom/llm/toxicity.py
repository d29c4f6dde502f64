"""Score documents for toxicity with a convolutional classifier and flag them using per-language thresholds.

A size-bounded network is trained on a bounded sample and broadcast, so scoring doesn't shuffle text.
Model quality varies by language, so scores aren't comparable across languages. Each language therefore
gets the threshold that best separates its labelled documents outside the training sample.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.llm.arrays import slice_batches_by_bytes
from pulseloom.llm.corpus import map_batches, select_texts
from pulseloom.llm.labelled import SampleLimits, sample_labelled, clean_labels
from pulseloom.llm.text_cnn import TextCnn, TrainingConfig
from pulseloom.operators.frames import keep_latest
from pulseloom.operators.hot_keys import attach
from pulseloom.runtime import materialize

DEFAULT_THRESHOLD = 0.3

DEFAULT_SAMPLE_LIMITS = SampleLimits(
    max_rows=8000, max_bytes=20 << 20, positive_boost=3.0
)

# Hold out one in N labelled documents from training, so that even a small corpus has calibration data.
_HOLDOUT_ONE_IN = 8
_THRESHOLD_STEPS = 100


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_limits: SampleLimits = DEFAULT_SAMPLE_LIMITS,
    training_config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``score`` (0 to 1), the language's ``threshold`` and ``flagged`` per document.

    ``labels`` provides a ``label`` of 1 or 0 for a subset of documents. Scores depend only on the text, which
    is never truncated. Each input row produces one output row, including duplicates and rows with a null id.
    Null and empty texts are scored as an unknown word, and a null language is treated as its own group. With
    no labelled documents, every score is 0.5. Other columns are ignored regardless of name, and empty input
    produces an empty result.
    """
    spark = docs.sparkSession
    train_labels = labels.filter(
        F.pmod(F.xxhash64(F.lit("reserve"), "doc_id"), _HOLDOUT_ONE_IN) > 0
    )
    examples = (
        sample_labelled(docs, train_labels, sample_limits).toArrow().sort_by("doc_id")
    )
    scored = materialize(apply_network(docs, TextCnn.fit(examples, training_config)))

    train_ids = F.broadcast(spark.createDataFrame(examples.select(["doc_id"])))
    holdout = scored.join(
        clean_labels(labels).join(train_ids, "doc_id", "left_anti"), "doc_id"
    )
    join_key = F.struct("lang").alias("language")
    thresholds = materialize(
        calibrate_thresholds(holdout).select(join_key, "threshold")
    )
    return (
        attach(
            scored.select("*", join_key),
            thresholds,
            ["language"],
            spread_by=["doc_id"],
            how="left",
        )
        .fillna({"threshold": DEFAULT_THRESHOLD})
        .select(
            "doc_id",
            "lang",
            "score",
            "threshold",
            (F.col("score") >= F.col("threshold")).alias("flagged"),
        )
    )


def apply_network(docs: DataFrame, network: TextCnn) -> DataFrame:
    """Score each document's text with the network, returning ``doc_id``, ``lang`` and ``score``."""
    weights = docs.sparkSession.sparkContext.broadcast(tuple(network))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches):
            scores = TextCnn(*weights.value).score(batch["text"])
            yield batch.drop_columns("text").append_column("score", pa.array(scores))

    return map_batches(
        select_texts(docs, "lang"),
        score_batches,
        "doc_id long, lang string, score double",
    )


def calibrate_thresholds(
    labelled_scores: DataFrame, min_examples: int = 5
) -> DataFrame:
    """Return the ``threshold`` with the best ``f1`` for each ``lang``, given rows of ``score`` and ``label``.

    Thresholds are searched in steps of 0.01, and ties go to the one closest to the default. Languages with
    fewer than ``min_examples`` in either class are omitted. Rows are pre-aggregated into a histogram, so the
    search cost doesn't depend on a language's row count.
    """
    score_bin = F.least(
        F.floor(F.col("score") * _THRESHOLD_STEPS), F.lit(_THRESHOLD_STEPS - 1)
    )
    histogram = labelled_scores.groupBy("lang", score_bin.alias("step")).agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
    )
    is_flagged = F.col("step") >= F.col("cut")
    confusion_counts = (
        histogram.withColumn(
            "cut", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", "cut")
        .agg(
            *(F.sum(name).alias(name) for name in ("toxic", "clean")),
            *(
                F.sum(F.when(is_flagged, F.col(name)).otherwise(0)).alias(
                    f"{name}_flagged"
                )
                for name in ("toxic", "clean")
            ),
        )
        .filter(F.least("toxic", "clean") >= min_examples)
    )
    metrics = confusion_counts.select(
        "lang",
        (F.col("cut") / _THRESHOLD_STEPS).alias("threshold"),
        F.expr(
            "try_divide(2 * toxic_flagged, toxic + toxic_flagged + clean_flagged)"
        ).alias("f1"),
    ).withColumn("nearness", -F.abs(F.col("threshold") - DEFAULT_THRESHOLD))
    return keep_latest(metrics, ["lang"], ["f1", "nearness", "threshold"]).drop(
        "nearness"
    )
