"""Queries that run each operator on the full tables in a data directory, using production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.llm.corpus import read_corpus_table
from pulseloom.llm.exact_duplicates import find_exact_duplicates
from pulseloom.llm.filter_audit import audit_filters, standard_filters
from pulseloom.llm.labelled import in_fold
from pulseloom.llm.mixing import cycling_weights, mix_sources
from pulseloom.llm.near_duplicates import find_near_duplicates
from pulseloom.llm.packing import pack_documents
from pulseloom.llm.quality import MIN_SCORE, score_quality
from pulseloom.llm.secret_scan import RULES, scan_secrets
from pulseloom.llm.simhash import fingerprint_to_hex, find_similar
from pulseloom.llm.token_counts import (
    count_prefix_tokens,
    longest_prefix_within,
    total_tokens,
)
from pulseloom.llm.top_k import quantise, search_top_k
from pulseloom.llm.toxicity import DEFAULT_THRESHOLD, score_toxicity
from pulseloom.llm.whitening import whiten_embeddings

# (held-out fold, number of folds) per classifier. The fold is excluded from training and reserved for evaluation.
HELD_OUT_FOLDS = {"toxic": (2, 4), "quality": (0, 5)}


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (as ``label``) from the labels table, excluding the held-out fold."""
    labels = read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )
    return labels.filter(~in_fold(*HELD_OUT_FOLDS[label_col]))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents (edit similarity >= 0.8) and flag the one to keep in each cluster."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's finding count per rule, a digest of the rule spans, and all spans as kind:start:end.

    Rule spans cover the full match, so the span of an assignment starts at the key name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column | str) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    return scan_secrets(
        read_corpus_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(rule.kind)).cast("long").alias(f"n_{rule.kind}")
            for rule in RULES
        ),
        F.sha2(format_spans(filter_by_kind(*(rule.kind for rule in RULES))), 256).alias(
            "base_sha256"
        ),
        format_spans("findings").alias("spans"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, max_tokens: int = 512
) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds ``max_tokens``, and how many characters fit."""
    return count_prefix_tokens(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        total_tokens().alias("n_tokens"),
        (total_tokens() > max_tokens).alias("over_limit"),
        longest_prefix_within(max_tokens).alias("chars_within_limit"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and classify it with both the default and the per-language threshold."""
    scored = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        read_training_labels(spark, data_dir, "toxic"),
    )
    return scored.select(
        *_prediction_columns("toxic", DEFAULT_THRESHOLD),
        F.col("threshold").alias("lang_threshold"),
        "flagged",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's contribution to a corpus-sized data mixture with source weights 1, 2, 3, 1, ..."""
    return mix_sources(
        read_corpus_table(spark, data_dir, "documents"), cycling_weights()
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical copy, duplicate group size and normalised text digest."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def top_matches(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top-k other vectors by inner product for each vector whose id is divisible by ``query_every``."""
    vectors = quantise(read_corpus_table(spark, data_dir, "embeddings"))
    return search_top_k(vectors.filter(F.col("vec_id") % query_every == 0), vectors, k)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    scored = score_quality(
        read_corpus_table(spark, data_dir, "documents"),
        read_training_labels(spark, data_dir, "quality"),
    )
    return scored.select(*_prediction_columns("quality", MIN_SCORE))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and token id checksum."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents kept, removed and lost by the five standard filters, per language, filter order and step."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return audit_filters(docs, labels, standard_filters())


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component (edges: Hamming distance <= 3)."""
    components = find_similar(read_corpus_table(spark, data_dir, "documents"))
    return components.withColumn("fingerprint", fingerprint_to_hex("fingerprint"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whitened coordinates and fit statistics, with one row per vector for each of the top 16 components."""
    whitened = whiten_embeddings(read_corpus_table(spark, data_dir, "embeddings"))
    return whitened.select(
        "*", F.posexplode("whitened").alias("place", "coordinate")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        "deviation",
        F.col("coordinate").alias("whitened"),
        F.get("explained", "place").alias("explained"),
        "identity_error",
    )


def _prediction_columns(label_col: str, threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        in_fold(*HELD_OUT_FOLDS[label_col]).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
