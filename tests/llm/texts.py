"""Helpers for building small test corpora. All text, including the low-quality samples, is synthetic."""

import re
from collections.abc import Iterable, Sequence
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.llm import circles, signature_buckets

SYLLABLES = "ka lo mi ne su ta ri po ve du bé zü".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score label size count row name kept keep_id class_id group_size target taken copies ticket threshold "
    "piece start length offset sequence_id findings prefix_tokens position content vector rank block _lane "
    "fingerprint component_id parent cell part mask words digest first_id n deviation whitened group bundle"
).split()

# Text fragments that exercise tokenizer edge cases.
FRAGMENTS = [
    *[" ", " ", "  ", "\n", "\t", "\r\n", "\xa0", " ", "\x85", "\x1c", "\x00"],
    *[
        "'",
        "'ll",
        "'re",
        "'s",
        "l",
        "e",
        "the",
        "ing",
        "A",
        "aaaa",
        "12",
        ".",
        ",",
        "!?",
        "-",
    ],
    *["<|endoftext|>", "<|", "é", "ß", "×", "́", "жук", "日本", "😀"],
]

# Known secret formats: (type, regex, capture group, minimum length).
SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def words(rng: Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(rng: Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def generate_chained_texts(rng: Random, n_texts: int) -> list[str]:
    """Generate two-line texts that share a line with each neighbor, followed by near duplicates of the first 30."""
    lines = [generate_text(rng, 30) for _ in range(n_texts)]
    texts = [f"{lines[n - 1]}\n{lines[n]}" for n in range(n_texts)]
    return texts + [f"{text} {generate_text(rng, 3)}" for text in texts[:30]]


def track_tile_text_counts(monkeypatch) -> list[int]:
    """Return a list that records the number of text replicas across all tiles for each near-duplicate search."""
    deal_tiles, row_counts = circles.deal_tiles, []

    def deal_tiles_spy(members, block_bytes):
        row_counts.append((tiles_df := deal_tiles(members, block_bytes)).count())
        return tiles_df

    monkeypatch.setattr(circles, "deal_tiles", deal_tiles_spy)
    return row_counts


def generate_near_duplicates_with_outlier(n_duplicates: int) -> list[str]:
    """Generate near duplicates of one text, plus an outlier that shares many signatures but is too dissimilar to match.

    The outlier is the longest text, so a duplicate is the bucket representative and the duplicates form one cluster.
    """
    original = words(Random(13), 100)
    duplicates = [[*original, f"copy{n}"] for n in range(n_duplicates)]
    return [
        " ".join(tokens)
        for tokens in (*duplicates, [*original[20:], *original[:20], "outsider"])
    ]


def track_bucket_join_rows(monkeypatch) -> list[int]:
    """Return a list that records the input row count of each join during bucket merging."""
    attach, row_counts = signature_buckets.attach, []

    def attach_spy(df, *args, **kwargs):
        row_counts.append(df.count())
        return attach(df, *args, **kwargs)

    monkeypatch.setattr(signature_buckets, "attach", attach_spy)
    return row_counts


def generate_quality_labeled_texts(n_texts, seed=1):
    """Yield (doc_id, text, label) rows, corrupting every fourth text in one of three ways."""
    rng = Random(seed)
    corruptions = [
        lambda tokens: [tokens[0]] * len(tokens),
        lambda tokens: [f"{word.upper()}!!" for word in tokens],
        " | ".join,
    ]
    for doc_id in range(n_texts):
        tokens = words(rng, rng.randint(30, 200))
        yield doc_id, " ".join(
            tokens if doc_id % 4 else rng.choice(corruptions)(tokens)
        ), int(doc_id % 4 > 0)


def find_known_secrets(text, whole_matches=False):
    """Return sorted (start, priority, end, secret_type) tuples for secrets matching a known pattern."""
    return sorted(
        (
            match.start(0 if whole_matches else group),
            priority,
            match.end(group),
            secret_type,
        )
        for priority, (secret_type, pattern, group, min_length) in enumerate(
            SECRET_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )


def reference_connected_components(
    n_nodes: int, edges: Iterable[Sequence[int]]
) -> list[int]:
    """Return the smallest node ID in each node's connected component. Node IDs start at 0."""
    components = np.arange(n_nodes)
    for src, dst in edges:
        if components[src] != components[dst]:
            components[components == max(components[src], components[dst])] = min(
                components[src], components[dst]
            )
    return components.tolist()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a three-partition DataFrame from (doc_id, text[, lang[, source]]) rows, with extra conflicting columns."""
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def labels(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
    )
