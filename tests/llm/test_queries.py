"""Tests for the named corpus queries on full tables, against reference SQL or a direct computation."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from pulseloom.llm import queries
from tests.building import collect_sorted_rows
from tests.comparing import assert_same_rows, get_reference_sql
from tests.llm.texts import documents, find_known_secrets


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    return {row["doc_id"]: row["text"] or "" for row in table.to_pylist()}


@pytest.mark.parametrize(
    "query",
    [queries.exact_duplicates, queries.top_matches, queries.filter_interactions],
)
def test_query_matches_reference_sql(spark, data_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "labels"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        assert_same_rows(
            query(spark, data_dir),
            connection.sql(get_reference_sql(query)).to_arrow_table(),
        )


def test_secret_findings(spark, data_dir, texts):
    rows = collect_sorted_rows(queries.secret_findings(spark, data_dir))
    for (_, *counts, digest, spans), text in zip(rows, texts.values(), strict=True):
        expected = [
            f"{kind}:{start}:{end}"
            for start, _, end, kind in find_known_secrets(text, whole_matches=True)
        ]
        assert counts == [
            sum(span.startswith(kind) for span in expected)
            for kind in ("assign", "access", "hex")
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span and not span.startswith("entropy")
        ] == expected


def test_assignment_span_covers_full_match(spark, tmp_path):
    # These credentials are fake test data.
    text = "😀 Token = '" + "a" * 24 + "' passwd=short AKIA" + "A" * 16
    documents(spark, [(1, text)]).write.parquet(str(tmp_path / "documents.parquet"))
    spans = "assign:2:35,hex:11:35,access:50:70"
    digest = hashlib.sha256(spans.encode()).hexdigest()
    assert collect_sorted_rows(queries.secret_findings(spark, str(tmp_path))) == [
        (1, 1, 1, 1, digest, spans)
    ]


def test_token_counts(spark, data_dir, texts, encode):
    for (_, *counts, prefix_len), text in zip(
        collect_sorted_rows(queries.token_counts(spark, data_dir)),
        texts.values(),
        strict=True,
    ):
        n_tokens = len(encode(text))
        assert counts == [len(text.encode()), n_tokens, n_tokens > 512]
        assert prefix_len == len(text) or len(encode(text[:prefix_len])) <= 512 < len(
            encode(text[: prefix_len + 1])
        )


def test_packed_sequences(spark, data_dir, texts, encode):
    token_ids = {
        doc_id: np.array([*encode(text), 0], "<u4") for doc_id, text in texts.items()
    }
    pieces = queries.packed_sequences(spark, data_dir).toPandas()
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length].tobytes()
        )
    assert pieces["length"].sum() == sum(map(len, token_ids.values()))
    assert pieces["sequence_id"].nunique() <= 1.01 * pieces["length"].sum() / 2048


@pytest.mark.parametrize(
    ("query", "label", "fold", "n_folds"),
    [
        (queries.toxicity_scores, "toxic", 2, 4),
        (queries.quality_scores, "quality", 0, 5),
    ],
)
def test_classifier_recall_on_held_out_fold(
    spark, data_root, query, label, fold, n_folds
):
    scored = query(spark, str(data_root / "sf0.1")).toPandas()
    assert scored["held_out"].tolist() == [
        zlib.crc32(str(doc_id).encode()) % n_folds == fold
        for doc_id in scored["doc_id"]
    ]
    held_out = scored[scored["held_out"]].merge(
        pq.read_table(data_root / "sf0.1" / "labels.parquet").to_pandas()
    )
    recalls = (held_out["predicted"] == held_out[label]).groupby(held_out[label]).mean()
    assert recalls.min() > 0.85 and recalls.mean() > 0.93


@pytest.mark.parametrize(
    ("label", "fold", "n_folds"), [("toxic", 2, 4), ("quality", 0, 5)]
)
def test_training_labels_exclude_held_out_fold(spark, data_dir, label, fold, n_folds):
    ids = collect_sorted_rows(
        queries.read_training_labels(spark, data_dir, label), "doc_id"
    )
    assert {zlib.crc32(str(doc_id).encode()) % n_folds for (doc_id,) in ids} == set(
        range(n_folds)
    ) - {fold}
