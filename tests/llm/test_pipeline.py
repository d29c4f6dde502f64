"""Tests for each pipeline stage on a synthetic corpus with low-quality texts, duplicates and edge cases."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from pulseloom import runtime
from tests.building import collect_sorted_rows
from tests.llm.texts import (
    generate_chained_texts,
    generate_near_duplicates_with_outlier,
    track_bucket_join_rows,
    track_tile_text_counts,
    documents,
    generate_quality_labeled_texts,
    labels,
    generate_text,
)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a function that runs the pipeline on document and label rows and returns each stage's output."""

    def run_pipeline(doc_rows, label_rows):
        docs_df = documents(spark, doc_rows)
        docs_df.write.parquet(str(tmp_path / "documents.parquet"))
        labels(spark, label_rows).toDF("doc_id", "quality").write.parquet(
            str(tmp_path / "labels.parquet")
        )
        monkeypatch.setattr(corpus_pipeline, "scratch_path", lambda *_: str(tmp_path))
        packed_df = corpus_pipeline.run(spark, str(tmp_path))
        stage_dfs = [
            spark.read.parquet(str(tmp_path / name))
            for name, _ in corpus_pipeline.STAGES[:-1]
        ]
        assert all(df.columns == docs_df.columns for df in stage_dfs)
        return [*stage_dfs, packed_df]

    return run_pipeline


def test_each_stage_consumes_previous_stage_output(run, encode):
    labeled_rows = list(generate_quality_labeled_texts(200))
    texts = {doc_id: text for doc_id, text, _ in labeled_rows}
    texts |= {
        300: texts[1].replace(" ", "\n"),
        301: f"{texts[2]} more",
        None: generate_text(Random(2), 100),
    }
    rows = [
        (doc_id, text, None, ["a", "a", "a", "b", None][(doc_id or 0) % 5])
        for doc_id, text in texts.items()
    ]
    texts |= {400: None, 401: "", 402: generate_text(Random(3), 30_000)}
    rows += [rows[3], (400, None), (401, ""), (402, texts[402], None, "a")]
    *stage_dfs, packed_df = run(
        rows,
        [
            *((doc_id, label) for doc_id, _, label in labeled_rows),
            (400, 1),
            (401, 1),
            (402, 1),
        ],
    )
    high_quality, exact_deduped, near_deduped, mixed = (
        Counter(doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id"))
        for df in stage_dfs
    )

    assert high_quality == Counter(
        [
            *(doc_id for doc_id, _, label in labeled_rows if label),
            3,
            300,
            301,
            None,
            400,
            401,
            402,
        ]
    )
    assert high_quality - exact_deduped == Counter([3, 300, 401])
    assert exact_deduped - near_deduped == Counter([301])
    assert (
        set(mixed) <= set(near_deduped)
        and max(mixed.values()) == 3
        and min(mixed.values()) == 1
    )
    n_tokens = dict(
        collect_sorted_rows(
            packed_df.groupBy("doc_id").sum("length").toDF("doc_id", "n")
        )
    )
    assert n_tokens == {
        doc_id: n_copies * (len(encode(texts[doc_id])) + 1)
        for doc_id, n_copies in mixed.items()
    }


def test_empty_input_returns_no_rows(run):
    assert [df.count() for df in run([], [])] == [0] * 5


def test_near_dedup_does_not_replicate_texts_that_only_share_lines(
    spark, tmp_path, monkeypatch
):
    tile_text_counts = track_tile_text_counts(monkeypatch)
    texts = generate_chained_texts(Random(1), 1000)
    deduped_df = corpus_pipeline.remove_near_copies(
        spark, documents(spark, enumerate(texts)), str(tmp_path)
    )
    assert collect_sorted_rows(deduped_df, "doc_id") == [(n,) for n in range(1000)]
    assert sum(tile_text_counts) < len(texts) / 10


def test_near_dedup_does_not_explode_buckets_for_every_duplicate(
    spark, tmp_path, monkeypatch
):
    join_row_counts = track_bucket_join_rows(monkeypatch)
    texts = generate_near_duplicates_with_outlier(500)
    deduped_df = corpus_pipeline.remove_near_copies(
        spark, documents(spark, enumerate(texts)), str(tmp_path)
    )
    assert collect_sorted_rows(deduped_df, "doc_id") == [(0,), (500,)]
    assert 0 < max(join_row_counts) < len(texts)


def test_quality_filter_collects_model_but_not_term_weights(
    spark, tmp_path, monkeypatch
):
    labeled_rows = list(generate_quality_labeled_texts(2000))
    docs_df = documents(spark, [row[:2] for row in labeled_rows])
    label_rows = [(doc_id, label) for doc_id, _, label in labeled_rows]
    labels(spark, label_rows).toDF("doc_id", "quality").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    original_to_arrow = type(docs_df).toArrow
    collected_bytes = []

    def to_arrow_spy(df):
        collected_bytes.append((table := original_to_arrow(df)).nbytes)
        return table

    with monkeypatch.context() as patch:
        patch.setattr(type(docs_df), "toArrow", to_arrow_spy)
        filtered_df = corpus_pipeline.filter_quality(spark, docs_df, str(tmp_path))
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (doc_id,) for doc_id, label in label_rows if label
    ]
    assert 0 < sum(collected_bytes) < 1 << 20


@pytest.fixture
def wide_shuffles(spark):
    """Return a session with three shuffle partitions per core and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set(
        "spark.sql.shuffle.partitions", 3 * spark.sparkContext.defaultParallelism
    )
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def test_near_dedup_reads_small_results_in_one_task_wave(wide_shuffles, tmp_path):
    sc = wide_shuffles.sparkContext
    docs_df = documents(
        wide_shuffles, enumerate(generate_near_duplicates_with_outlier(100))
    )
    sc.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    try:
        deduped_df = corpus_pipeline.remove_near_copies(
            wide_shuffles, docs_df, str(tmp_path)
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert collect_sorted_rows(deduped_df, "doc_id") == [(0,), (100,)]

    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(tmp_path.name)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    task_counts = [
        stage.numTasks
        for stage in map(tracker.getStageInfo, stage_ids)
        if stage and stage.numCompletedTasks
    ]
    assert (
        0 < sum(n > sc.defaultParallelism for n in task_counts) < len(task_counts) / 2
    )


@pytest.mark.parametrize("payload", ["repeat('x', 984)", "sequence(1L, 123L)"])
def test_materialize_compact_scales_partitions_with_data_size(
    spark, monkeypatch, payload
):
    monkeypatch.setattr(runtime, "COMPACT_TASK_BYTES", 10_000)
    n_cores = spark.sparkContext.defaultParallelism
    for rows_per_core, n_waves in ((5, 1), (25, 3)):
        df = spark.range(0, rows_per_core * n_cores, 1, 5 * n_cores).selectExpr(
            "id", f"{payload} AS payload"
        )
        materialized_df = runtime.materialize_compact(df)
        assert (
            materialized_df.rdd.getNumPartitions() == n_waves * n_cores
            and collect_sorted_rows(materialized_df) == collect_sorted_rows(df)
        )
