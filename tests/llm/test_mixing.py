"""Test source mixing against references that sort the documents and iteratively redistribute excess budget."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from pulseloom.llm.mixing import (
    cycling_weights,
    mix_sources,
    named_weights,
    resample_sources,
)
from tests.building import collect_sorted_rows, without_broadcasts
from tests.llm.texts import documents


def reference_capped_allocation(sizes, weights):
    capped = {}
    while True:
        budget_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in sizes if source not in capped
        )
        newly_capped = {
            source: 3 * size
            for source, size in sizes.items()
            if source not in capped and budget_per_weight * weights[source] > 3 * size
        }
        if not newly_capped:
            return {
                source: capped.get(source, budget_per_weight * weights[source])
                for source in sizes
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def skewed(spark):
    rng = Random(1)
    sources = rng.choices(
        ["big", "B", "a", "é", "tiny", None], [60, 14, 8, 10, 0.3, 6], k=30_000
    )
    return documents(
        spark,
        [
            (n, "w\t" * rng.randint(0, 9), None, source)
            for n, source in enumerate(sources)
        ],
    )


def test_selects_hash_ordered_prefix_closest_to_each_source_target(skewed):
    sampling_hash = F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id"), 4)
    mixed = (
        mix_sources(skewed, cycling_weights())
        .withColumn("ticket", sampling_hash)
        .toPandas()
        .fillna({"source": "null"})
    )
    weights = {"B": 1, "a": 2, "big": 3, "tiny": 1, "é": 2, "null": 3}
    targets = reference_capped_allocation(
        mixed.groupby("source")["size"].sum().to_dict(), weights
    )
    for source, rows in mixed.sort_values("ticket").groupby("source"):
        assert rows["target"].unique().tolist() == [pytest.approx(targets[source])]
        assert set(rows["source_size"]) == {rows["size"].sum()}
        assert (
            rows["copies"].is_monotonic_decreasing
            and rows["copies"].nunique() <= 2
            and rows["copies"].max() <= 3
        )
        remainder = targets[source] % rows["size"].sum()
        min_error = min(remainder, (rows["size"].cumsum() - remainder).abs().min())
        assert abs(rows["taken"].sum() - targets[source]) == pytest.approx(
            min_error, abs=1e-6
        )
    assert len(mixed) == 30_000 and set(mixed[mixed["source"] == "tiny"]["copies"]) == {
        3
    }


def test_assigns_weights_and_targets_when_sources_span_multiple_tasks(spark):
    rng = Random(2)
    names = [
        *sorted({"", "1", "\uffff", "😀", *(f"site{n}" for n in range(3000))}),
        None,
    ]
    sizes = {name: int(1.01 ** rng.randrange(600)) for name in names}
    docs = documents(
        spark,
        [(n, "w " * size, None, name) for n, (name, size) in enumerate(sizes.items())],
    )
    with without_broadcasts(spark):
        targets = dict(
            collect_sorted_rows(
                mix_sources(docs, cycling_weights()), "source", "target"
            )
        )
    assert targets == pytest.approx(
        reference_capped_allocation(
            sizes, {name: index % 3 + 1 for index, name in enumerate(names)}
        )
    )


def test_oversized_budget_samples_every_weighted_source_to_its_cap(spark):
    docs = documents(
        spark,
        [(1, "a b", None, "x"), (2, "a b c", None, "y"), (3, "a", None, "unweighted")],
    )
    mixed = mix_sources(docs, named_weights({"x": 7, "y": 1}), share=10)
    assert collect_sorted_rows(mixed, "doc_id", "target", "copies") == [
        (1, 6, 3),
        (2, 9, 3),
        (3, 0, 0),
    ]


def test_smaller_budget_selects_subset(skewed):
    weights = named_weights({"big": 3, "a": 1})
    small, large = (
        dict(
            collect_sorted_rows(mix_sources(skewed, weights, share), "doc_id", "copies")
        )
        for share in (0.1, 0.5)
    )
    assert all(copies <= large[doc_id] for doc_id, copies in small.items())
    assert sum(large.values()) == pytest.approx(5 * sum(small.values()), rel=0.05)


def test_mixing_and_resampling_handle_edge_cases(spark):
    rows = [
        (None, "a b", None, "x"),
        (1, None, None, "silent"),
        (2, "", None, "x"),
        (3, "w " * 300_000, None, "y"),
    ]
    docs = documents(spark, [*rows, *[(4, "a\xa0b c", None, None)] * 2])
    mixed = collect_sorted_rows(
        mix_sources(docs, cycling_weights()), "doc_id", "size", "target", "copies"
    )
    assert mixed == [
        (None, 2, 6, 3),
        (1, 0, 0, 0),
        (2, 0, 6, 3),
        (3, 300_000, 299_988, 1),
        *[(4, 2, 12, 3)] * 2,
    ]

    resampled = resample_sources(docs, cycling_weights())
    assert resampled.columns == docs.columns
    assert Counter(
        doc_id for doc_id, _ in collect_sorted_rows(resampled, "doc_id", "copies")
    ) == {None: 3, 2: 3, 3: 1, 4: 6}
    assert mix_sources(documents(spark, []), cycling_weights()).count() == 0
