"""Tests for SimHash fingerprints and multi-index hashing against brute-force reference implementations."""

import re
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from pulseloom.llm import linking, queries
from pulseloom.llm.simhash import (
    SimHashConfig,
    fingerprint_to_hex,
    drop_similar,
    extend_similar,
    find_similar,
    link_fingerprints,
)
from tests.building import collect_sorted_rows, without_broadcasts
from tests.llm.texts import documents, reference_connected_components, generate_text


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_near_pairs(fingerprints, max_distance=3):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    )


def brute_force_clusters(rows):
    rows = sorted(
        (doc_id, reference_simhash(text)) for doc_id, text in rows if doc_id is not None
    )
    components = reference_connected_components(
        len(rows), find_near_pairs([value for _, value in rows])
    )
    return [
        (doc_id, f"{value:016x}", rows[root][0])
        for (doc_id, value), root in zip(rows, components, strict=True)
    ]


def flip_random_bits(rng, value, n_bits, positions=range(64)):
    return value ^ sum(1 << bit for bit in rng.sample(positions, n_bits))


def assert_matches_brute_force(spark, fingerprints, config):
    signed = np.unique(np.array(fingerprints, np.uint64).view(np.int64))
    components = reference_connected_components(
        len(signed), find_near_pairs(signed.view(np.uint64), config.max_distance)
    )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed.tolist()], "fingerprint long"
    )
    expected = [
        (signed[index], signed[root])
        for index, root in enumerate(components)
        if index != root
    ]
    assert (
        collect_sorted_rows(
            linking.find_connected_components(
                link_fingerprints(fingerprints_df, config)
            )
        )
        == expected
    )
    assert 0 < len(expected) < len(signed) - 10


@pytest.mark.parametrize("max_distance", [1, 3, 4])
def test_finds_pairs_for_any_split_of_differing_bits(spark, max_distance):
    rng = Random(1)
    fingerprints = [0, 1 << 63, (1 << 64) - 1, (1 << 63) - 1]
    for n_low, n_high in [(low, high) for low in range(6) for high in range(6)] * 5:
        fingerprints.append(rng.getrandbits(64))
        fingerprints.append(
            flip_random_bits(
                rng,
                flip_random_bits(rng, fingerprints[-1], n_low, range(32)),
                n_high,
                range(32, 64),
            )
        )
    assert_matches_brute_force(
        spark, fingerprints, SimHashConfig(max_distance=max_distance)
    )


@pytest.mark.parametrize("max_cell", [4096, 12])
def test_components_match_brute_force_with_skewed_cells(spark, max_cell):
    rng = Random(2)
    base_fingerprint = rng.getrandbits(64)
    fingerprints = [
        flip_random_bits(rng, base_fingerprint, rng.randint(0, 6)) for _ in range(400)
    ]
    fingerprints += [
        flip_random_bits(rng, base_fingerprint, rng.randint(3, 7), range(32))
        for _ in range(600)
    ]
    with without_broadcasts(spark):
        assert_matches_brute_force(
            spark, fingerprints, SimHashConfig(max_cell=max_cell)
        )


def test_long_chain_forms_one_component_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(linking, "_LINKS_PER_PART", 20)
    rng = Random(3)
    fingerprints = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(60):
        fingerprints.append(flip_random_bits(rng, fingerprints[-1], 3))
    assert_matches_brute_force(spark, fingerprints, SimHashConfig())


@pytest.mark.parametrize("max_cell", [4096, 40])
def test_incremental_linking_finds_all_neighbors_of_new_fingerprints(spark, max_cell):
    rng = Random(7)
    base_fingerprint = rng.getrandbits(63)
    fingerprints = sorted(
        {
            flip_random_bits(rng, base_fingerprint, rng.randint(2, 5), range(20, 44))
            for _ in range(300)
        }
    )
    is_new = np.array([rng.random() < 0.05 for _ in fingerprints])
    fingerprints_df = spark.createDataFrame(
        list(zip(fingerprints, is_new.tolist(), strict=True)),
        "fingerprint long, new boolean",
    )
    roots = dict(
        collect_sorted_rows(
            linking.find_connected_components(
                link_fingerprints(
                    fingerprints_df, SimHashConfig(max_cell=max_cell), F.col("new")
                )
            )
        )
    )
    components = np.array([roots.get(value, value) for value in fingerprints])
    pairs = find_near_pairs(fingerprints)
    new_indices, neighbor_indices = pairs[is_new[pairs[:, 0]]].T
    assert (
        len(new_indices) > 2 * is_new.sum()
        and (components[new_indices] == components[neighbor_indices]).all()
    )
    assert len(
        set(
            zip(
                components,
                reference_connected_components(len(fingerprints), pairs),
                strict=True,
            )
        )
    ) == len(set(components))


def test_incremental_update_matches_full_recompute(spark):
    rng = Random(8)
    words = generate_text(rng, 1000).split()
    sliding_windows = [
        (1000 - n, " ".join(words[n : n + 800])) for n in range(0, 200, 2)
    ]
    new_rows = [*sliding_windows[20:80], (1, None), sliding_windows[0], (None, "no id")]
    initial_rows = [*sliding_windows[:20], *sliding_windows[80:], (2, ""), (3, "alone")]
    initial_df = find_similar(documents(spark, initial_rows))
    updated_df = extend_similar(initial_df, documents(spark, new_rows))
    assert collect_sorted_rows(
        updated_df.withColumn("fingerprint", fingerprint_to_hex("fingerprint"))
    ) == brute_force_clusters(initial_rows + new_rows)
    assert not set(collect_sorted_rows(initial_df)) <= set(
        collect_sorted_rows(updated_df)
    )
    assert collect_sorted_rows(
        extend_similar(initial_df, documents(spark, []))
    ) == collect_sorted_rows(initial_df)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(Random(4), 70_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\x0b"),
        (4, "One"),
        (5, "one  TWO"),
        (5, "one  TWO"),
        (6, "one\ntwo"),
    ]
    rows += [
        (7, "É b c d"),
        (8, "é b c d"),
        (9, "a\xa0b \x1c \x00"),
        (9, "one"),
        (None, "one"),
    ]
    rows += [
        (10, long_text),
        (11, f"{long_text} end"),
        *((100 + n, "la " * 50) for n in range(200)),
    ]
    result_df = find_similar(documents(spark, rows))
    assert collect_sorted_rows(
        result_df.withColumn("fingerprint", fingerprint_to_hex("fingerprint"))
    ) == brute_force_clusters(rows)
    assert find_similar(documents(spark, [])).count() == 0


def test_drop_similar_keeps_one_row_per_component_and_preserves_columns(spark):
    long_text = generate_text(Random(5), 20_000)
    short_text = generate_text(Random(6), 50)
    rows = [
        (3, long_text),
        (2, f"{long_text} end"),
        (4, short_text),
        (4, short_text),
        (5, short_text.replace("a", "A")),
        (None, short_text),
    ]
    docs_df = documents(spark, [*rows, (6, None), (7, "")])
    deduped_df = drop_similar(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (None, short_text),
        rows[1],
        (4, short_text),
        (6, None),
    ]
    assert drop_similar(documents(spark, [])).count() == 0


def test_query_matches_brute_force_on_full_table(spark, data_root):
    table = pq.read_table(data_root / "sf0.01" / "documents.parquet")
    expected = brute_force_clusters(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
    assert (
        collect_sorted_rows(
            queries.simhash_components(spark, str(data_root / "sf0.01"))
        )
        == expected
    )
