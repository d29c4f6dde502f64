"""Tests for Order MinHash, banded edit distance and clustering against a brute-force pairwise reference."""

from collections import Counter
from dataclasses import replace
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pulseloom.llm import (
    circles,
    linking,
    queries,
    signature_buckets,
    thinning,
    word_bitmaps,
)
from pulseloom.llm.alignment import are_similar, within_edit_distance
from pulseloom.llm.arrays import split_words
from pulseloom.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from pulseloom.llm.order_minhash import OrderMinHash
from tests.building import collect_sorted_rows
from tests.llm.texts import (
    generate_chained_texts,
    generate_near_duplicates_with_outlier,
    track_bucket_join_rows,
    track_tile_text_counts,
    documents,
    reference_connected_components,
    generate_text,
    words,
)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_word != right_word),
                )
            )
    return row[-1]


def brute_force_similar_pairs(texts):
    """Yield all index pairs with edit similarity >= 0.8, pruning only by length and word overlap."""
    word_counts = [Counter(text) for text in texts]
    vocab = {}
    encoded = [
        np.array([vocab.setdefault(word, len(vocab)) for word in text])
        for text in texts
    ]
    for i, j in combinations(range(len(texts)), 2):
        min_len, max_len = sorted([len(texts[i]), len(texts[j])])
        if (
            5 * min_len < 4 * max_len
            or 5 * len(word_counts[i].keys() - word_counts[j].keys()) > max_len
        ):
            continue
        row = offsets = np.arange(len(texts[j]) + 1)
        for word in encoded[i]:
            row = np.append(
                row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (encoded[j] != word))
            )
            row = np.minimum.accumulate(row - offsets) + offsets
        if 5 * row[-1] <= max_len:
            yield i, j


def apply_random_edits(rng, original, n_edits):
    edited = list(original)
    for _ in range(n_edits):
        index = rng.randrange(len(edited))
        edited[index : index + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return edited


def split(texts):
    return split_words(pa.array([" ".join(text) for text in texts]))


def test_banded_edit_distance_matches_reference():
    rng = Random(1)
    texts = [
        rng.choices("aab", k=rng.randint(1, rng.choice([4, 40]))) for _ in range(800)
    ]
    left, right = np.arange(800).reshape(2, -1)
    distances = np.array(
        [edit_distance(texts[i], texts[j]) for i, j in zip(left, right, strict=True)]
    )
    for margin in (-2, -1, 0, 1, 50):
        assert (
            within_edit_distance(split(texts), left, right, distances + margin).tolist()
            == [margin >= 0] * 400
        )


@pytest.mark.parametrize("length", [5, 10, 15, 1000])
def test_similarity_threshold_is_inclusive(length):
    texts = [
        ["x"] * n_edits + [*map(str, range(n_edits, length))]
        for n_edits in (0, length // 5, length // 5 + 1)
    ]
    assert are_similar(
        split(texts), np.array([0, 0]), np.array([1, 2]), 0.8
    ).tolist() == [True, False]


def test_sketches_are_sensitive_to_order_and_repetition():
    rng = Random(2)
    first, second = words(rng, 400), words(rng, 400)
    combined = first + second
    texts = [
        combined,
        combined,
        apply_random_edits(rng, combined, 4),
        second + first,
        combined * 3,
        words(rng, 800),
    ]
    original, *others = OrderMinHash(n_signatures=400).sketch(split(texts))
    identical, edited, swapped, repeated, unrelated = (
        (original == other).mean() for other in others
    )
    assert (identical, unrelated) == (1, 0)
    assert edited > 0.8 and 0.15 < swapped < 0.35 and repeated < 0.1


@pytest.mark.parametrize("block_bytes", [1 << 20, 12_000])
def test_clusters_match_brute_force_regardless_of_block_size(spark, block_bytes):
    rng, texts = Random(3), []
    passage = words(rng, 30)
    texts += [passage + words(rng, rng.randint(2, 16)) for _ in range(50)]
    for _ in range(8):
        texts.append(words(rng, 50))
        for _ in range(8):
            texts.append(apply_random_edits(rng, texts[-1], 4))
    base_text = words(rng, 40)
    texts += [apply_random_edits(rng, base_text, 1) for _ in range(40)] + [
        base_text + words(rng, n) for n in range(6, 30, 3)
    ]
    rng.shuffle(texts)

    config = replace(NearDuplicateConfig(), block_bytes=block_bytes)
    class_ids = np.arange(len(texts))
    for i, j in combinations(range(len(texts)), 2):
        if class_ids[i] != class_ids[j]:
            if 5 * edit_distance(texts[i], texts[j]) <= max(
                len(texts[i]), len(texts[j])
            ):
                class_ids[class_ids == max(class_ids[i], class_ids[j])] = min(
                    class_ids[i], class_ids[j]
                )
    result_df = find_near_duplicates(
        documents(spark, enumerate(map(" ".join, texts))), config
    )
    assert collect_sorted_rows(result_df) == [
        (n, class_id, n == class_id) for n, class_id in enumerate(class_ids)
    ]
    assert 10 < len(set(class_ids)) < 80


def test_detects_duplicates_with_scattered_edits_down_to_threshold(spark):
    # The texts and their corrupted copies are synthetic test data.
    rng, texts, expected = Random(6), [], []
    for length in (5, 6, 10, 20, 60, 200) * 4:
        random_positions = [
            rng.sample(range(length), length * percent // 100)
            for percent in (10, 15, 20, 25)
        ]
        for positions in (*random_positions, range(2, length, 5)):
            original, base_id = words(rng, length), len(texts)
            edited = [
                f"{word}x" if index in positions else word
                for index, word in enumerate(original)
            ]
            texts += [original, edited]
            expected += [
                base_id,
                (
                    base_id
                    if 5 * edit_distance(original, edited) <= length
                    else base_id + 1
                ),
            ]
    result_df = find_near_duplicates(documents(spark, enumerate(map(" ".join, texts))))
    assert collect_sorted_rows(result_df, "doc_id", "class_id") == list(
        enumerate(expected)
    )


def test_detects_edited_copies_but_not_reordered_or_extended_texts(spark):
    rng, rows, expected = Random(4), [], []
    for base_id in range(0, 400, 4):
        original = words(rng, rng.randint(100, 400))
        half = len(original) // 2
        variants = [
            apply_random_edits(rng, original, len(original) // 50),
            original[half:] + original[:half],
            original + words(rng, half),
        ]
        rows += enumerate(map(" ".join, [original, *variants]), base_id)
        expected += enumerate([base_id, base_id, base_id + 2, base_id + 3], base_id)
    assert (
        collect_sorted_rows(
            find_near_duplicates(documents(spark, rows)), "doc_id", "class_id"
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    rng = Random(5)
    long_text = words(rng, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two\twords"),
        (5, "two\twords"),
        (6, "two birds"),
    ]
    rows += [
        (None, "two words"),
        (7, " ".join(long_text)),
        (8, " ".join(apply_random_edits(rng, long_text, 50))),
    ]
    rows += [
        (9, " ".join(long_text[:20_000])),
        (10, " ".join(long_text[:15_000]) + " " + generate_text(rng, 5000)),
    ]
    rows += [(100 + n, "la " * 50) for n in range(200)]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id") == [
        (None,),
        (1,),
        (4,),
        (6,),
        (7,),
        (9,),
        (10,),
        (100,),
    ]
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_query_matches_brute_force_on_full_table(spark, data_root):
    table = pq.read_table(data_root / "sf0.01" / "documents.parquet").sort_by("doc_id")
    ids = table["doc_id"].to_pylist()
    texts = [text.lower().encode().split() for text in table["text"].to_pylist()]
    components = reference_connected_components(
        len(ids), brute_force_similar_pairs(texts)
    )
    result_df = queries.near_duplicates(spark, str(data_root / "sf0.01"))
    assert collect_sorted_rows(result_df, "doc_id", "class_id") == [
        (ids[index], ids[root]) for index, root in enumerate(components)
    ]


def test_ngram_filter_keeps_all_duplicates_with_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr(thinning, "_KEYS_PER_BUNDLE", 5000)
    rng, texts = Random(7), []
    for _ in range(300):
        original = [
            f"{word}{rng.randrange(50)}" for word in words(rng, rng.randint(2, 30))
        ]
        padded = list(original)
        for word in words(rng, rng.randint(0, len(original) // 2)):
            padded.insert(rng.randint(0, len(padded)), word)
        texts += [
            original,
            rng.choice([padded, apply_random_edits(rng, original, len(original) // 2)]),
        ]
    rows = [(n, n, " ".join(text)) for n, text in enumerate(texts)]
    candidates = thinning.filter_by_ngram_overlap(
        spark.createDataFrame(rows, "doc_id long, group long, text string"), 0.8
    )
    candidates, duplicates = {
        n for (n,) in collect_sorted_rows(candidates, "doc_id")
    }, {n for pair in brute_force_similar_pairs(texts) for n in pair}
    assert (
        duplicates <= candidates
        and len(candidates - duplicates) < (len(texts) - len(duplicates)) / 3
    )


def test_tile_rows_scale_linearly_for_texts_sharing_a_passage(spark, monkeypatch):
    rng = Random(8)
    original_deal_tiles = circles.deal_tiles
    row_counts = []

    def deal_tiles_spy(members, block_bytes):
        row_counts.append(
            (tiles_df := original_deal_tiles(members, block_bytes)).count()
        )
        return tiles_df

    monkeypatch.setattr(circles, "deal_tiles", deal_tiles_spy)
    passage = words(rng, 60)
    for n_texts in (2000, 4000):
        texts = [
            passage + [f"{word}{rng.randrange(5000)}" for word in words(rng, 40)]
            for _ in range(n_texts)
        ]
        texts[::100] = [text[50:] + text[:50] for text in texts[1::100]]
        texts += [apply_random_edits(rng, text, 15) for text in texts[: n_texts // 100]]
        result_df = find_near_duplicates(
            documents(spark, enumerate(map(" ".join, texts))),
            NearDuplicateConfig(block_bytes=200_000),
        )
        duplicates = collect_sorted_rows(
            result_df.filter("NOT kept"), "class_id", "doc_id"
        )
        assert duplicates == list(enumerate(range(n_texts, len(texts))))
    assert 0 < row_counts[1] <= 2.2 * row_counts[0] < 500


def test_texts_chained_by_shared_lines_are_not_replicated_to_every_tile(
    spark, monkeypatch
):
    tile_text_counts = track_tile_text_counts(monkeypatch)
    texts = generate_chained_texts(Random(9), 3000)
    result_df = find_near_duplicates(
        documents(spark, enumerate(texts)), NearDuplicateConfig(block_bytes=100_000)
    )
    assert collect_sorted_rows(result_df.filter("NOT kept"), "class_id", "doc_id") == [
        (n, 3000 + n) for n in range(30)
    ]
    assert sum(tile_text_counts) < len(texts) / 10


@pytest.mark.parametrize("largest_bucket", [8192, 150])
def test_bitmap_filter_keeps_similar_pairs_in_a_shared_bucket(
    spark, monkeypatch, largest_bucket
):
    # The texts and their corrupted copies are synthetic test data.
    monkeypatch.setattr(word_bitmaps, "_LARGEST_BUCKET", largest_bucket)
    rng, texts = Random(10), []
    for length in range(1, 160):
        original = words(rng, length)
        shortened = original[length // 5 :]
        replaced = ["x"] * (length // 5) + original[length // 5 :]
        texts += [original, rng.choice([shortened, replaced]), words(rng, length)]
    rows = [(n, n, [-1], " ".join(text)) for n, text in enumerate(texts)]
    rows = spark.createDataFrame(
        rows, "doc_id long, group long, buckets array<long>, text string"
    )
    candidates_df = word_bitmaps.filter_candidate_members(
        rows.drop("text"), rows.select("doc_id", "text"), 0.8
    )
    buckets = dict(collect_sorted_rows(candidates_df, "doc_id", "buckets"))
    pairs = list(brute_force_similar_pairs(texts))
    assert len(pairs) >= 159 and all(
        set(buckets[left]) & set(buckets[right]) for left, right in pairs
    )
    assert (
        not buckets.keys() & range(2, len(texts), 3)
        if largest_bucket > len(texts)
        else [-1] in buckets.values()
    )


def test_large_duplicate_group_is_compared_once_across_buckets(spark, monkeypatch):
    # The text and its corrupted copies are synthetic test data.
    rng = Random(11)
    original_likely_partners = word_bitmaps._likely_partners
    n_rows = spark.sparkContext.accumulator(0)

    def likely_partners_spy(*args):
        n_rows.add((candidates := original_likely_partners(*args)).num_rows)
        return candidates

    monkeypatch.setattr(word_bitmaps, "_likely_partners", likely_partners_spy)
    original = words(rng, 100)
    texts = [apply_random_edits(rng, original, 2) for _ in range(400)] + [
        original[20:] + original[:20]
    ]
    result_df = find_near_duplicates(documents(spark, enumerate(map(" ".join, texts))))
    assert collect_sorted_rows(result_df.filter("kept"), "doc_id") == [(0,), (400,)]
    assert 0 < n_rows.value < 2 * len(texts)


def test_oversized_bucket_is_split_by_bitmaps_before_replicating_texts(
    spark, monkeypatch
):
    tile_text_counts = track_tile_text_counts(monkeypatch)
    texts = generate_chained_texts(Random(12), 1500)
    rows = [(n, n, [-1], text) for n, text in enumerate(texts)] + [
        (n, n, [-2], "a small circle") for n in (2000, 2001)
    ]
    members_df = spark.createDataFrame(
        rows, "doc_id long, group long, buckets array<long>, text string"
    )
    edges_df = circles.link_within_clusters(
        members_df, 0.8, block_bytes=15_000
    ).distinct()
    assert collect_sorted_rows(edges_df, "parent", "node") == [
        *((n, 1500 + n) for n in range(30)),
        (2000, 2001),
    ]
    assert sum(tile_text_counts) == 62


def test_bucket_join_rows_do_not_grow_with_group_size(spark, monkeypatch):
    join_row_counts = track_bucket_join_rows(monkeypatch)
    peak_counts = []
    for n_copies in (200, 800):
        result_df = find_near_duplicates(
            documents(spark, enumerate(generate_near_duplicates_with_outlier(n_copies)))
        )
        assert collect_sorted_rows(result_df, "doc_id", "class_id") == [
            *((n, 0) for n in range(n_copies)),
            (n_copies, n_copies),
        ]
        peak_counts.append(max(join_row_counts))
    assert 0 < peak_counts[0] == peak_counts[1] <= 2 * OrderMinHash().n_signatures


@pytest.mark.parametrize("keys_per_bundle", [1 << 19, 10])
def test_bucket_merge_is_independent_of_batch_size(spark, monkeypatch, keys_per_bundle):
    monkeypatch.setattr(thinning, "_KEYS_PER_BUNDLE", keys_per_bundle)
    dominated = [
        (n, 0, [-2 + n % 2, 9] if n < 2 else [-2 + n % 2], [-2, 9] if n < 2 else [-2])
        for n in range(80)
    ]
    dense = [(n, n, [11, 10, 12], [10]) for n in range(100, 140)]
    sparse = [(n, n, [20 + n % 2], [20 + n % 2]) for n in range(200, 280)] + [
        (280, 280, [20, 21, -1], [-2, 20, 21])
    ]
    small = [(n, n, [30, 31], [30, 31]) for n in range(300, 332)]
    rows = dominated + dense + sparse + small
    members_df = spark.createDataFrame(
        [row[:3] for row in rows], "doc_id long, group long, buckets array<long>"
    )
    merged = collect_sorted_rows(
        signature_buckets.merge_overlapping_buckets(members_df),
        "doc_id",
        "group",
        "buckets",
    )
    assert [(n, group, sorted(buckets)) for n, group, buckets in merged] == [
        (*row[:2], row[3]) for row in rows
    ]


@pytest.mark.parametrize("links_per_part", [1 << 20, 50])
def test_connected_components_are_independent_of_partitioning(
    spark, monkeypatch, links_per_part
):
    monkeypatch.setattr(linking, "_LINKS_PER_PART", links_per_part)
    rng = Random(14)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(100)] + [
        (7, 7),
        (1, 2),
        (2, 1),
        (1, 2),
    ]
    expected = [
        (node, root)
        for node, root in enumerate(reference_connected_components(200, edges))
        if node != root
    ]
    assert (
        collect_sorted_rows(
            linking.find_connected_components(
                spark.createDataFrame(edges, linking.LINK)
            )
        )
        == expected
    )


@pytest.mark.parametrize("group_size", [1, 3])
def test_bucket_join_rows_do_not_grow_with_group_count(spark, monkeypatch, group_size):
    join_row_counts = track_bucket_join_rows(monkeypatch)
    for n_members in (300, 1200):
        rows = [(n, n - n % group_size, list(range(10, 30))) for n in range(n_members)]
        members_df = spark.createDataFrame(
            rows, "doc_id long, group long, buckets array<long>"
        )
        assert collect_sorted_rows(
            signature_buckets.merge_overlapping_buckets(members_df)
        ) == [(*row[:2], [10]) for row in rows]
    assert max(join_row_counts) == 20


@pytest.mark.parametrize("group_piece", [1024, 8])
def test_bucket_merge_counts_group_members_across_chunks(
    spark, monkeypatch, group_piece
):
    monkeypatch.setattr(signature_buckets, "_GROUP_PIECE", group_piece)
    monkeypatch.setattr(thinning, "_KEYS_PER_BUNDLE", 50)
    # Group 0 fills exactly half of buckets 1 and 2, and just under half of bucket 3.
    rows = [(n, 0, [1 + n % 3]) for n in range(72)] + [
        (n, n - n % 8, [n // 24 - 3]) for n in range(96, 168)
    ]
    rows.append((200, 200, [3]))
    members_df = spark.createDataFrame(
        rows, "doc_id long, group long, buckets array<long>"
    )
    expected = [
        (n, group, [1] if buckets == [2] else buckets) for n, group, buckets in rows
    ]
    assert (
        collect_sorted_rows(signature_buckets.merge_overlapping_buckets(members_df))
        == expected
    )
