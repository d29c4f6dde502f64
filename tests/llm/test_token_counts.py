"""Tests for prefix token counts against a reference that encodes each prefix separately."""

import os
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from pulseloom.llm.token_counts import (
    count_prefix_tokens,
    longest_prefix_within,
    tokens_in_prefix,
    total_tokens,
    truncate_to_token_budget,
)
from pulseloom.llm.tokenizing import ChunkCache, read_tokenizer
from tests.building import collect_sorted_rows
from tests.llm.texts import FRAGMENTS, documents, generate_text


def test_prefix_counts_match_encoding_each_prefix(spark, encode):
    rng = Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(600)]
    rows = collect_sorted_rows(
        count_prefix_tokens(documents(spark, enumerate(texts))),
        "doc_id",
        "prefix_tokens",
    )
    for (_, prefix_counts), text in zip(rows, texts, strict=True):
        assert prefix_counts == [
            len(encode(text[:end])) for end in range(1, len(text) + 1)
        ], text


def test_token_budget_lookups_handle_non_monotonic_counts(spark, encode):
    text = "An extraordinarily international understanding"
    counts = [len(encode(text[:end])) for end in range(len(text) + 1)]
    assert counts != sorted(counts)
    counts_df = count_prefix_tokens(documents(spark, [(1, text)]))
    expected_lengths = [
        max(end for end, count in enumerate(counts) if count <= budget)
        for budget in range(6)
    ]
    assert (
        list(counts_df.select(*map(longest_prefix_within, range(6))).first())
        == expected_lengths
    )
    result = counts_df.select(
        tokens_in_prefix(0),
        tokens_in_prefix(9),
        tokens_in_prefix(999),
        truncate_to_token_budget(2),
    ).first()
    assert tuple(result) == (0, counts[9], counts[-1], "An extraordinarily")


def test_counts_tokens_for_edge_case_rows(spark, encode):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, "x" * 30_000),
        (5, generate_text(Random(2), 200_000)),
    ]
    counts_df = count_prefix_tokens(documents(spark, rows)).withColumn(
        "n", total_tokens()
    )
    assert collect_sorted_rows(counts_df, "doc_id", "n") == [
        (doc_id, len(encode(text))) for doc_id, text in rows
    ]
    assert count_prefix_tokens(documents(spark, [])).count() == 0
    assert collect_sorted_rows(count_prefix_tokens(documents(spark, [(1, None)]))) == [
        (1, "", [])
    ]


@pytest.mark.parametrize(("max_bytes", "n_calls"), [(1 << 20, 1), (0, 2)])
def test_cache_encodes_each_chunk_once_unless_evicted(max_bytes, n_calls):
    calls = []

    def encode_bytes(texts):
        calls.append("".join(texts))
        return np.frombuffer(calls[-1].encode(), np.uint8), np.ones(len(calls[-1]), int)

    cache = ChunkCache(encode_bytes, max_bytes)
    for _ in range(2):
        values, offsets = cache.apply(pa.array(["a b b.", "", "a"]))
        assert (bytes(values.tolist()), offsets.tolist()) == (b"a b b.a", [0, 6, 6, 7])
    assert calls == [" b.a"] * n_calls


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
