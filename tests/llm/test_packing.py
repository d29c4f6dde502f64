"""Tests for sequence packing: comparison with a sequential bin-packing reference, and token round trips."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from pulseloom.llm.packing import (
    TOKEN_ID_DTYPE,
    assemble_sequences,
    tokenize_and_split,
    pack_documents,
    pack_pieces,
    plan_packing,
)
from tests.building import collect_sorted_rows
from tests.llm.texts import FRAGMENTS, documents, generate_text


def reference_packing(lengths, capacity):
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    loads = []
    while large_lengths:
        loads.append(large_lengths.pop())
        if candidates := [
            length for length in large_lengths if loads[-1] + length <= capacity
        ]:
            large_lengths.remove(candidates[-1])
            loads[-1] += candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidates := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidates))] += length
        else:
            loads.append(length)
    return sorted(loads)


@pytest.mark.parametrize("seed", range(30))
def test_plan_matches_reference_packing(seed):
    rng = Random(seed)
    capacity = rng.choice([1, 9, 30, 100])
    lengths = [
        rng.randint(1, rng.randint(1, capacity)) for _ in range(rng.randint(0, 300))
    ]
    loads, placed_counts = defaultdict(int), Counter()
    for step in plan_packing(Counter(lengths), capacity):
        assert step.first_serial == placed_counts[step.length]
        placed_counts[step.length] += step.n_sequences * step.per_sequence
        for sequence_id in range(
            step.first_sequence, step.first_sequence + step.n_sequences
        ):
            assert loads[sequence_id] == step.first_offset
            loads[sequence_id] += step.per_sequence * step.length
    assert placed_counts == Counter(lengths)
    assert sorted(loads) == list(range(len(loads)))
    assert sorted(loads.values()) == reference_packing(lengths, capacity)


def test_plan_stays_small_for_a_trillion_pieces():
    rng = Random(1)
    assert (
        len(
            plan_packing(
                {length: rng.randint(1, 10**9) for length in range(1, 2049)}, 2048
            )
        )
        < 20_000
    )


def test_documents_round_trip_through_packed_sequences(spark, encode):
    rng = Random(2)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 40))) for _ in range(300)]
    texts += [
        None,
        "",
        " the" * 31,
        " the" * 32,
        " the" * 63,
        generate_text(rng, 20_000),
    ]
    packed_df = pack_pieces(
        tokenize_and_split(documents(spark, enumerate(texts)), 32), 32
    ).cache()
    sequences = {
        sequence_id: np.frombuffer(ids, TOKEN_ID_DTYPE)
        for sequence_id, ids in collect_sorted_rows(
            assemble_sequences(packed_df), "sequence_id", "ids"
        )
    }
    restored = defaultdict(list)
    for doc_id, piece, start, length, sequence_id, offset in collect_sorted_rows(
        packed_df.drop("ids")
    ):
        assert start == len(restored[doc_id]) and (piece == 0 or length == 32)
        restored[doc_id] += sequences[sequence_id][offset : offset + length].tolist()
    packed_df.unpersist()

    assert list(restored.values()) == [[*encode(text), 0] for text in texts]
    assert sum(map(len, sequences.values())) == sum(map(len, restored.values()))
    assert max(map(len, sequences.values())) == 32


def test_packs_duplicate_and_null_id_rows_regardless_of_partitioning(spark):
    docs_df = documents(spark, [(None, "a b"), *[(1, "a b")] * 40, (2, None)])
    layout = collect_sorted_rows(
        pack_documents(docs_df, 10), "sequence_id", "offset", "doc_id", "length"
    )
    assert layout == collect_sorted_rows(
        pack_documents(docs_df.repartition(5), 10),
        "sequence_id",
        "offset",
        "doc_id",
        "length",
    )
    assert len({row[:2] for row in layout}) == 42
    assert layout[-1][0] == 13


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert pack_documents(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="1 to 4 tokens"):
        pack_pieces(spark.range(1, 6).toDF("length"), 4)
