"""Test block-based exact deduplication against a reference that compares full texts."""

import hashlib
import re
from collections import defaultdict
from random import Random

from pulseloom.llm import exact_duplicates
from pulseloom.llm.exact_duplicates import (
    drop_exact_duplicates,
    find_exact_duplicates,
    assign_text_identities,
)
from tests.building import collect_sorted_rows, settings
from tests.llm.texts import documents


def reference_exact_duplicates(rows):
    groups = defaultdict(set)
    for doc_id, text in rows:
        if doc_id is not None:
            groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].add(doc_id)
    return sorted(
        (
            member_id,
            min(ids),
            len(ids),
            member_id == min(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for member_id in ids
    )


def test_groups_by_text_equality_when_all_hashes_collide(spark, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "_SHELVES", 1)
    rng = Random(1)
    rows = [
        (n, "".join(rng.choices(["a", "aa", "é", " ", "\t\n"], k=rng.randint(0, 9))))
        for n in range(2000)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        assert collect_sorted_rows(
            find_exact_duplicates(documents(spark, rows), block_bytes=3)
        ) == reference_exact_duplicates(rows)


def test_edge_cases_match_reference(spark):
    long_text = "abc " * 100_000
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "\r\n\x0b"),
        (5, "\xa0"),
        (None, "x"),
        (6, "x"),
        (6, "x"),
        (6, "y"),
        (-7, "y"),
    ]
    rows += [
        (10, long_text),
        (11, long_text.replace(" ", "\t ")),
        (12, long_text + "a"),
        (13, long_text[:200_001] + "B" + long_text[200_002:]),
    ]
    rows += [(100 + n, "most rows are this") for n in range(300)]
    assert collect_sorted_rows(
        find_exact_duplicates(documents(spark, rows), 1 << 16)
    ) == reference_exact_duplicates(rows)
    assert find_exact_duplicates(documents(spark, [])).count() == 0


def test_identities_depend_only_on_text_content(spark):
    rows = list(enumerate(["abab", "ab", "aba", "ba", "abab", ""]))
    identities = collect_sorted_rows(assign_text_identities(documents(spark, rows), 2))
    assert identities == collect_sorted_rows(
        assign_text_identities(documents(spark, rows[::-1] * 2).coalesce(1), 2)
    )


def test_deduplication_keeps_one_full_row_per_text(spark):
    docs = documents(
        spark,
        [
            (2, "a  b", "en"),
            (1, "a b", "fr"),
            (1, "a b", "fr"),
            (3, None),
            (4, ""),
            (None, "a b"),
        ],
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "text", "lang", "kept") == [
        (None, "a b", None, "clash"),
        (1, "a b", "fr", "clash"),
        (3, None, None, "clash"),
    ]
