"""Test the aggregated filter audit against a reference that applies the filters in every order."""

import re
from collections import Counter
from itertools import permutations
from random import Random

import pytest
from pyspark.sql import functions as F

from pulseloom.llm.filter_audit import (
    DuplicateTextFilter,
    audit_filters,
    find_cheapest_orders,
    standard_filters,
)
from tests.building import collect_sorted_rows
from tests.comparing import get_physical_plan
from tests.llm.texts import documents, generate_text, with_conflicting_columns


def marks(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
    )


def failed_filters(doc_id, text, rows):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    earlier_texts = [
        other or "" for n, other, _ in rows if None not in (n, doc_id) and n < doc_id
    ]
    failures = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(set(text) & set("#$%&*|")),
        "E": text in earlier_texts,
    }
    return {name for name, failed in failures.items() if failed}


def reference_filter_audit(rows, labels):
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[index] == 1} - {None} for index in (1, 2)
    )
    report, shapley_totals = [], Counter()
    for group in {lang or "" for *_, lang in rows}:
        doc_failures = [
            (n, failed_filters(n, text or "", rows))
            for n, text, lang in rows
            if (lang or "") == group
        ]
        for order in permutations("ABCDE"):
            remaining = doc_failures
            for step, name in enumerate(order, 1):
                removed, remaining = [n for n, failed in remaining if name in failed], [
                    row for row in remaining if name not in row[1]
                ]
                n_failing = sum(name in f for _, f in doc_failures)
                n_exclusive = sum(f == {name} for _, f in doc_failures)
                removed_by_label = sum(n in good_ids for n in removed), sum(
                    n in toxic_ids for n in removed
                )
                report.append(
                    (
                        group,
                        "".join(order),
                        step,
                        len(remaining),
                        len(removed),
                        n_failing - len(removed),
                        n_exclusive,
                        *removed_by_label,
                    )
                )
                shapley_totals[group, name] += len(removed)
    return sorted(
        (*row, shapley_totals[row[0], row[1][row[2] - 1]], row[1][row[2] - 1])
        for row in report
    )


def test_all_orders_match_reference_on_edge_cases_and_thresholds(spark):
    rng = Random(1)
    words = [f"w{n}" for n in range(100)]
    texts = [
        None,
        "",
        " \n",
        "A😀😀😀😀😀😀😀😀😀",
        "A😀😀😀😀😀😀😀😀",
        "É" * 9,
        "a&b",
        "LA # " * 10,
        generate_text(rng, 100_000),
    ]
    texts += map(
        " ".join,
        [words, words[:99], words[:80] + ["w0"] * 20, words[:79] + ["w0"] * 21],
    )
    texts += ["\xa0".join(words), " ".join(words).upper(), " | ".join(words)]
    rows = [
        (n, text, rng.choice(["en", "fr", "", None]))
        for n, text in enumerate(texts * 3)
    ]
    rows += [rows[9], (None, texts[9], "en"), (200, generate_text(rng, 5), "de")]
    labels = [
        (n, rng.choice([0, 1, None]), rng.choice([0, 1, None]))
        for n in [*range(40), 3, 4, None, 999]
    ]
    audit = audit_filters(
        documents(spark, rows), marks(spark, labels), standard_filters()
    )
    assert collect_sorted_rows(audit) == reference_filter_audit(rows, labels)
    assert not re.search(
        "Python|Arrow|CartesianProduct|NestedLoopJoin",
        get_physical_plan(audit).split("\n\n")[0],
    )


def test_supports_custom_filters_and_grouping_column(spark):
    docs = documents(
        spark, [(1, "a", None, "web"), (2, "a", None, "web"), (3, "a b", None, "web")]
    )
    audit = audit_filters(
        docs,
        marks(spark, [(2, 1, 0)]),
        {"s": F.size("words") < 2, "c": DuplicateTextFilter()},
        by="source",
    )
    assert collect_sorted_rows(
        audit,
        "filter_order",
        "step",
        "kept",
        "removed",
        "redundant",
        "good_lost",
        "shapley",
    ) == [
        ("cs", 1, 2, 1, 0, 1, 1),
        ("cs", 2, 1, 1, 1, 0, 3),
        ("sc", 1, 1, 2, 0, 1, 3),
        ("sc", 2, 1, 0, 1, 0, 1),
    ]


def test_finds_cheapest_order_per_group(spark):
    rows = [
        (1, "a", "en"),
        (2, "b", "en"),
        (3, "a #", "en"),
        (4, "a #", "fr"),
        (5, "b #", "fr"),
        (6, "a b", None),
    ]
    filters = {"s": F.size("words") < 2, "m": F.col("text").contains("#")}
    audit = audit_filters(documents(spark, rows), marks(spark, []), filters)
    expected = [("", "ms", 3, 3), ("en", "sm", 5, 8), ("fr", "ms", 4, 6)]
    assert (
        collect_sorted_rows(find_cheapest_orders(audit, {"s": 1, "m": 2})) == expected
    )
    assert collect_sorted_rows(find_cheapest_orders(audit, {})) == [
        (group, "ms", 0, 0) for group in ("", "en", "fr")
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_filters(
            documents(spark, []), marks(spark, []), standard_filters()
        ).count()
        == 0
    )


def test_rejects_too_many_filters(spark):
    with pytest.raises(ValueError, match="1 to 6 filters"):
        audit_filters(
            documents(spark, []),
            marks(spark, []),
            dict.fromkeys("ABCDEFG", F.lit(True)),
        )
