"""Audit overlap between document filters by counting what each would remove under every filter order.

The corpus is scanned once, and each document is reduced to a bitmask of the filters it fails. Documents with the
same mask behave identically under every order, so only the counts per mask are needed. Higher-order functions
evaluate each mask against all orders, and the results are summed element-wise for each ``part``.
No Python runs on executors, and no text is shuffled.
"""

from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseloom.operators.hot_keys import with_group_aggregates
from pulseloom.runtime import materialize

# The orders are sent to every task in the query plan, and each part's masks are collected into one row.
# This limit caps them at 720 orders and 64 masks.
MAX_FILTERS = 6


class DuplicateTextFilter:
    """Filter that fails a document if one with a smaller id has the same text, even if that one is filtered out."""


# A Column filter is a predicate on ``text`` and the ``words`` array. A document fails when it is true.
Filter = Column | DuplicateTextFilter


def standard_filters() -> dict[str, Filter]:
    """Return filters for short text (A), repetition (B), excess capitals (C), markup symbols (D) and duplicates (E)."""
    n_words = F.size("words").cast("long")
    n_characters = F.length("text").cast("long")
    n_capitals = n_characters - F.length(F.regexp_replace("text", "[A-Z]+", ""))
    return {
        "A": n_words < 100,
        "B": 100 * F.size(F.array_distinct("words")).cast("long") < 80 * n_words,
        "C": 100 * n_capitals > 10 * n_characters,
        "D": F.col("text").rlike("[#$%&*|]"),
        "E": DuplicateTextFilter(),
    }


def audit_filters(
    docs: DataFrame, labels: DataFrame, filters: Mapping[str, Filter], by: str = "lang"
) -> DataFrame:
    """Return document counts per ``part`` (a value of ``by``), ``filter_order`` and ``step``.

    kept: documents remaining after this step.
    removed: documents removed at this step.
    redundant: documents that fail this step's ``filter`` but were removed earlier.
    unique_fails: documents that fail only this filter.
    good_lost, toxic_lost: documents removed at this step with a ``quality`` or ``toxic`` label of 1.
    shapley: the filter's removals summed over all orders. Divide by the number of orders for its Shapley value.

    A null text or part is treated as empty, and texts are never truncated. Every row is counted, including
    duplicates. Duplicate labels count once, with 1 taking precedence. Rows that share a text's smallest id, and rows
    with a null id, are not flagged as duplicates. Other columns are ignored, and empty input returns no rows.
    """
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(
            f"an audit of all orders takes 1 to {MAX_FILTERS} filters, not {len(filters)}"
        )
    label_flags = labels.groupBy("doc_id").agg(
        *(F.bool_or(F.col(name) == 1).alias(name) for name in ("quality", "toxic"))
    )
    mask_counts = (
        compute_failure_masks(docs, filters, by)
        .join(label_flags, "doc_id", "left")
        .groupBy("part", "mask")
        .agg(
            F.count("*").alias("n"),
            F.count_if("quality").alias("n_good"),
            F.count_if("toxic").alias("n_toxic"),
        )
    )
    return _aggregate_filter_orders(mask_counts, list(filters))


def find_cheapest_orders(audit: DataFrame, costs: Mapping[str, float]) -> DataFrame:
    """Return the cheapest ``filter_order``, its ``cost`` and the ``worst_cost`` for each ``part`` of an audit.

    Every order keeps the same documents, but a filter only incurs cost for those that reach it. ``costs`` gives each
    filter's cost per document; unlisted filters cost nothing. Ties are broken by ``filter_order``, ascending.
    """
    unit_cost = F.coalesce(
        *(F.when(F.col("filter") == name, float(cost)) for name, cost in costs.items()),
        F.lit(0.0),
    )
    step_costs = F.sort_array(
        F.collect_list(unit_cost * (F.col("kept") + F.col("removed")))
    )
    # Sum in sorted order so that floating-point rounding never breaks a tie.
    order_costs = audit.groupBy("part", "filter_order").agg(
        F.aggregate(step_costs, F.lit(0.0), lambda acc, x: acc + x).alias("cost")
    )
    best = F.min(F.struct("cost", "filter_order")).alias("best")
    worst = F.max("cost").alias("worst_cost")
    return (
        order_costs.groupBy("part")
        .agg(best, worst)
        .select("part", "best.filter_order", "best.cost", "worst_cost")
    )


def compute_failure_masks(
    docs: DataFrame, filters: Mapping[str, Filter], by: str = "lang"
) -> DataFrame:
    """Return each row's ``doc_id``, ``part`` and a ``mask`` whose n-th bit is set if the row fails the n-th filter."""
    filters_by_bit = {
        1 << index: doc_filter for index, doc_filter in enumerate(filters.values())
    }
    duplicate_bits = sum(
        bit
        for bit, doc_filter in filters_by_bit.items()
        if isinstance(doc_filter, DuplicateTextFilter)
    )
    predicate_bits = (
        F.when(doc_filter, bit).otherwise(0)
        for bit, doc_filter in filters_by_bit.items()
        if isinstance(doc_filter, Column)
    )

    text, part = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("text", by)
    )
    words = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), 0)
    texts = docs.select("doc_id", part.alias("part"), text.alias("text")).withColumn(
        "words", words
    )
    flagged = texts.withColumn("mask", sum(predicate_bits, F.lit(0)))
    if duplicate_bits:
        hashed = materialize(
            flagged.select(
                "doc_id", "part", "mask", F.unhex(F.sha2("text", 256)).alias("digest")
            )
        )
        flagged = with_group_aggregates(
            hashed, ["digest"], {"first_id": (F.min, "doc_id")}, spread_by=["doc_id"]
        )
        flagged = flagged.withColumn(
            "mask",
            F.col("mask")
            + F.when(F.expr("doc_id > first_id"), duplicate_bits).otherwise(0),
        )
    return flagged.select("doc_id", "part", "mask")


def _aggregate_filter_orders(
    mask_counts: DataFrame, filter_names: Sequence[str]
) -> DataFrame:
    """Evaluate each mask under every order, sum the counts per part, and explode to one row per order and step."""
    orders = F.lit([list(order) for order in permutations(range(len(filter_names)))])
    count_fields = _weighted_step_counts(F.lit(False), F.lit(0))
    empty_steps = F.array().cast(
        f"array<struct<{', '.join(f'{name}: long' for name in count_fields)}>>"
    )

    def apply_filter(state: Column, filter_index: Column) -> Column:
        step = F.struct(
            *(
                count.alias(name)
                for name, count in _weighted_step_counts(
                    state["alive"], filter_index
                ).items()
            )
        )
        return F.struct(
            (step["kept"] > 0).alias("alive"),
            F.array_append(state["steps"], step).alias("steps"),
        )

    def evaluate_order(order: Column) -> Column:
        initial_state = F.struct(F.lit(True).alias("alive"), empty_steps.alias("steps"))
        return F.aggregate(
            order, initial_state, apply_filter, lambda state: state["steps"]
        )

    def add_step_counts(acc: Column, steps: Column) -> Column:
        return F.zip_with(
            acc,
            steps,
            lambda a, b: F.struct(
                *(
                    (F.zeroifnull(a[name]) + b[name]).alias(name)
                    for name in count_fields
                )
            ),
        )

    mask_steps = mask_counts.select(
        "part", F.flatten(F.transform(orders, evaluate_order)).alias("steps")
    )
    totals = mask_steps.groupBy("part").agg(
        F.aggregate(F.collect_list("steps"), empty_steps, add_step_counts).alias(
            "steps"
        )
    )
    order = F.transform(
        orders[F.floor(F.col("at") / len(filter_names)).cast("int")],
        lambda index: F.lit(filter_names)[index],
    )
    step = F.col("at") % len(filter_names)
    shapley = F.sum("counts.removed").over(Window.partitionBy("part", "filter"))
    return (
        totals.select("part", F.posexplode("steps").alias("at", "counts"))
        .withColumns(
            {
                "filter_order": F.array_join(order, ""),
                "step": step + 1,
                "filter": order[step],
            }
        )
        .select(
            "part",
            "filter_order",
            "step",
            "counts.*",
            shapley.alias("shapley"),
            "filter",
        )
    )


def _weighted_step_counts(
    reached_step: Column, filter_index: Column
) -> dict[str, Column]:
    """Return a mask's contribution to each count for one filter, given whether its documents reached that step."""
    fails = F.getbit("mask", filter_index) == 1
    count_specs = {
        "kept": (reached_step & ~fails, "n"),
        "removed": (reached_step & fails, "n"),
        "redundant": (~reached_step & fails, "n"),
        "unique_fails": (fails & (F.bit_count("mask") == 1), "n"),
        "good_lost": (reached_step & fails, "n_good"),
        "toxic_lost": (reached_step & fails, "n_toxic"),
    }
    return {
        name: condition.cast("long") * F.col(weight)
        for name, (condition, weight) in count_specs.items()
    }
