"""Route shipped events as schemaless JSON documents and profile their fields.

Each document is stored as a ``VARIANT``, preserving values, types and nesting. The same path may hold a number in one
document and an object in another. Extract a field with ``variant_get(document, '$.container.labels.role')``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.iso_time import try_iso_to_timestamp
from pulseloom.operators.frames import union_all, with_column_evaluated_once
from pulseloom.operators.log_routing import route_container_events
from pulseloom.runtime import materialize

# The only fields used for routing.
_ROUTING_PATHS = {
    "stated_time": "$['@timestamp']",
    "event_type": "$.type",
    "beat": "$['@metadata'].beat",
    "beat_version": "$['@metadata'].version",
}

# Maps Spark variant types to JSON types. All other leaf types are numbers.
_KINDS = {"VOID": "null", "STRING": "string", "BOOLEAN": "boolean", "ARRAY": "array"}

# Each nesting level adds a generator to the query plan. Deeper levels require another scan.
_LEVELS_PER_SCAN = 3


def route_documents(lines: DataFrame) -> DataFrame:
    """Return ``ts``, ``index_name`` and ``document`` for each ``line`` that is a container event.

    Malformed JSON has no event type, so it is also accepted, with its raw text in ``unreadable``.
    """
    parsed = with_column_evaluated_once(lines, "document", F.try_parse_json("line"))
    routing_cols = {
        name: F.try_variant_get("document", path, "string")
        for name, path in _ROUTING_PATHS.items()
    }
    events = parsed.withColumns(routing_cols).withColumn(
        "ts", try_iso_to_timestamp(F.col("stated_time"))
    )
    malformed_line = F.when(F.col("document").isNull(), F.col("line")).alias(
        "unreadable"
    )
    return route_container_events(events).select(
        "ts", "index_name", "document", malformed_line
    )


def describe_fields(documents: DataFrame) -> DataFrame:
    """Compute the value count, distinct count and numeric min/max per index, dotted path and JSON type.

    Covers non-object fields at any depth. Arrays are not exploded. Grouping by value first distributes common fields
    across all tasks to avoid skew. The counts also show whether any nested objects remain to be flattened.
    """
    nodes = documents.select(
        "index_name",
        F.lit(None).cast("string").alias("path"),
        F.col("document").alias("value"),
    )
    nodes = _with_members(nodes)
    scan_counts = []
    field_key = ["index_name", "path", "kind"]
    while not scan_counts or not scan_counts[-1].filter("kind = 'object'").isEmpty():
        nodes = nodes.filter("members IS NOT NULL")
        for _ in range(_LEVELS_PER_SCAN):
            nodes = _explode_members(nodes)
        scan_counts.append(materialize(_count_values(nodes)))
    value_counts = union_all(scan_counts).filter("kind != 'object'")
    if len(scan_counts) > 1:
        # Field names may contain dots, so the same path can occur at several depths.
        value_counts = value_counts.groupBy(*field_key, "text", "number", "whole").agg(
            F.sum("count").alias("count")
        )
    return value_counts.groupBy(*field_key).agg(
        F.sum("count").alias("n_values"),
        F.count_if(F.col("kind") != "null").alias("n_distinct"),
        F.min("number").alias("lowest"),
        F.max("number").alias("highest"),
    )


def _with_members(nodes: DataFrame) -> DataFrame:
    """Add a ``members`` map column, which is null unless ``value`` is a JSON object."""
    return with_column_evaluated_once(
        nodes, "members", F.try_variant_get("value", "$", "map<string, variant>")
    )


def _explode_members(nodes: DataFrame) -> DataFrame:
    """Flatten one nesting level, replacing each object with one row per member."""
    exploded = nodes.select("*", F.explode_outer("members").alias("name", "member"))
    return _with_members(
        exploded.filter("members IS NULL OR name IS NOT NULL").select(
            "index_name",
            F.concat_ws(".", "path", "name").alias("path"),
            F.when(F.col("name").isNull(), F.col("value"))
            .otherwise(F.col("member"))
            .alias("value"),
        )
    )


def _count_values(nodes: DataFrame) -> DataFrame:
    """Count occurrences of each distinct value per index, path and ``kind``. All objects count as the same value."""
    spark_type = F.substring_index(
        F.coalesce(F.schema_of_variant("value"), F.lit("VOID")), "<", 1
    )
    json_types = F.map_from_arrays(F.lit(list(_KINDS)), F.lit(list(_KINDS.values())))
    leaf_type = F.coalesce(F.try_element_at(json_types, spark_type), F.lit("number"))
    is_leaf = F.col("members").isNull()
    is_number = F.col("kind") == "number"
    # Also group by the long value, since distinct integers beyond 2 ** 53 can round to the same double.
    value_cols = {
        "text": F.when(is_leaf & ~is_number, F.col("value").cast("string")),
        "number": F.when(is_number, F.col("value").cast("double")),
        "whole": F.when(is_number, F.col("value").try_cast("long")),
    }
    typed_nodes = nodes.withColumn(
        "kind", F.when(is_leaf, leaf_type).otherwise("object")
    )
    return (
        typed_nodes.withColumns(value_cols)
        .groupBy("index_name", "path", "kind", *value_cols)
        .count()
    )
