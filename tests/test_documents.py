"""Tests that shipped JSON documents are archived in full. All documents are synthetic."""

import json
from pathlib import Path

import duckdb
from pyspark.sql import functions as F

from pulseloom.operators.documents import describe_fields
from pulseloom.streaming.monitoring import start_document_archiving, start_event_loading
from tests.building import collect_sorted_rows
from tests.stopping import stopped_after

ROUTING_FIELDS = {
    "@timestamp": "2024-01-31T00:30:00.000001+01:00",
    "@metadata": {"beat": "filebeat", "version": "7"},
}
INDEX = "filebeat-7-2024.01.30"


def archive(store, input_dir, file_name, *lines):
    input_dir.mkdir(exist_ok=True)
    (input_dir / file_name).write_text(
        "\n".join(line if isinstance(line, str) else json.dumps(line) for line in lines)
    )
    start_document_archiving(str(input_dir), store).awaitTermination()
    return store.table("shipped_documents").read()


def test_archiving_preserves_all_fields_and_loads_files_once_across_restart(
    store, tmp_path
):
    nested = ROUTING_FIELDS | {
        "a": {"b": [1, "two", {"c": None}], "é.f": {"g": {"h": True}}},
        "big": 2**63 - 1,
        "none": {},
    }
    with stopped_after(f"{store.root}/shipped_documents"):
        archive(
            store,
            tmp_path / "in",
            "1",
            nested,
            nested,
            ROUTING_FIELDS | {"type": "personal_logs"},
            " ",
        )
    stored_df = archive(store, tmp_path / "in", "2", {"x": 0.1}, '{"cut')
    rows = collect_sorted_rows(
        stored_df.withColumn("document", F.to_json("document")),
        "index_name",
        "unreadable",
        "document",
    )
    assert [
        (index, text, document and json.loads(document))
        for index, text, document in rows
    ] == [
        (INDEX, None, nested),
        (INDEX, None, nested),
        ("unknown-unknown", None, {"x": 0.1}),
        ("unknown-unknown", '{"cut', None),
    ]
    index_df = stored_df.filter(F.col("index_name") == INDEX)
    extracted_df = index_df.select(
        F.variant_get("document", "$.a.b[1]", "string"), F.input_file_name()
    ).toDF("b", "file")
    assert [
        (value, f"/index_name={INDEX}/" in file)
        for value, file in collect_sorted_rows(extracted_df)
    ] == [("two", True)] * 2


def test_describe_fields_handles_mixed_types_at_one_path(store, tmp_path):
    values = [
        1,
        1.0,
        -0.0,
        0,
        1e300,
        2**53,
        2**53 + 1,
        "1",
        "1",
        "",
        None,
        True,
        [1],
        {},
        {"deep": {"er": 2}},
    ]
    fields_df = describe_fields(
        archive(store, tmp_path / "in", "1", *({"v": value} for value in values), "3")
    )
    assert collect_sorted_rows(fields_df.drop("index_name")) == [
        ("v", "array", 1, 1, None, None),
        ("v", "boolean", 1, 1, None, None),
        ("v", "null", 1, 0, None, None),
        ("v", "number", 7, 5, 0, 1e300),
        ("v", "string", 3, 2, None, None),
        ("v.deep.er", "number", 1, 1, 2, 2),
    ]


def test_describe_fields_returns_no_rows_for_empty_table(store):
    assert describe_fields(store.table("shipped_documents").read()).isEmpty()


def test_typed_events_preserve_fields_outside_schema(store, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "1").write_text(
        json.dumps({"ts": "2024-01-30T00:00:00", "host": "h", "cloud": {"zones": [7]}})
    )
    start_event_loading(str(tmp_path / "in"), store).awaitTermination()
    zone = F.variant_get("document", "$.cloud.zones[0]", "int").alias("zone")
    assert collect_sorted_rows(
        store.table("beat_events").read().select("host", zone)
    ) == [("h", 7)]


def test_documents_are_stored_unshredded_and_profiled_in_one_scan(
    spark, store, tmp_path
):
    original_conf = spark.conf.getAll
    n_rows_read = spark.sparkContext.accumulator(0)
    stored_df = archive(
        store, tmp_path / "in", "1", *({"a": {"b": {"c": n}}} for n in range(20))
    )
    schema_query = "SELECT name FROM parquet_schema(?)"
    assert ("typed_value",) not in duckdb.execute(
        schema_query, [str(next(Path(store.root).rglob("*.parquet")))]
    ).fetchall()
    assert spark.conf.getAll == original_conf

    count_rows_udf = F.udf(
        lambda _: n_rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    fields_df = describe_fields(stored_df.filter(count_rows_udf("unreadable")))
    assert collect_sorted_rows(fields_df.drop("index_name")) == [
        ("a.b.c", "number", 20, 20, 0, 19)
    ]
    assert n_rows_read.value == 20


def test_describe_fields_groups_dotted_and_nested_keys_under_one_path(spark):
    documents = [{"a.b.c.d.e": 1}, {"a": {"b": {"c": {"d": {"e": 1, "f": {}}}}}}]
    lines_df = spark.createDataFrame(
        [("i", json.dumps(doc)) for doc in documents], "index_name string, line string"
    )
    fields_df = describe_fields(lines_df.withColumn("document", F.parse_json("line")))
    assert collect_sorted_rows(fields_df) == [("i", "a.b.c.d.e", "number", 2, 1, 1, 1)]
