"""Tests for parsing, validating and unpacking uploads. The malformed bodies are synthetic."""

from datetime import timedelta

import pytest
from pyspark.sql import SparkSession

from pulseloom.operators import upload_reports, uploads
from pulseloom.signals import ACM, GYRO, RRI
from tests.building import (
    MIDNIGHT,
    SECOND_NS,
    T0,
    body,
    make_df,
    collect_sorted_rows,
    make_upload,
)

TIME = "2024-01-30T00:00:00"
VALID_BODY = body(RRI, [f"{TIME} 800"])

VALIDATION_CASES = {
    "plain": (VALID_BODY, None),
    "indented": (f" {VALID_BODY.replace(', ', ',\n  ')}\n", None),
    "extra member": (VALID_BODY.replace("{", '{"app": {"data": [1]}, '), None),
    "no lines": (body(ACM, []), None),
    "a short line": (body(GYRO, [f"{TIME} 1 2 3", TIME]), None),
    "NaN axis": (body(GYRO, [f"{TIME} NaN +.5 9.0E-4"]), None),
    "leap day": (body(RRI, ["2024-02-29T23:59:59.123456789-11:30 -3"]), None),
    "empty": ("", "open_error"),
    "cut off": (VALID_BODY[:-1], "open_error"),
    "text behind": (f"{VALID_BODY} x", "open_error"),
    "text that closes a wrapper": (f'{VALID_BODY}],"closed":true}} junk', "open_error"),
    "text that opens another member": (f'{VALID_BODY}],"x":[1', "open_error"),
    "text that opens the same member": (
        f'{{}}],"objects":[{{}},{VALID_BODY}',
        "open_error",
    ),
    "text with a false seal": (f'{VALID_BODY},{{"-seal":"0"}}]}} junk', "open_error"),
    "two objects": (f"{VALID_BODY},{VALID_BODY}", "open_error"),
    "array": (f"[{VALID_BODY}]", "open_error"),
    "single quotes": (VALID_BODY.replace('"', "'"), "open_error"),
    "trailing comma": (VALID_BODY.replace("]", ",]"), "open_error"),
    "null user": (body(RRI, [], user=None), "open_error"),
    "no device, unknown type": ('{"type": "Other", "user": "u1"}', "open_error"),
    "type in lower case": (
        VALID_BODY.replace("RrInterval", "rrinterval"),
        "unknown_type",
    ),
    "unknown type, no data": (
        '{"type": "Other", "user": "u1", "device_address": "a"}',
        "unknown_type",
    ),
    "null data": (body(RRI, None), "convert_error"),
    "data is an object": (body(RRI, {"a": []}), "convert_error"),
    "data is JSON text": (body(RRI, f'["{TIME} 800"]'), "convert_error"),
    "null line": (body(RRI, [f"{TIME} 800", None]), "convert_error"),
    "number as line": (body(RRI, [800]), "convert_error"),
    "only short lines": (body(ACM, [f"{TIME} 1 2 3"]), "convert_error"),
    "wide line": (body(GYRO, [f"{TIME} 1 2 3", f"{TIME} 1 2 3 4"]), "convert_error"),
    "trailing space": (body(ACM, [f"{TIME} 1 2 3 2G "]), "convert_error"),
    "trailing newline": (body(RRI, [f"{TIME} 800\n"]), "convert_error"),
    "absent interval": (body(RRI, [f"{TIME} 800", TIME]), "convert_error"),
    **{
        f"interval {token!r}": (body(RRI, [f"{TIME} {token}"]), "convert_error")
        for token in ["NaN", "", "Infinity", "1d", "0x10", "1e", ".", "--4", "٨٠٠"]
    },
    **{
        f"time {token}": (body(RRI, [f"{token} 800"]), "convert_error")
        for token in [
            "2023-02-29T00:00:00",
            "2024-01-30T24:00:00",
            "2024-01-30T23:59:60",
            "2024-1-30T00:00:00",
            "2024-01-30",
            f"{TIME}.",
            f"{TIME}.1234567890",
            f"{TIME}+0100",
            f"{TIME}+01:60",
            "9999-01-01T00:00:00",
            "1677-09-21T00:12:43.145224191",
            "1677-09-21T01:00:00+01:00",
            "2262-04-11T23:47:16.854775808",
            "2262-04-11T23:00:00-01:00",
            "2262-02-30T00:00:00",
        ]
    },
}


@pytest.fixture(scope="module")
def reasons(spark: SparkSession) -> dict[str, str | None]:
    files = make_df(
        spark,
        "uploads",
        [make_upload(name, text) for name, (text, _) in VALIDATION_CASES.items()],
    )
    return dict(collect_sorted_rows(uploads.validate(files), "file_name", "reason"))


@pytest.mark.parametrize("case", VALIDATION_CASES)
def test_validation_accepts_or_rejects_the_entire_file(reasons, case):
    assert reasons[case] == VALIDATION_CASES[case][1]


def test_unknown_types_can_be_read_as_a_given_signal(spark):
    unknown_type_body = body(GYRO, [f"{TIME} 1 2 3"]).replace(GYRO.upload_type, "Other")
    files = make_df(
        spark,
        "uploads",
        [
            make_upload("a", unknown_type_body),
            make_upload("b", VALID_BODY),
            make_upload("c", VALID_BODY.replace("type", "x")),
        ],
    )
    outcomes = collect_sorted_rows(
        uploads.validate(files, unknown_as=GYRO), "file_name", "signal_type", "reason"
    )
    assert outcomes == [
        ("a", GYRO.upload_type, None),
        ("b", RRI.upload_type, None),
        ("c", None, "open_error"),
    ]


def test_unpack_parses_lines_into_typed_samples(spark):
    lines = [
        f"{TIME}.000000001Z -3 +.5 9.0E-4 2G",
        "2024-01-30T01:30:00.5+01:30 NaN 1",
        "2024-01-29T23:30:00-00:30",
    ]
    lines.append("1969-12-31T23:59:59.25 1 2 3 ")
    files = uploads.validate(
        make_df(spark, "uploads", [make_upload("any name", body(ACM, lines))])
    )
    assert collect_sorted_rows(
        uploads.unpack(uploads.filter_valid_files(files, ACM), ACM),
        "pos",
        "raw_ts_ns",
        *ACM.columns,
    ) == [
        (0, T0 + 1, -3, 0.5, 0.0009, "2G"),
        (1, T0 + SECOND_NS // 2, None, 1, None, None),
        (2, T0, None, None, None, None),
        (3, -750_000_000, 1, 2, 3, ""),
    ]


def test_timestamps_are_parsed_across_the_full_int64_range(spark):
    instants = {
        "1677-09-21T00:12:43.145224192": -(2**63),
        "1677-12-01T00:00:00": -9_217_238_400 * SECOND_NS,
        "2262-01-01T00:00:00": 9_214_646_400 * SECOND_NS,
        "2262-04-12T00:47:16.854775807+01:00": 2**63 - 1,
    }
    files = uploads.validate(
        make_df(
            spark,
            "uploads",
            [make_upload("a", body(RRI, [f"{time} 1" for time in instants]))],
        )
    )
    assert collect_sorted_rows(
        uploads.unpack(uploads.filter_valid_files(files, RRI), RRI), "pos", "raw_ts_ns"
    ) == [*enumerate(instants.values())]


def test_envelopes_are_described_without_validation(spark):
    bodies = {
        "a": '{"user": "\\u00fc", "data": [null, "é"]}',
        "b": "",
        "c": VALID_BODY[:-2],
    }
    envelopes = upload_reports.describe_envelopes(
        make_df(spark, "uploads", [make_upload(*file) for file in bodies.items()])
    )
    assert collect_sorted_rows(envelopes) == [
        ("a", 40, True, None, "ü", None, 2),
        ("b", 0, False, None, None, None, None),
        ("c", len(VALID_BODY) - 2, False, None, None, None, None),
    ]


def test_write_chunks_are_counted_per_user_and_run(spark):
    lines = [f"{TIME} 800"] * 3
    files = [
        make_upload("a", body(RRI, lines)),
        make_upload("b", body(RRI, lines)),
        make_upload("c", body(RRI, lines, "u10")),
    ]
    files.append(make_upload("d", "", MIDNIGHT + timedelta(hours=1)))
    statistics = upload_reports.run_statistics(
        uploads.validate(make_df(spark, "uploads", files)), chunk_points=5
    )
    assert collect_sorted_rows(statistics) == [
        (MIDNIGHT, 3, 0, 9, 3),
        (MIDNIGHT + timedelta(hours=1), 1, 1, 0, 0),
    ]


def test_duplicates_reference_the_earliest_upload(spark):
    later = MIDNIGHT + timedelta(microseconds=1999)
    files = [make_upload(f"copy{n}", "same", later) for n in range(200)] + [
        make_upload("z", "same"),
        make_upload("other", "Same"),
    ]
    files += [make_upload("empty", ""), make_upload("empty too", "")]
    duplicates = upload_reports.find_duplicate_uploads(make_df(spark, "uploads", files))
    assert collect_sorted_rows(duplicates) == sorted(
        (f"copy{n}", "z", 1) for n in range(200)
    )
