"""Validate and parse uploaded sample lines: a timestamp and its values, separated by single spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulseloom.functions.iso_time import (
    COMMON_TIME_PATTERN,
    ISO_TIME_PATTERN,
    starts_with_storable_time,
)
from pulseloom.signals import Signal

_NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?+"


def line_pattern(signal: Signal, time: str = ISO_TIME_PATTERN) -> str:
    """Build the regex for a valid sample line. Motion lines may omit trailing values or contain NaN."""
    if signal.values_required:
        values_pattern = f" {_NUMBER}" * len(signal.fields)
    else:
        token_patterns = [f"(?:{_NUMBER}|NaN)"] * len(signal.fields) + ["[^ ]*+"] * len(
            signal.text_fields
        )
        values_pattern = "".join(rf"(?: {pattern}|\z)" for pattern in token_patterns)
    return rf"\A{time}{values_pattern}\z"


def line_is_valid(line: Column, signal: Signal) -> Column:
    """Check whether a single line is valid; never returns null. Only uncommon timestamps need to be parsed."""
    passes_full_check = line.rlike(line_pattern(signal)) & starts_with_storable_time(
        line
    )
    return F.coalesce(
        line.rlike(line_pattern(signal, COMMON_TIME_PATTERN)) | passes_full_check,
        F.lit(False),
    )


def lines_are_valid(lines: Column, signal: Signal) -> Column:
    """Check that all lines are valid and at least one has all of the signal's columns. An empty array is valid."""
    all_valid = F.forall(lines, lambda line: line_is_valid(line, signal))
    has_complete_line = F.exists(
        lines, lambda line: F.size(F.split(line, " ")) == 1 + len(signal.columns)
    )
    return F.coalesce(
        all_valid & (has_complete_line | (F.size(lines) == 0)), F.lit(False)
    )


def parse_sample_values(tokens: Column, signal: Signal) -> dict[str, Column]:
    """Parse a valid line's tokens into typed columns. Missing tokens and NaN become null."""
    values = {
        name: F.get(tokens, position) for position, name in enumerate(signal.columns, 1)
    }
    for field in signal.fields:
        values[field] = F.nanvl(
            values[field].try_cast("double"), F.lit(None).cast("double")
        )
    return values
