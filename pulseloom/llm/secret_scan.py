"""Detect credentials in text with regex rules and entropy checks, using only built-in Spark expressions.

Regex rules match secrets with a known format. In addition, every long run of one character class is a
candidate that is scanned with a sliding window. Each step changes two character counts, so the window's
Shannon entropy is updated incrementally. Overlapping windows that meet the class's entropy threshold are
merged into one finding, unless the candidate matches the allowlist. No shuffle is required.
"""

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.llm.corpus import select_texts


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that captures a secret in ``group``, which must end the match.

    Secrets shorter than ``min_length`` are ignored.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet whose runs of ``window`` characters are flagged at ``min_bits`` or more of entropy per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Smaller alphabets need lower entropy thresholds because random windows repeat characters more often.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=20, min_bits=3.0),
    CharacterClass(
        "entropy_base64",
        string.ascii_letters + string.digits + "+/_-",
        window=20,
        min_bits=3.8,
    ),
    CharacterClass(
        "entropy_lower", string.ascii_lowercase + string.digits, window=20, min_bits=3.3
    ),
    CharacterClass(
        "entropy_upper", string.ascii_uppercase + string.digits, window=20, min_bits=3.3
    ),
    CharacterClass(
        "entropy_base32", string.ascii_uppercase + "234567", window=20, min_bits=3.2
    ),
    CharacterClass(
        "entropy_base32_lower",
        string.ascii_lowercase + "234567",
        window=20,
        min_bits=3.2,
    ),
)

# Candidates containing a match for any of these patterns are skipped as false positives.
ALLOWLIST_PATTERNS = (
    r"^[0-9]+$",  # plain numbers
    r"^(?:[A-Z]?[a-z]{2,}+|[/_+-])++$",  # words, camel case and paths
    r"^(?:(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)?+(?:[/_+-]|$))++$",  # words and numbers between separators
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"(?i)example|placeholder|changeme|abcdefghij|0123456789",  # placeholders and sequential characters
)

_FINDINGS_SCHEMA = (
    "array<struct<start: int, priority: int, end: int, kind: string, entropy: double>>"
)
_SPAN_SCHEMA = "struct<start: int, end: int, mass: bigint>"

# Sums of count * log2(count) use fixed-point arithmetic so that window updates accumulate no rounding error.
_FIXED_POINT_UNIT = 2.0**-32


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowlist: Sequence[str] = ALLOWLIST_PATTERNS,
    whole_matches: bool = False,
) -> DataFrame:
    """Scan documents for secrets, returning ``doc_id`` and a ``findings`` array sorted by ``start``, then ``priority``.

    Each finding has a ``kind``, a ``priority`` (the index of its rule or character class), and a ``start``
    and exclusive ``end`` as zero-based code point offsets. Entropy findings also report the maximum
    ``entropy`` of their windows. Findings of different kinds may overlap. The allowlist never suppresses
    rule findings. A rule finding covers only the secret or, with ``whole_matches``, the full regex match,
    such as an assignment including its key name.

    Each input row produces one output row, including duplicates and rows with a null id. Null and empty
    texts have no findings, and long texts and candidates are not truncated. Other columns are ignored
    regardless of name, and empty input returns no rows.
    """
    text = F.col("text")
    finding_arrays = [
        _rule_findings(text, rule, priority, whole_matches)
        for priority, rule in enumerate(rules)
    ]
    finding_arrays += [
        _entropy_findings(text, char_class, allowlist, priority)
        for priority, char_class in enumerate(char_classes, len(rules))
    ]
    findings = F.sort_array(
        F.concat(*(array.cast(_FINDINGS_SCHEMA) for array in finding_arrays))
    )
    return select_texts(docs).select(
        "doc_id", F.explode(F.array(findings)).alias("findings")
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated only once, even if ``body`` references it repeatedly or inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _cumulative_sums(numbers: Column, chunk_size: int = 256) -> Column:
    """Return the inclusive prefix sums of an array. Long arrays are chunked because each append copies the array."""

    def accumulate(values: Column, initial: Column) -> Column:
        return F.aggregate(
            values,
            F.array(initial),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def accumulate_chunks(chunks: Column) -> Column:
        chunk_sums = F.transform(
            chunks, lambda chunk: F.aggregate(chunk, F.lit(0), lambda acc, x: acc + x)
        )
        offsets = F.slice(accumulate(chunk_sums, F.lit(0)), 1, F.size(chunks))
        return F.flatten(
            F.zip_with(
                chunks,
                offsets,
                lambda chunk, offset: F.slice(accumulate(chunk, offset), 2, chunk_size),
            )
        )

    def split_into_chunks(values: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.size(values), F.lit(chunk_size)),
            lambda start: F.slice(values, start, chunk_size),
        )

    return _let(_let(numbers, split_into_chunks), accumulate_chunks)


def _find_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Return each regex match's ``value``, ``start`` and ``end``. Offsets are derived from match and gap lengths."""

    def make_span(match: Column, end: Column) -> Column:
        return F.struct((end - F.length(match)).alias("start"), end.alias("end"))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = _cumulative_sums(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        values = F.regexp_extract_all(text, F.lit(pattern), group) if group else matches
        spans = F.zip_with(matches, ends, make_span)
        spans_with_values = F.zip_with(
            spans, values, lambda span, value: span.withField("value", value)
        )
        return F.when(F.size(matches) > 0, spans_with_values).otherwise(F.array())

    return _let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _rule_findings(
    text: Column, rule: SecretRule, priority: int, whole_matches: bool
) -> Column:
    def make_finding(match: Column) -> Column:
        start = (
            match["start"] if whole_matches else match["end"] - F.length(match["value"])
        )
        return F.struct(
            start, F.lit(priority), match["end"], F.lit(rule.kind), F.lit(None)
        )

    matches = _find_matches(text, rule.pattern, rule.group)
    return F.transform(
        F.filter(matches, lambda match: F.length(match["value"]) >= rule.min_length),
        make_finding,
    )


def _entropy_findings(
    text: Column, char_class: CharacterClass, allowlist: Sequence[str], priority: int
) -> Column:
    def scan_candidate(candidate: Column) -> Column:
        def make_finding(span: Column, offset: Column) -> Column:
            entropy = math.log2(char_class.window) - span["mass"] * (
                _FIXED_POINT_UNIT / char_class.window
            )
            return F.struct(
                offset + span["start"],
                F.lit(priority),
                offset + span["end"],
                F.lit(char_class.kind),
                entropy,
            )

        chars = F.regexp_extract_all(candidate["value"], F.lit("."), 0)
        symbols = F.transform(
            chars, lambda char: F.position(char, F.lit(char_class.alphabet))
        )
        spans = _let(symbols, lambda bound: _find_high_entropy_spans(bound, char_class))
        start = candidate["end"] - F.length(candidate["value"])
        return _let(
            start,
            lambda offset: F.transform(spans, lambda span: make_finding(span, offset)),
        )

    allowlist_regex = "|".join(f"(?:{pattern})" for pattern in allowlist) or "(?!)"
    candidates = _find_matches(
        text, f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}"
    )
    return F.flatten(
        F.transform(
            F.filter(candidates, lambda match: ~match["value"].rlike(allowlist_regex)),
            scan_candidate,
        )
    )


def _find_high_entropy_spans(symbols: Column, char_class: CharacterClass) -> Column:
    """Slide a window over an array of alphabet indices and merge overlapping or adjacent high-entropy windows.

    A window's entropy is log2(width) - mass / width, where ``mass`` is the sum of count * log2(count).
    """
    width = char_class.window
    n_symbols = len(char_class.alphabet)
    mass_by_count = F.lit(
        [
            round(n * math.log2(n) / _FIXED_POINT_UNIT) if n else 0
            for n in range(width + 1)
        ]
    ).cast("array<bigint>")
    max_mass = round(
        (math.log2(width) - char_class.min_bits) * width / _FIXED_POINT_UNIT
    )

    def update_window(window: Column, symbol: Column, delta: int) -> Column:
        counts = window["counts"]
        old_count = F.element_at(counts, symbol)
        new_counts = F.concat(
            F.slice(counts, 1, symbol - 1),
            F.array(old_count + delta),
            F.slice(counts, symbol + 1, n_symbols),
        )
        return F.struct(
            new_counts.alias("counts"),
            (
                window["mass"]
                - mass_by_count[old_count]
                + mass_by_count[old_count + delta]
            ).alias("mass"),
        )

    def make_state(window: Column, closed_spans: Column, last_span: Column) -> Column:
        return F.struct(
            window.alias("window"),
            closed_spans.alias("closed"),
            last_span.cast(_SPAN_SCHEMA).alias("last"),
        )

    def update_spans(state: Column, window: Column, end: Column) -> Column:
        closed_spans = state["closed"]
        last_span = state["last"]
        mass = window["mass"]
        with_extended_span = make_state(
            window,
            closed_spans,
            F.struct(last_span["start"], end, F.least(last_span["mass"], mass)),
        )
        with_new_span = make_state(
            window,
            F.array_append(closed_spans, last_span),
            F.struct(end - width, end, mass),
        )
        unchanged = F.when(
            (end < width) | (mass > max_mass),
            make_state(window, closed_spans, last_span),
        )
        return unchanged.when(
            last_span["end"] >= end - width, with_extended_span
        ).otherwise(with_new_span)

    def slide_window(state: Column, end: Column) -> Column:
        window = state["window"]
        trimmed_window = F.when(
            end > width, update_window(window, F.element_at(symbols, end - width), -1)
        ).otherwise(window)
        next_window = _let(
            trimmed_window,
            lambda bound: update_window(bound, F.element_at(symbols, end), 1),
        )
        return _let(next_window, lambda bound: update_spans(state, bound, end))

    empty_window = F.struct(
        F.array_repeat(F.lit(0), n_symbols).alias("counts"),
        F.lit(0).cast("long").alias("mass"),
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.size(symbols)),
        make_state(empty_window, F.array().cast(f"array<{_SPAN_SCHEMA}>"), F.lit(None)),
        slide_window,
        lambda state: F.array_compact(F.array_append(state["closed"], state["last"])),
    )
