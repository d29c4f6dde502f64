"""Compute the exact token count of every prefix of a text using dynamic programming.

Truncating a text mid-word changes how that word is merged, so prefix counts can't be derived from the
token offsets of the full text. However, dropping the last token of a BPE encoding gives the encoding of
the shorter text, and a token sequence is a valid encoding if and only if every adjacent pair is. So exactly
one token ending at a given position can follow the last token of the preceding prefix, and

    count[end] = count[end - length of that token] + 1.

Once the counts are stored, any token budget or truncation query is a lookup. No shuffle is required.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pulseloom.llm.arrays import slice_batches_by_bytes
from pulseloom.llm.corpus import map_batches, select_texts
from pulseloom.llm.tokenizing import CACHE_SLICE_BYTES, ChunkCache, read_tokenizer

# The byte-level pre-tokenization pattern, and a pattern for code points beyond Latin, Greek and Cyrillic.
_PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_HIGH_CODE_POINT_PATTERN = regex.compile(r"[^\x00-\u052f]")

_WORD_START = -1
_MAX_CACHED_PAIRS = 500_000

# Multiplier that packs two token ids into one key. It is odd so that both ids affect the dict's hash slot.
_PAIR_BASE = 10_000_019


def count_prefix_tokens(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``prefix_tokens``, whose n-th element is the token count of ``text[:n]``.

    BOS and EOS tokens are not counted, and a special token's string in the text counts as that token.
    Each input row produces one output row, including duplicates and rows with a null id. Null or empty
    text produces an empty array; otherwise the array takes four bytes per character. Other columns are
    ignored regardless of name, and empty input produces an empty result.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)

    def add_prefix_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cache = ChunkCache(
            _PrefixCounter(Tokenizer.from_str(tokenizer_json)).increments
        )
        for batch in slice_batches_by_bytes(batches, CACHE_SLICE_BYTES):
            yield batch.append_column(
                "prefix_tokens", _cumulative_sums(*cache.apply(batch["text"]))
            )

    return map_batches(
        select_texts(docs),
        add_prefix_counts,
        "doc_id long, text string, prefix_tokens array<int>",
    )


def tokens_in_prefix(n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` characters when encoded on their own."""
    last_index = F.least(F.lit(n_chars), F.size("prefix_tokens")).cast("int") - 1
    return F.coalesce(F.get("prefix_tokens", last_index), F.lit(0)).cast("long")


def total_tokens() -> Column:
    """Return the token count of the full text."""
    return tokens_in_prefix(F.size("prefix_tokens"))


def longest_prefix_within(budget: Column | int) -> Column:
    """Return the length in characters of the longest prefix that fits the token budget.

    Counts are not monotonic: they can decrease when a word is completed.
    """
    fits_reversed = F.reverse(
        F.transform("prefix_tokens", lambda count: count <= budget)
    )
    position = F.nullif(F.array_position(fits_reversed, True), F.lit(0))
    n_chars = F.size("prefix_tokens").cast("long")
    return F.when(total_tokens() <= budget, n_chars).otherwise(
        F.coalesce(n_chars + 1 - position, F.lit(0))
    )


def truncate_to_token_budget(budget: Column | int) -> Column:
    """Return the longest prefix of the text that fits the token budget."""
    return F.left("text", longest_prefix_within(budget).cast("int"))


def _cumulative_sums(increments: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    totals = np.zeros(len(increments) + 1, np.int32)
    np.cumsum(increments, out=totals[1:])
    start_totals = np.repeat(totals[offsets[:-1]], np.diff(offsets))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), totals[1:] - start_totals)


def _byte_alphabet() -> str:
    """Return the character that represents each byte in a byte-level vocabulary.

    Space and bytes that aren't printable in Latin-1 map to code points above U+00FF.
    """
    substitutes = map(chr, itertools.count(256))
    return "".join(
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    )


class _PrefixCounter:
    """Counts tokens for every byte prefix of a text.

    Count lists are indexed by prefix length in bytes, starting at 0. A word is a pre-token: a span that
    the tokenizer merges independently.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        byte_decoder = {ord(char): byte for byte, char in enumerate(_byte_alphabet())}
        self._tokens = {
            token.translate(byte_decoder).encode("latin-1"): token_id
            for token, token_id in vocabulary.items()
        }
        self._spelling = {token_id: token for token, token_id in vocabulary.items()} | {
            _WORD_START: ""
        }
        special_tokens = sorted(
            (token.content for token in tokenizer.get_added_tokens_decoder().values()),
            key=len,
        )
        self._special = regex.compile(
            "|".join(map(regex.escape, reversed(special_tokens))) or "(?!)"
        )
        self._may_follow: dict[int, bool] = {}
        # DP state of the previous word. Chunks arrive sorted, so the next word usually shares a prefix with it.
        self._word = b""
        self._last_tokens = [_WORD_START]
        self._counts = [0]

    def increments(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count delta and the UTF-8 byte length of each character in the texts."""
        byte_deltas = np.concatenate([np.diff(self._count(text)) for text in texts])
        char_offsets = np.flatnonzero(
            np.frombuffer("".join(texts).encode(), np.uint8) & 0xC0 != 0x80
        )
        return np.add.reduceat(byte_deltas, char_offsets), np.diff(
            char_offsets, append=len(byte_deltas)
        )

    def _count(self, text: str) -> list[int]:
        """Return prefix counts, treating a special token as plain text until its last character completes it."""
        if not self._special.search(text):
            return self._count_plain(text)
        counts, offset = [0], 0
        for match in self._special.finditer(text):
            base_count, partial_counts = counts[-1], self._count(
                text[offset : match.end() - 1]
            )
            end_count = (
                base_count
                + partial_counts[len(text[offset : match.start()].encode())]
                + 1
            )
            counts += [base_count + count for count in partial_counts[1:]] + [
                end_count
            ] * len(match[0][-1].encode())
            offset = match.end()
        return counts + [
            counts[-1] + count for count in self._count_plain(text[offset:])[1:]
        ]

    def _count_plain(self, text: str) -> list[int]:
        counts, total, prev_word, prev_total = [0], 0, "", 0
        for word in self._split(text):
            start, word_counts = len(counts) - 1, self._count_word(word.encode())
            counts += [total + count for count in word_counts[1:]]
            # A prefix is pre-tokenized differently from the full text in two cases: trailing whitespace
            # is one word, and an incomplete contraction (the 'l of 'll) is two.
            if prev_word.isspace() and word[0].isspace():
                counts[start + len(word[0].encode())] = prev_total + self._count_whole(
                    prev_word + word[0]
                )
            elif word[0] == "'" and word in ("'ll", "'re", "'ve"):
                counts[start + 2] = total + 2
            prev_word, prev_total, total = word, total, total + word_counts[-1]
        return counts

    def _split(self, text: str) -> list[str]:
        """Pre-tokenize text into words.

        The regex is much faster than the tokenizer, but they may disagree on letters recently added to Unicode.
        """
        if _HIGH_CODE_POINT_PATTERN.search(text):
            return [text[start:end] for _, (start, end) in self._pre_tokenize(text)]
        return _PRETOKENIZE_PATTERN.findall(text)

    def _count_whole(self, text: str) -> int:
        return sum(self._count_word(word.encode())[-1] for word in self._split(text))

    def _count_word(self, word: bytes) -> list[int]:
        n_cached = 1
        for byte, prev_byte in zip(word, self._word, strict=False):
            if byte != prev_byte:
                break
            n_cached += 1
        last_tokens = self._last_tokens[:n_cached]
        counts = self._counts[:n_cached]
        lookup_token = self._tokens.get
        lookup_pair = self._may_follow.get
        for end in range(n_cached, len(word) + 1):
            for start in range(end - 1, -1, -1):
                token_id = lookup_token(word[start:end])
                if token_id is not None:
                    is_valid = lookup_pair(last_tokens[start] * _PAIR_BASE + token_id)
                    if (
                        is_valid
                        or is_valid is None
                        and self._learn_pair(last_tokens[start], token_id)
                    ):
                        break
            last_tokens.append(token_id)
            counts.append(counts[start] + 1)
        self._word, self._last_tokens, self._counts = word, last_tokens, counts
        return counts

    def _learn_pair(self, left: int, right: int) -> bool:
        """Return whether a token pair is unchanged by BPE merging, and cache the result."""
        if len(self._may_follow) >= _MAX_CACHED_PAIRS:
            self._may_follow.clear()
        merged_ids = [
            token.id
            for token in self._merge(self._spelling[left] + self._spelling[right])
        ]
        is_valid = merged_ids == ([right] if left == _WORD_START else [left, right])
        self._may_follow[left * _PAIR_BASE + right] = is_valid
        return is_valid
