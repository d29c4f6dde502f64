"""Cache byte-level BPE tokenization so that each distinct word is encoded only once per task.

The byte-level pre-tokenizer never joins whitespace to a preceding visible character, or punctuation to
a letter. Text can therefore be split at those boundaries into chunks, typically a space and a word, that
are tokenized independently. Most chunks in a corpus are repeats, so the cache hit rate is high.
"""

import json
import os
from collections.abc import Callable
from functools import reduce
from operator import or_
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pulseloom.llm.arrays import lengths_to_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
CACHE_BYTES = 64 << 20

# Large enough to amortize the cost of rehashing the cached chunks for every slice.
CACHE_SLICE_BYTES = 4 << 20

# Maps texts to their concatenated 32-bit values and the number of text bytes that each value covers.
Encoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]

_PUNCTUATION = ".,;:!?"
_CHUNKS_PER_TEXT = 128


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer definition from a ``tokenizers`` JSON file, by default the one in ``$TOKENIZER_DIR``.

    Truncation and padding are disabled. Raises ``ValueError`` if chunks can't be tokenized independently.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    config = json.loads(Path(path).read_bytes())
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_byte_level = (
        "merges" in model
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
    )
    alters_text = config.get("normalizer") or pre_tokenizer.get("add_prefix_space")
    alters_merges = (
        model.get("dropout")
        or model.get("ignore_merges")
        or model.get("end_of_word_suffix")
    )
    spans_chunks = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(f" \n{_PUNCTUATION}")
        for token in config.get("added_tokens", [])
    )
    if not is_byte_level or alters_text or alters_merges or spans_chunks:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return json.dumps(
        config | {"truncation": None, "padding": None, "post_processor": None}
    )


class ChunkCache:
    """Size-bounded cache of encoder output, keyed by text chunk."""

    def __init__(self, encoder: Encoder, max_bytes: int = CACHE_BYTES):
        self._encode = encoder
        self._max_bytes = max_bytes
        self._forget()

    def apply(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts and return their concatenated values and the offsets that delimit each text."""
        if self._chunks.nbytes + self._values.nbytes > self._max_bytes:
            self._forget()
        data, text_offsets = _get_bytes_and_offsets(texts)
        is_boundary = _safe_split_mask(data)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        n_cached = len(self._chunks)

        # Dictionary encoding orders values by first occurrence, so cached chunks keep their indices.
        encoded = pa.concat_arrays(
            [self._chunks, _pieces(data, chunk_offsets)]
        ).dictionary_encode()
        if len(encoded.dictionary) > n_cached:
            self._values = pa.concat_arrays(
                [self._values, self._encode_chunks(encoded.dictionary[n_cached:])]
            )
            self._chunks = encoded.dictionary
        values, offsets = _get_bytes_and_offsets(
            self._values.take(encoded.indices[n_cached:])
        )
        return (
            values.view(np.int32),
            offsets[np.searchsorted(chunk_offsets, text_offsets)] // 4,
        )

    def _forget(self) -> None:
        self._chunks = self._values = pa.array([], pa.large_binary())

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode chunks in sorted order, concatenating them where safe to amortize per-call overhead."""
        order = pc.sort_indices(chunks)
        data, offsets = _get_bytes_and_offsets(chunks.take(order))
        is_text_start = ~_safe_split_mask(data)[offsets]
        is_text_start[::_CHUNKS_PER_TEXT] = True
        values, n_bytes = self._encode(
            _pieces(data, offsets[is_text_start]).cast(pa.large_string()).to_pylist()
        )
        value_offsets = np.searchsorted(lengths_to_offsets(n_bytes), offsets)
        return _pieces(values.astype(np.int32), 4 * value_offsets).take(
            pc.sort_indices(order)
        )


def _get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the raw bytes of a string array and the zero-based offsets of its elements."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _pieces(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0 to ``len(data)`` that marks where splitting doesn't affect tokenization.

    Only printable ASCII and U+00C0 to U+07FF are treated as visible, and only a to z as letters.
    Missing a safe boundary only makes a chunk longer.
    """
    ends_visible = (data > 0x20) & (data < 0x7F)
    ends_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_space, is_punctuation = (
        reduce(or_, (data == ord(char) for char in chars))
        for chars in (" \n", _PUNCTUATION)
    )
    is_safe = np.zeros(len(data) + 1, bool)
    is_safe[1:-1] = (
        ends_visible[:-1] & is_space[1:] | is_letter[:-1] & is_punctuation[1:]
    )
    return is_safe
