"""Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019): a locality-sensitive hash for edit similarity.

Standard MinHash treats a text as an unordered set of shingles. Order MinHash tags each shingle with its
occurrence number to account for repeats, and builds each signature from the few lowest-hashing shingles
in their original text order, which makes it sensitive to reordered passages.
"""

from dataclasses import dataclass

import numpy as np

from pulseloom.llm.arrays import (
    TokenizedTexts,
    hash_strings,
    occurrence_numbers,
    lengths_to_offsets,
    offsets_to_segment_ids,
    mix_bits,
)

_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_HIGH_32_MASK = ~_LOW_32_MASK


@dataclass(frozen=True)
class OrderMinHash:
    """Compute Order MinHash signatures over word shingles.

    Texts with Jaccard similarity J and no reordering share a signature with probability J ** n_minima.

    A single edit changes up to ``shingle_words`` shingles. With every fifth word changed, two-word shingles
    still give J = 3 / 7, while five-word shingles have no overlap.
    """

    shingle_words: int = 2
    n_minima: int = 3
    n_signatures: int = 128
    seed: int = 1

    def sketch(self, words: TokenizedTexts) -> np.ndarray:
        """Return one row of 64-bit signatures per text. A text with too few shingles reuses its first shingle."""
        shingles, offsets = self._shingles(words)
        tagged_hashes = (
            mix_bits(
                shingles
                + occurrence_numbers(shingles >> 32, offsets_to_segment_ids(offsets))
            )
            & _HIGH_32_MASK
        )
        positions = np.arange(len(shingles), dtype=np.uint64)
        multipliers = (
            mix_bits(np.arange(self.n_signatures, dtype=np.uint64) + (self.seed << 32))
            | 1
        )

        # An odd multiplier permutes the high 32 bits. The low 32 bits store the position, so min also gives argmin.
        min_positions = np.empty(
            (self.n_minima, len(offsets) - 1, self.n_signatures), np.int64
        )
        ranks = np.empty_like(tagged_hashes)
        for signature_idx, multiplier in enumerate(multipliers):
            np.multiply(tagged_hashes, multiplier, out=ranks)
            ranks |= positions
            for argmins in min_positions[:, :, signature_idx]:
                argmins[:] = np.minimum.reduceat(ranks, offsets[:-1]) & _LOW_32_MASK
                ranks[argmins] |= _HIGH_32_MASK

        signatures = multipliers
        for ordered_positions in np.sort(min_positions, axis=0):
            signatures = mix_bits(signatures + shingles[ordered_positions])
        return signatures.view(np.int64)

    def _shingles(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of shingle hashes and each text's offset into it.

        Texts are padded at both ends so that even a short text retains enough shingles after an edit.
        """
        hashes = hash_strings(words.distinct)[words.codes]
        pad_width = self.shingle_words - 1
        offsets = lengths_to_offsets(np.diff(words.offsets) + pad_width)
        padded = np.zeros(offsets[-1] + pad_width, np.uint64)
        padded[
            np.arange(len(hashes))
            + pad_width * (offsets_to_segment_ids(words.offsets) + 1)
        ] = hashes
        shingles = np.zeros(offsets[-1], np.uint64)
        for shift in range(self.shingle_words):
            shingles = mix_bits(shingles + padded[shift : shift + len(shingles)])
        return shingles, offsets
