"""Tokenize batches of texts into flat arrays and hash their word n-grams."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Byte translation tables for tokenization. Bytes mapped to ASCII whitespace act as delimiters.
IDENTITY_TABLE = bytes(range(256))
LOWERCASE_TABLE = IDENTITY_TABLE.lower()
# Like LOWERCASE_TABLE, but every non-alphanumeric ASCII character is a delimiter.
ALPHANUMERIC_TABLE = bytes(
    byte if byte > 0x7F or chr(byte) in string.ascii_lowercase + string.digits else 0x20
    for byte in LOWERCASE_TABLE
)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order, dictionary-encoded against ``vocabulary``."""

    codes: np.ndarray
    vocabulary: pa.StringArray
    rows: np.ndarray
    """The index of the text that each word belongs to."""
    counts: np.ndarray
    """The number of words in each text."""

    @staticmethod
    def of(texts: Sequence[bytes], table: bytes) -> "Words":
        """Apply the byte translation ``table`` to UTF-8 texts and split on ASCII whitespace."""
        cleaned = pa.array(
            [text.translate(table).strip() or None for text in texts], pa.binary()
        )
        word_lists = pc.ascii_split_whitespace(cleaned.view(pa.string()))
        encoded = word_lists.flatten().dictionary_encode()
        counts = word_lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        rows = np.repeat(np.arange(len(texts)), counts)
        return Words(encoded.indices.to_numpy(), encoded.dictionary, rows, counts)

    @property
    def starts(self) -> np.ndarray:
        """The offset of each text's first word in ``codes``."""
        return np.cumsum(self.counts) - self.counts

    def windows(self, values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and hash of every ``width``-word n-gram within a text.

        ``values`` has one entry per word. Each 64-bit hash is computed from the n-gram's entries.
        """
        n_windows = max(0, len(values) - width + 1)
        hashes = np.zeros(n_windows, np.uint64)
        for i in range(width):
            hashes = _mix_hashes(hashes, values[i : i + n_windows])
        offsets = np.flatnonzero(
            self.rows[:n_windows] == self.rows[width - 1 : width - 1 + n_windows]
        )
        return offsets, hashes[offsets]

    def shingle_sets(self, width: int) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

        A shorter text yields one shingle of all its words, and a text with no words yields none.
        """
        vocab_bytes = self.vocabulary.view(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64
        )[self.codes]
        _, hashes = self.windows(word_hashes, width)
        shingles_by_row = np.split(
            hashes, np.cumsum(np.maximum(self.counts - width + 1, 0))[:-1]
        )

        short_rows = np.flatnonzero((self.counts > 0) & (self.counts < width))
        starts = self.starts[short_rows]
        text_hashes = np.zeros(len(short_rows), np.uint64)
        for i in range(width - 1):
            has_word = self.counts[short_rows] > i
            text_hashes[has_word] = _mix_hashes(
                text_hashes[has_word], word_hashes[starts[has_word] + i]
            )
        for index, row in enumerate(short_rows):
            shingles_by_row[row] = text_hashes[index : index + 1]
        return [_distinct(shingles.view(np.int64)) for shingles in shingles_by_row]


def lookup_word_ids(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the index of each word in ``vocabulary``, or -1 if it is not found."""
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy().astype(np.int64)


def count_pairs(
    rows: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row, id) pairs and their counts, skipping ids of -1."""
    is_known = ids >= 0
    pairs, counts = np.unique(rows[is_known] << 32 | ids[is_known], return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def _mix_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix values into running hashes, using the constants of the SplitMix64 finaliser."""
    mixed = hashes + values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))
