"""Feature hashing for text: words, prefixes, word shapes and consecutive repeated words."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa

from marketpanel.llm.batches import split_words

FEATURE_BITS = 20
# Measured in characters.
_PREFIX_LENGTHS = (4, 6)
# Added to each text's word count so that a single word cannot dominate a very short text.
_SMOOTHING_WORDS = 20
_CELL_BATCH_SIZE = 1 << 15
_ALPHANUMERIC = re.compile(r"[^\W_]+")


class SparseRows(NamedTuple):
    """A sparse COO matrix with `count` rows and `values[k]` at (`rows[k]`, `columns[k]`)."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product in batches to avoid copying the matrix."""
        product = np.zeros(self.count)
        for start in range(0, len(self.values), _CELL_BATCH_SIZE):
            batch = slice(start, start + _CELL_BATCH_SIZE)
            np.add.at(
                product,
                self.rows[batch],
                self.values[batch] * weights[self.columns[batch]],
            )
        return product

    def only(self, column_mask: np.ndarray) -> "SparseRows":
        """Return a matrix of the same shape with all columns outside `column_mask` zeroed."""
        mask = column_mask[self.columns]
        return SparseRows(
            self.count, self.rows[mask], self.columns[mask], self.values[mask]
        )

    def transposed(self) -> "SparseRows":
        return SparseRows(2**FEATURE_BITS, self.columns, self.rows, self.values)


def compute_hashed_features(texts: pa.Array) -> SparseRows:
    """Return one row per text with the square root of each feature's smoothed relative frequency.

    Relative frequencies barely depend on text length, and the square root gives more weight to
    rare but informative words.
    """
    words = split_words(texts)
    lengths = np.diff(words.offsets)
    rows = np.arange(len(texts)).repeat(lengths) << FEATURE_BITS
    is_repeat = (words.codes[1:] == words.codes[:-1]) & (rows[1:] == rows[:-1])
    flat_indices = [rows[1:][is_repeat]]
    for names in _feature_names(words.vocabulary):
        hashes = [
            crc32(name.encode()) % 2**FEATURE_BITS if name else -1 for name in names
        ]
        columns = np.array(hashes, np.int64)[words.codes]
        flat_indices.append((rows | columns)[columns >= 0])

    unique_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, columns = np.divmod(unique_indices, 2**FEATURE_BITS)
    return SparseRows(
        len(texts), rows, columns, np.sqrt(counts / (lengths[rows] + _SMOOTHING_WORDS))
    )


def _feature_names(words: list[str]) -> Iterator[list[str]]:
    """Yield one list per feature type with each word's feature name, or "" if it has none.

    Prefix features let out-of-vocabulary words share weights with related words seen in training.
    """
    normalized = [word.strip(string.punctuation).lower() for word in words]
    yield normalized
    yield [f" {_word_shape(word)}" for word in words]
    for length in _PREFIX_LENGTHS:
        yield [
            f"{word[:length]} " if len(word) >= length else "" for word in normalized
        ]


def _word_shape(word: str) -> str:
    """Return the case and punctuation pattern, e.g. `A!!` for `BUY!!` and `a,` for `now,`."""
    placeholder = "A" if word.isupper() else "a"
    return placeholder if word.isalnum() else _ALPHANUMERIC.sub(placeholder, word)
