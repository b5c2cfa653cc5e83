"""Helpers for the Arrow batches that tasks work on."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]


class TokenizedTexts(NamedTuple):
    """The words of many texts. Text `i` has the words `codes[offsets[i]:offsets[i + 1]]`."""

    vocabulary: list[str]
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split `texts` at ASCII white space, so that each distinct word is looked at only once."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(parts.values, "")
    words = parts.values.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[
        parts.offsets.to_numpy()
    ]
    return TokenizedTexts(
        array_to_list(words.dictionary), words.indices.to_numpy(), offsets
    )


def array_to_list(array: pa.Array | pa.ChunkedArray) -> list:
    """The strings or bytes of `array` as a list, several times faster than `to_pylist`."""
    return array.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where consecutive pieces of these `lengths` start, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def run_bounds(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal `keys` starts, and where the last one ends."""
    is_bound = np.ones(len(keys) + 1, bool)
    np.not_equal(keys[1:], keys[:-1], out=is_bound[1:-1])
    return is_bound.nonzero()[0]


def split_batches_by_size(
    batches: Batches, column: str, max_bytes: int = 2 << 20
) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches whose `column` holds at most `max_bytes` plus one value."""
    for batch in batches:
        starts = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
        for first, end in pairwise(run_bounds(starts // max_bytes)):
            yield batch.slice(first, end - first)


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """The same rows, which are sorted by `key`, in batches that never split a key's rows."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_start = run_bounds(batch[key].to_numpy())[-2]
        if last_start or (held and held[-1][key][0] != batch[key][0]):
            yield pa.concat_batches([*held, batch.slice(0, last_start)])
            held = []
        held.append(batch.slice(last_start))
    if held:
        yield pa.concat_batches(held)


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit `values` evenly, with the finalizer of the SplitMix64 generator."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
