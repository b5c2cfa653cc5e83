"""Suffix array construction with the DC3 algorithm (difference cover {1, 2} modulo 3).

See Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction" (2006).
"""

import numpy as np

# Up to this length, three symbols or ranks can be packed into one 64-bit key.
MAX_LENGTH = 2**21 - 2


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order. Symbols must be >= 1."""
    length = len(symbols)
    if length > MAX_LENGTH:
        raise ValueError(
            f"At most {MAX_LENGTH} suffixes can be sorted at once, not {length}"
        )
    if length < 2:
        return np.arange(length)
    text = np.concatenate((symbols, [0, 0, 0]), dtype=np.int64)
    pairs = (text[:-1] << 21) | text[1:]

    sample = _sort_sample_suffixes(text, pairs)
    rank = np.zeros(length + 2, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    # Sort non-sample suffixes by their first symbol and the rank of the following sample suffix.
    keys = np.sort((text[:length:3] << 21) | rank[1 : length + 1 : 3])
    non_sample = sample[(keys & (2**21 - 1)) - 1] - 1

    # Merge by rank: a non-sample and a sample suffix both reach sample positions after one or two
    # symbols.
    sample = sample[sample < length]
    is_mod1 = sample % 3 == 1
    mod1, mod2 = sample[is_mod1], sample[~is_mod1]
    merge_positions = (
        np.arange(len(non_sample))
        + np.searchsorted((text[mod1] << 21) | rank[mod1 + 1], keys)
        + np.searchsorted(
            *((pairs[starts] << 21) | rank[starts + 2] for starts in (mod2, non_sample))
        )
    )
    merged = np.full(length, -1)
    merged[merge_positions] = non_sample
    merged[merged < 0] = sample
    return merged


def _sort_sample_suffixes(text: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Sort suffixes at offsets 1 or 2 modulo 3 by ranking their triples, recursing on ties."""
    length = len(text) - 3
    # The first half must end in a padded triple, or its suffixes would run into the second half.
    sample = np.concatenate((np.arange(1, length + 1, 3), np.arange(2, length, 3)))
    triples = (pairs[sample] << 21) | text[sample + 2]
    unique_triples, ranks = np.unique(triples, return_inverse=True)
    if len(unique_triples) < len(sample):
        return sample[build_suffix_array(ranks + 1)]
    sorted_sample = np.empty_like(sample)
    sorted_sample[ranks] = sample
    return sorted_sample
