"""Word shingle sets, MinHash sketches, and exact Jaccard clustering of small groups of sets."""

from collections.abc import Callable
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from marketpanel.llm.batches import lengths_to_offsets, run_bounds, mix64, split_words

SKETCH_SIZE = 128
_PERMUTATIONS = (
    mix64(np.arange(1, SKETCH_SIZE + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_SHINGLE_BATCH_SIZE = 1024


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `width` words as sorted 64-bit hashes.

    ASCII letters are lowercased. A text shorter than `width` words yields a single shingle, and a
    text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocab_hashes = [
        xxhash.xxh3_64_intdigest(word.encode()) for word in words.vocabulary
    ]
    # Zero padding stops shingles from spanning texts and completes a short text's only shingle.
    pad_positions = np.repeat(words.offsets[1:], width)
    hashes = np.insert(np.array(vocab_hashes, np.uint64)[words.codes], pad_positions, 0)
    rolling_hashes = np.zeros(len(hashes) - width + 1, np.uint64)
    for shift in range(width):
        rolling_hashes *= np.uint64(0x9E3779B97F4A7C15)
        rolling_hashes += hashes[shift : shift + len(rolling_hashes)]
    rolling_hashes = mix64(rolling_hashes)

    shingle_sets = []
    for text_index, (word_start, word_end) in enumerate(
        pairwise(words.offsets.tolist())
    ):
        start = word_start + text_index * width
        n_words = word_end - word_start
        shingles = np.sort(
            rolling_hashes[start : start + max(n_words - width + 1, min(n_words, 1))]
        )
        shingle_sets.append(shingles[run_bounds(shingles)[:-1]])
    return shingle_sets


def compute_minhash_sketch(shingles: np.ndarray) -> bytes:
    """Return the low 16 bits of the minimum hash under each of `SKETCH_SIZE` permutations."""
    min_hashes = np.full(SKETCH_SIZE, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        batch = shingles[start : start + _SHINGLE_BATCH_SIZE, None].astype(np.uint32)
        np.minimum(min_hashes, (batch * _PERMUTATIONS).min(axis=0), out=min_hashes)
    return min_hashes.astype(np.uint16).tobytes()


def sketch_matrix(sketches: pa.Array) -> np.ndarray:
    """Convert a column of sketches to a matrix with one row per sketch."""
    buffer = b"".join(sketches.to_numpy(zero_copy_only=False))
    return np.frombuffer(buffer, np.uint16).reshape(-1, SKETCH_SIZE)


def find_component_roots(
    n_nodes: int, is_adjacent: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the lowest node index in each node's connected component.

    `is_adjacent(node, candidates)` returns a mask of the `candidates` with an edge to `node`. Every
    pair is checked unless already connected, so a near-duplicate cluster takes roughly linear time.
    """
    roots = np.arange(n_nodes)
    unvisited = np.arange(n_nodes)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            neighbor_mask = is_adjacent(frontier.pop(), unvisited)
            roots[unvisited[neighbor_mask]] = root
            frontier.extend(unvisited[neighbor_mask])
            unvisited = unvisited[~neighbor_mask]
    return roots


def cluster_by_jaccard(
    shingle_sets: list[np.ndarray], threshold: Fraction
) -> np.ndarray:
    """Return component roots of non-empty sets, linked by Jaccard similarity >= `threshold`."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    unique_shingles, codes = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    offsets = lengths_to_offsets(sizes)
    encoded_sets = pa.LargeListArray.from_arrays(offsets, codes)

    def is_similar(node: int, candidates: np.ndarray) -> np.ndarray:
        in_node_set = np.zeros(len(unique_shingles), bool)
        in_node_set[codes[offsets[node] : offsets[node + 1]]] = True
        candidate_sets = encoded_sets.take(candidates)
        intersection_sizes = np.add.reduceat(
            in_node_set[candidate_sets.values.to_numpy()],
            candidate_sets.offsets.to_numpy()[:-1],
        )
        union_sizes = sizes[node] + sizes[candidates] - intersection_sizes
        return (
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )

    return find_component_roots(len(shingle_sets), is_similar)
