"""Anchors (minimizers): content-defined window keys that adjacent windows usually share.

A window's anchor is the minimum hash of its fixed-length substrings (Roberts et al., "Reducing
Storage Requirements for Biological Sequence Comparison", 2004). Identical windows have the same
anchor, so partitioning text by anchor co-locates them without shuffling each window separately.
"""

from collections.abc import Callable

import numpy as np

from marketpanel.llm.batches import run_bounds

# A run of consecutive windows sharing an anchor. `recurs` marks anchors known to occur twice.
RUN_DTYPE = np.dtype(
    [
        ("anchor", "i8"),
        ("doc_id", "i8"),
        ("start", "i4"),
        ("windows", "i2"),
        ("recurs", "?"),
    ]
)
_MAX_RUN_WINDOWS = 256
_WINDOW_BATCH_SIZE = 1 << 16


def compute_anchor_runs(
    doc_id: int, data: bytes, window: int, anchor_bytes: int
) -> np.ndarray:
    """Return anchor runs that cover every `window`-byte substring of `data` exactly once."""
    run_batches = [np.empty(0, RUN_DTYPE)]
    for offset in range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE):
        chunk = np.frombuffer(
            data[offset : offset + _WINDOW_BATCH_SIZE + window - 1], np.uint8
        )
        hashes = _sliding_reduce(chunk.astype(np.int64), anchor_bytes, _combine_hashes)
        anchors = _sliding_reduce(
            hashes, window - anchor_bytes + 1, lambda a, b, _: np.minimum(a, b)
        )
        bounds = _split_long_runs(run_bounds(anchors))

        runs = np.zeros(len(bounds) - 1, RUN_DTYPE)
        runs["anchor"], runs["doc_id"] = anchors[bounds[:-1]], doc_id
        runs["start"], runs["windows"] = offset + bounds[:-1], bounds[1:] - bounds[:-1]
        # If the hash leaving a window is still the next window's minimum, it occurs at least twice.
        repeat_positions = (hashes[: len(anchors) - 1] == anchors[1:]).nonzero()[0]
        runs["recurs"][bounds.searchsorted(repeat_positions, "right") - 1] = True
        run_batches.append(runs)
    return run_batches[-1] if len(run_batches) <= 2 else np.concatenate(run_batches)


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values, doubling the covered width at every step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:], covered)
        covered += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, covered: int) -> np.ndarray:
    """Compute the polynomial hash of two concatenated strings from their individual hashes."""
    combined = left * pow(0x1E3779B97F4A7C15, covered, 2**63)
    combined += right
    return combined


def _split_long_runs(bounds: np.ndarray) -> np.ndarray:
    """Split runs longer than `_MAX_RUN_WINDOWS`, since periodic text yields unbounded runs."""
    long_runs = (bounds[1:] - bounds[:-1] > _MAX_RUN_WINDOWS).nonzero()[0]
    splits = [
        np.arange(bounds[run], bounds[run + 1], _MAX_RUN_WINDOWS)[1:]
        for run in long_runs
    ]
    return np.sort(np.concatenate([bounds, *splits])) if splits else bounds
