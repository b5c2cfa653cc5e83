"""Tests for substring deduplication against a brute-force sliding-window scan."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketpanel.llm.corpus import read_table
from marketpanel.llm.queries import substring_dedup
from marketpanel.llm.substring_dedup import remove_duplicate_substrings
from marketpanel.llm.suffix_array import build_suffix_array
from tests.llm.support import documents, replace_words, prose
from tests.support import collect_sorted_rows


def brute_force(rows, window):
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", duplicate_mask)
        ]
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append((doc_id, len(data), spans, deduplicated))
    return results


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(1, 3), max_size=80))
def test_suffix_array_is_sorted(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(substring_dedup(spark, sample_dir)) == [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force(rows, 100)
    ]


def test_handles_boundaries_overlaps_and_edge_cases(spark):
    passage = prose(1, 100)
    rows = [
        (1, passage),
        (2, f"({passage[:99]})"),
        (3, f"<{passage[:100]}>"),
        (4, passage[200:260]),
        (5, passage[260:330]),
        (6, "a" * 101),
        (7, "é" * 3000),
        (8, "xyz" * 50_000),
        (9, f"{prose(2, 30_000)} {passage} {prose(2, 30_000)}"),
        (10, None),
        (11, ""),
    ]
    actual = collect_sorted_rows(
        remove_duplicate_substrings(documents(spark, [*rows, rows[0], (None, passage)]))
    )
    assert actual == brute_force(rows, 100)
    assert [actual[i][3] for i in (0, 2, 5)] == [passage.encode(), b"<>", b"a"]


@pytest.mark.parametrize("window", [1, 11])
def test_short_windows_on_binary_alphabet_match_brute_force(spark, window):
    rng = random.Random(window)
    rows = [(i, "".join(rng.choices("ab", k=rng.randrange(60)))) for i in range(60)]
    assert collect_sorted_rows(
        remove_duplicate_substrings(documents(spark, rows), window, 200)
    ) == brute_force(rows, window)


def test_handles_anchor_skew_from_boilerplate_and_duplicate_clusters(spark):
    rows = [
        (i, f"{prose(i % 40, 3)} {prose(0, 14)} {prose(i % 7, 4)} {i}")
        for i in range(300)
    ]
    rows += [(i, replace_words(prose(1, 80), i, i % 3)) for i in range(300, 450)]
    actual = remove_duplicate_substrings(documents(spark, rows), shard_bytes=1000)
    assert collect_sorted_rows(actual) == brute_force(rows, 100)


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0
