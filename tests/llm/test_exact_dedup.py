"""Tests for exact deduplication against handwritten cases and a dictionary-based reference."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from marketpanel.llm.exact_dedup import find_exact_duplicates, find_canonical_indices
from marketpanel.llm.queries import exact_dedup, read_reference_sql
from tests.llm.support import documents, prose
from tests.support import assert_same_rows, run_sql, collect_sorted_rows


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[ \t-\r]+", " ", text or "").encode()].append(doc_id)
    return sorted(
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            hashlib.sha256(text).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    )


def test_sample_corpus_matches_reference_sql(spark, market_dir):
    expected = run_sql(market_dir, read_reference_sql("exact_dedup"))
    assert_same_rows(exact_dedup(spark, market_dir).toArrow(), expected)


def test_normalizes_only_ascii_whitespace_runs(spark):
    rows = [
        (5, "a  b"),
        (3, "a\t\r\nb"),
        (9, "a\x0bb"),
        (1, " a b"),
        (2, "A b"),
        (4, "a\xa0b"),
    ]
    actual = collect_sorted_rows(
        find_exact_duplicates(documents(spark, rows)), "doc_id", "keep_id", "group_size"
    )
    assert actual == [(1, 1, 1), (2, 2, 1), (3, 3, 3), (4, 4, 1), (5, 3, 3), (9, 3, 3)]


def test_handles_nulls_and_duplicate_rows(spark):
    rows = [(1, None), (2, ""), (3, "x"), (3, "x"), (None, "x"), (None, None)]
    actual = collect_sorted_rows(
        find_exact_duplicates(documents(spark, rows)),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    )
    assert actual == [(1, 1, 2, True), (2, 1, 2, False), (3, 3, 2, True)]


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("table_bytes", [32 << 20, 2_000])
def test_bucket_overflow_and_skewed_groups_do_not_affect_results(spark, table_bytes):
    rows = [(i, prose(0 if i % 3 == 0 else i % 250, 12)) for i in range(900, 0, -1)]
    rows += [(1000, prose(1, 200_000)), (1001, prose(1, 200_000))]
    assert collect_sorted_rows(
        find_exact_duplicates(documents(spark, rows), table_bytes)
    ) == brute_force(rows)


def test_hash_table_resolves_collisions_by_content():
    canonical_indices = find_canonical_indices(
        [b"a", b"b", b"a", b"b", b"c"], [7] * 5, np.array([9, 1, 4, 6, 2])
    )
    assert canonical_indices.tolist() == [2, 1, 2, 1, 4]
