"""Tests for benchmark decontamination against a brute-force comparison of windows and items."""

import math
import random
import re
from collections import Counter

from marketpanel.llm.corpus import read_table
from marketpanel.llm.decontamination import FULL_WEIGHT, Decontaminator
from marketpanel.llm.queries import benchmark_leaks
from marketpanel.llm.simhash import join_within_hamming_distance
from tests.llm.support import (
    documents,
    replace_words,
    prose,
    uses_python_udf,
    with_clashing_columns,
)
from tests.support import make_dataframe, collect_sorted_rows


def benchmark(spark, rows):
    return with_clashing_columns(
        make_dataframe(spark, rows, "item_id long, text string")
    )


def brute_force(docs, items):
    def shingles(tokens):
        return set(zip(*(tokens[shift:] for shift in range(5))))

    def squared_norm(shingle_set):
        return sum(
            math.ceil(FULL_WEIGHT / math.sqrt(item_counts[shingle] or 1)) ** 2
            for shingle in shingle_set
        )

    docs, items = (
        {i: re.findall(r"\w+", text.lower()) for i, text in rows}
        for rows in (docs, items)
    )
    item_counts = Counter(
        shingle for item in items.values() for shingle in shingles(item)
    )
    return sorted(
        (doc_id, start, item_id)
        for doc_id, tokens in docs.items()
        for item_id, item in items.items()
        for start in range(max(len(tokens) - len(item), 0) + 1)
        if (window := shingles(tokens[start : start + len(item)])) & shingles(item)
        and squared_norm(window & shingles(item))
        >= 0.75 * math.sqrt(squared_norm(window) * squared_norm(shingles(item)))
    )


def test_flags_sample_corpus_without_python_udfs(spark, market_dir):
    items = [
        text
        for (text,) in collect_sorted_rows(
            read_table(spark, market_dir, "benchmark"), "text"
        )
    ]
    docs = collect_sorted_rows(
        read_table(spark, market_dir, "documents"), "doc_id", "text"
    )
    flags = benchmark_leaks(spark, market_dir)
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in docs]
    assert collect_sorted_rows(flags, "doc_id", "contaminated") == expected
    assert not uses_python_udf(flags)


def test_finds_all_similar_windows(spark):
    items = [(i, f"{prose(99, 8)} {prose(i, 12 + 9 * (i // 2))}") for i in range(8)]
    docs = [
        (
            i,
            f"{prose(100 + i, i % 5 * 7)} {replace_words(items[i % 8][1], i, i % 3)} {prose(-i, i % 4)}",
        )
        for i in range(20, 60)
    ]
    docs.append((60, items[7][1].rsplit(" ", 3)[0]))
    leaks = Decontaminator().leaks(documents(spark, docs), benchmark(spark, items))
    assert collect_sorted_rows(leaks, "doc_id", "start", "item_id") == brute_force(
        docs, items
    )


def test_finds_edited_and_truncated_items_near_threshold(spark):
    items = [(i, prose(i, 24 + i % 3)) for i in range(60)]
    passages = [replace_words(text, i, 1) for i, text in items]
    passages += [text.rsplit(" ", 5)[0] for _, text in items]
    docs = [
        (i, f"{prose(100 + i, 3)} {passage} {prose(300 + i, 6)}")
        for i, passage in enumerate(passages)
    ]
    leaks = Decontaminator().leaks(documents(spark, docs), benchmark(spark, items))
    actual = collect_sorted_rows(leaks, "doc_id", "start", "item_id")
    assert len({doc_id for doc_id, _, _ in actual}) == len(docs)
    assert actual == brute_force(docs, items)


def test_handles_edge_case_documents_and_items(spark):
    instruction, item = prose(1, 20), prose(2, 60)
    items = [
        (1, item),
        (2, item),
        (3, None),
        (4, ""),
        (5, "too short"),
        (None, prose(3, 20)),
    ]
    items += [(10 + i, f"{instruction} {prose(10 + i, 10)}") for i in range(20)]
    docs = [
        (1, item.upper().replace(" ", ",\n")),
        (2, f"{prose(4, 100_000)} {item} {items[-1][1]}"),
        (3, f"{prose(5, 30)} {replace_words(item, 0, 1)} {prose(6, 30)}"),
        (4, f"{instruction} {prose(7, 10)}"),
        (5, f"too short {prose(2, 12)} {prose(3, 20)}"),
        (6, None),
        (7, ""),
        (8, f"{prose(2, 12)} {prose(3, 20)}"),
    ]
    docs_df = documents(spark, [*docs, docs[0], (None, item)])
    flags = collect_sorted_rows(
        Decontaminator().flag(docs_df, benchmark(spark, items)), "doc_id", "n_items"
    )
    assert flags == [
        (1, 1),
        (1, 1),
        (2, 2),
        (3, 1),
        (4, 0),
        (5, 1),
        (6, 0),
        (7, 0),
        (8, 0),
    ]


def test_finds_items_shorter_than_shingle_or_without_spaces(spark):
    # These items and documents are synthetic test data.
    items = ["Zorblat", "blue moon", "who ate it?", "one two three four"]
    items += ["小猫今天在花园里睡觉", "แมวนอนในสวน"]
    docs = [
        "zorblat",
        f"{prose(1, 9)} Blue, MOON",
        f"Who ate it {prose(2, 9)}",
        f"{prose(3, 7)} one two three four {prose(4, 7)}",
        "听说小猫今天在花园里睡觉了很久",
        "เจอแมวนอนในสวนเลย",
        "zorblats moon blue who ate 小猫今天不在家 one two three",
    ]
    docs = documents(spark, enumerate(docs))
    items = benchmark(spark, enumerate(items))
    flags = collect_sorted_rows(Decontaminator().flag(docs, items))
    assert flags == [*((i, True, 1, 1.0) for i in range(6)), (6, False, 0, 0.0)]


def test_handles_empty_documents_or_benchmark(spark):
    rows = [(1, prose(1, 20))]
    assert (
        Decontaminator().flag(documents(spark, []), benchmark(spark, rows)).count() == 0
    )
    flags = Decontaminator().flag(documents(spark, rows), benchmark(spark, []))
    assert collect_sorted_rows(flags) == [(1, False, 0, 0.0)]


def test_hamming_distance_join_matches_brute_force(spark):
    rng = random.Random(0)
    base = rng.getrandbits(64)
    fingerprints = [
        base ^ sum(1 << bit for bit in rng.sample(range(64), i % 20))
        for i in range(120)
    ]
    signed_rows = list(enumerate(value - (value >> 63 << 64) for value in fingerprints))
    probes, indexed = (
        make_dataframe(spark, signed_rows, f"{name} long, fingerprint long")
        for name in "ab"
    )
    assert collect_sorted_rows(
        join_within_hamming_distance(probes, indexed, 17, 6), "a", "b"
    ) == [
        (a, b)
        for a in range(120)
        for b in range(120)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 17
    ]
