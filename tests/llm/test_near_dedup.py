"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import re
from collections import defaultdict

import numpy as np
import pytest

from marketpanel.llm.chosen_path import ChosenPathForest
from marketpanel.llm.corpus import read_table
from marketpanel.llm.near_dedup import find_near_duplicates
from marketpanel.llm.queries import near_dedup
from marketpanel.llm.shingles import compute_minhash_sketch
from tests.llm.support import documents, replace_words, prose, words
from tests.support import collect_sorted_rows


def brute_force(rows):
    shingle_sets = {}
    inverted_index = defaultdict(set)
    for doc_id, text in rows:
        tokens = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        starts = range(max(len(tokens) - 4, bool(tokens)))
        shingle_sets[doc_id] = {tuple(tokens[start : start + 5]) for start in starts}
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].add(doc_id)
    component = {}
    for root in sorted(shingle_sets):
        frontier = [] if root in component else [root]
        component.setdefault(root, root)
        while frontier:
            shingles = shingle_sets[frontier.pop()]
            for candidate in (
                set().union(*(inverted_index[shingle] for shingle in shingles))
                - component.keys()
            ):
                if 100 * len(shingles & shingle_sets[candidate]) >= 75 * len(
                    shingles | shingle_sets[candidate]
                ):
                    component[candidate] = root
                    frontier.append(candidate)
    return sorted(
        (i, len(shingle_sets[i]), component[i], component[i] == i) for i in shingle_sets
    )


def test_sample_corpus_matches_brute_force(spark, market_dir):
    rows = collect_sorted_rows(
        read_table(spark, market_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(near_dedup(spark, market_dir)) == brute_force(rows)


def test_handles_threshold_boundary_transitive_matches_and_edge_cases(spark):
    at_threshold = words(1, 104)
    below_threshold = words(2, 104)
    chain = words(3, 200)
    rows = [
        (1, " ".join(at_threshold)),
        (2, " ".join(at_threshold[:79])),
        (3, " ".join(below_threshold)),
        (4, " ".join(below_threshold[:78])),
        *(
            (10 + step, " ".join(chain[8 * step : 8 * step + 100]))
            for step in range(10)
        ),
        *enumerate(
            [None, "", " \n", "Two words", " two\tWORDS ", "two", "É", "é", "a " * 9],
            30,
        ),
        (40, prose(4, 100_000)),
        (41, replace_words(prose(4, 100_000), 1, 500)),
    ]
    actual = collect_sorted_rows(
        find_near_duplicates(documents(spark, [*rows, *rows[:3], (None, "two words")]))
    )
    assert actual == brute_force(rows)
    component = {doc_id: root for doc_id, _, root, _ in actual}
    assert [component[i] for i in (2, 4, 19, 31, 34, 37, 41)] == [
        1,
        4,
        10,
        31,
        33,
        37,
        40,
    ]


def test_handles_clusters_and_boilerplate_exceeding_task_size(spark):
    rows = [(i, replace_words(prose(1, 150), i, i % 7)) for i in range(1, 150)]
    rows += [(i, f"{prose(2, 80)} {prose(i // 2, 40)} end{i}") for i in range(200, 400)]
    forest = ChosenPathForest(leaf_size=4, max_depth=5)
    actual = find_near_duplicates(documents(spark, rows), forest, task_shingles=15_000)
    assert collect_sorted_rows(actual) == brute_force(rows)


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_forest_meets_target_recall_at_threshold_and_max_depth():
    forest = ChosenPathForest(recall=0.9)
    rng = np.random.default_rng(0)
    hits = []
    roots = np.arange(forest.tree_count(), dtype=np.uint64)
    for _ in range(500):
        shingles = rng.integers(2**63, size=400, dtype=np.uint64)
        pair = compute_minhash_sketch(shingles[:350]) + compute_minhash_sketch(
            shingles[50:]
        )
        sketches = np.frombuffer(pair, np.uint16).reshape(2, -1)
        rows = np.arange(2).repeat(len(roots))
        nodes = np.tile(roots, 2)
        for _ in range(forest.max_depth):
            rows, nodes = forest.branch(sketches, rows, nodes)
        hits.append(len(set(nodes)) < len(nodes))
    assert np.mean(hits) > 0.87


def test_rejects_unattainable_recall():
    with pytest.raises(ValueError, match="recall"):
        ChosenPathForest(recall=1.0).tree_count()
