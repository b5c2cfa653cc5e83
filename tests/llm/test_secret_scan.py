"""Tests for secret scanning and guess cost estimation. All credentials here are fake."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketpanel.llm.guess_cost import (
    find_min_cost_segmentation,
    guess_bits,
    generate_candidate_segments,
)
from marketpanel.llm.queries import secret_spans
from marketpanel.llm.secret_scan import COMMON_PASSWORDS, find_secrets, build_word_ranks
from tests.llm.support import documents, prose
from tests.support import collect_sorted_rows

RANKS = {word: rank for rank, word in enumerate(COMMON_PASSWORDS, 1)}
SPANS = {
    '𝔘 API_Key" = "abcdef" token=abcde': "assign:2:20",
    "token=a.secret: abcdef": "assign:0:14",
    "ſecret=aaaaaa": "",
    f"AKIA{'Z' * 15} xAKIA{'Z' * 16}": "access:21:41",
    f"{'a' * 23} secret:{'0f' * 12}": "assign:24:55,hex:31:55",
    "pwd = k9#Lq2!vZx; pin: 0000; pwd = P@ssw0rd1987; pwd=qwertyuiop": "credential:6:16",
    "password=k9#Lq2!vZx": "credential:9:19",
    "db://app:k9Lq2vZx7@host": "credential:9:18",
    "x" * 500_000 + " Bearer k9Lq2vZx7": "credential:500008:500017",
    "": "",
    None: "",
}


def test_reports_spans_for_patterns_credentials_and_edge_cases(spark, tmp_path):
    rows = [(0, next(iter(SPANS))), *enumerate(SPANS)]
    docs = documents(spark, [*rows, (None, "token=abcdef")])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for actual, (doc_id, text) in zip(
        collect_sorted_rows(secret_spans(spark, str(tmp_path))), rows, strict=True
    ):
        spans = SPANS[text]
        expected_hash = hashlib.sha256(
            b"" if "credential" in spans else spans.encode()
        ).hexdigest()
        assert actual == (
            doc_id,
            *map(spans.count, ("assign", "access", "hex")),
            expected_hash,
            spans,
        )


def test_corpus_words_are_not_flagged_as_secrets(spark):
    docs = documents(
        spark, [(1, "pwd: Erforderlich"), (2, f"erforderlich {prose(1, 50)}")]
    )
    assert [
        len(spans) for _, spans in collect_sorted_rows(find_secrets(docs, RANKS))
    ] == [1, 0]
    assert collect_sorted_rows(find_secrets(docs, build_word_ranks(docs))) == [
        (1, []),
        (2, []),
    ]


@pytest.mark.parametrize(
    "text",
    [
        "pwd: xkqjzvbwmtrp",
        "host {} has pwd: xkqjzvbwmtrp",
        "host {} has pwd: xkqjzvbwmtrp, so type Xkqjzvbwmtrp",
    ],
)
def test_repeated_secret_is_not_treated_as_dictionary_word(spark, text):
    docs = documents(spark, [(i, text.format(i)) for i in range(20)])
    secrets = collect_sorted_rows(find_secrets(docs, build_word_ranks(docs)))
    assert [len(spans) for _, spans in secrets] == [1] * 20


def test_duplicate_texts_do_not_affect_word_ranks(spark):
    docs = documents(spark, enumerate(["zz zz zz", *["bb bb once"] * 5]))
    assert list(build_word_ranks(docs))[len(RANKS) :] == ["zz", "bb"]


def test_ranks_only_most_frequent_words_and_breaks_ties_alphabetically(spark):
    docs = documents(spark, [(1, "zz zz zz cc bb cc bb dd dd once")])
    assert list(build_word_ranks(docs, 3))[len(RANKS) :] == ["zz", "bb", "cc"]


def test_handles_empty_input(spark):
    assert build_word_ranks(documents(spark, [])) == RANKS
    assert find_secrets(documents(spark, []), RANKS).count() == 0


def test_segmentation_recognizes_each_pattern():
    value = "Dr4gon1987-06-23zxcvbnmxyxyxyxy%J"
    assert [
        (segment.pattern, value[segment.start : segment.end])
        for segment in find_min_cost_segmentation(value, RANKS)
    ] == [
        ("word", "Dr4gon"),
        ("date", "1987-06-23"),
        ("keyboard walk", "zxcvbnm"),
        ("repeat", "xyxyxyxy"),
        ("brute force", "%J"),
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(["my", "key", "19", "99", "asd", "a", "!", "İ"]), max_size=4
    )
)
def test_guess_bits_equals_minimum_segmentation_cost(pieces):
    value = "".join(pieces)
    segments = list(generate_candidate_segments(value, RANKS))

    def enumerate_costs(start):
        candidates = [segment for segment in segments if segment.start == start]
        return [
            candidate.bits + suffix_cost
            for candidate in candidates
            for suffix_cost in enumerate_costs(candidate.end)
        ] or [0]

    assert guess_bits(value, RANKS) == pytest.approx(min(enumerate_costs(0)))
