"""Tests for license scanning against handwritten cases and a brute-force block-template join."""

import random
from itertools import pairwise

import pytest

from marketpanel.llm.license_texts import TEMPLATES
from marketpanel.llm.licenses import scan_licenses
from marketpanel.llm.queries import license_labels
from tests.llm.support import documents, prose, uses_python_udf
from tests.support import make_dataframe, collect_sorted_rows


def make_templates(spark, rows):
    return make_dataframe(spark, rows, "label string, text string")


def test_labels_mentions_wrapped_notices_and_edge_cases(spark, tmp_path):
    notice = dict(TEMPLATES)["bsd"].replace("binary", "object").replace(", ", ",\n * ")
    rows = [
        (1, "The MIT-License, or the\nGENERAL public license; mit license"),
        (2, "permit license, MİT license, mit licenseé, license mit"),
        (3, f"{prose(1, 100_000)} {notice}"),
        (4, "Licensed under CC BY-NC 4.0. Apache License"),
        (5, None),
        (6, "?!"),
    ]
    docs = documents(spark, [*rows, rows[3], (None, "MIT License")])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labelled = license_labels(spark, str(tmp_path))
    assert collect_sorted_rows(labelled) == [
        (1, 10, 3, 1, 8, "gpl,mit", "gpl,mit", 1.0),
        (2, 8, 0, None, None, "", "", 0.0),
        (3, 100_021, 0, None, None, "", "bsd", 0.9),
        *[(4, 9, 1, 7, 7, "apache", "apache,cc-by-nc", 1.0)] * 2,
        (5, 0, 0, None, None, "", "", 0.0),
        (6, 0, 0, None, None, "", "", 0.0),
    ]
    assert not uses_python_udf(labelled)


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_candidate_filters_retain_all_matching_blocks(spark, percent):
    rng = random.Random(percent)

    def generate_tokens(max_length):
        return rng.choices(
            "abcdefg", [9, 5, 3, 2, 1, 1, 1], k=rng.randint(1, max_length)
        )

    docs = [generate_tokens(70) for _ in range(50)]
    template_tokens = [generate_tokens(11) for _ in range(25)]
    stride = max(map(len, template_tokens))
    expected = {
        (doc_id, start, str(label), len(shared_bigrams) / len(template_bigrams))
        for doc_id, text in enumerate(docs)
        for start in range(0, len(text), stride)
        for label, template_bigrams in enumerate(
            set(pairwise(tokens)) for tokens in template_tokens
        )
        if (
            shared_bigrams := template_bigrams
            & set(pairwise(text[start : start + 2 * stride + 1]))
        )
        and 100 * len(shared_bigrams) >= percent * len(template_bigrams)
    }
    templates = [
        (str(label), " ".join(tokens)) for label, tokens in enumerate(template_tokens)
    ]
    templates = make_templates(
        spark, [*templates, templates[0], (None, "a a"), ("none", None)]
    )
    docs_df = documents(spark, enumerate(map(" ".join, docs)))
    scanned = collect_sorted_rows(
        scan_licenses(docs_df, templates, [], percent / 100), "doc_id", "matches"
    )
    assert {
        (i, *match.values()) for i, matches in scanned for match in matches
    } == expected


def test_handles_empty_documents_or_templates(spark):
    assert (
        scan_licenses(
            documents(spark, []), make_templates(spark, TEMPLATES), []
        ).count()
        == 0
    )
    scanned = scan_licenses(
        documents(spark, [(1, "a b")]), make_templates(spark, []), [("x", "b")]
    )
    assert collect_sorted_rows(scanned) == [(1, 2, [{"word": 1, "label": "x"}], [])]
