"""Tests for URL rules on handwritten cases, and for the rule index against brute-force matching."""

import random
import re

from pyspark.sql import functions as F

from marketpanel.llm.queries import read_reference_sql, url_verdicts
from marketpanel.llm.url_filter import apply_url_rules, build_rarest_token_index
from marketpanel.llm.url_rules import build_default_rules, build_pattern_rules
from tests.llm.support import uses_python_udf, with_clashing_columns
from tests.support import assert_same_rows, make_dataframe, run_sql, collect_sorted_rows


def pages(spark, rows):
    return with_clashing_columns(
        make_dataframe(spark, rows, "page_id long, url string")
    )


def make_block_rules(spark, patterns):
    patterns_df = make_dataframe(
        spark, [[pattern] for pattern in patterns], "pattern string"
    )
    return build_pattern_rules(patterns_df.withColumn("action", F.lit("block")))


def test_sample_pages_match_reference_sql_without_python_udfs(spark, market_dir):
    verdicts = url_verdicts(spark, market_dir)
    assert_same_rows(
        verdicts.toArrow(), run_sql(market_dir, read_reference_sql("url_verdicts"))
    )
    assert not uses_python_udf(verdicts)


def test_applies_longest_site_rule_and_falls_back_to_patterns(spark):
    cases = {
        "http://A.Example.COM/en/x?q#f": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "x://www.example.com/en/": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "http://a.org/x.net/es/?u=y://net/es/": ("a.org", "/x.net/es/", None, "allow"),
        "http://net/fr/"
        + "x" * 200_000: ("net", "/fr/" + "x" * 200_000, "net/fr/", "block"),
        "http://É.ads-a.org/": ("É.ads-a.org", "/", "||ads-", "block"),
        "http://roads-a.org/": ("roads-a.org", "/", None, "allow"),
        "http://ads-a.com/": ("ads-a.com", "/", "com/", "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(cases), (None, None), (None, None)]
    verdicts = apply_url_rules(pages(spark, rows), build_default_rules(spark)).drop(
        "kind"
    )
    expected = [(page_id, *cases[url]) for page_id, url in rows[-2:] + rows[:-2]]
    assert collect_sorted_rows(verdicts) == expected


def test_indexed_lookup_matches_brute_force(spark):
    rng = random.Random(0)
    parts = ["ab", "c", "d1", ".", "/", "-"]
    targets = ["".join(rng.choices(parts, k=9)) for _ in range(400)]
    operator_regexes = {"||": r"^([^/?]*\.)?", "*": ".*", "^": r"([^\w.%-]|$)", "": ""}
    regexes = {}
    for _ in range(60):
        pieces = [rng.choice(["||", ""]), *rng.choices([*parts, "*", "^"], k=4)]
        regexes["".join(pieces)] = "".join(
            operator_regexes.get(piece, re.escape(piece)) for piece in pieces
        )
    urls = pages(spark, enumerate(f"http://{target}" for target in targets))
    verdicts = apply_url_rules(urls, make_block_rules(spark, [*regexes, None, ""]))
    for (_, rule), target in zip(
        collect_sorted_rows(verdicts, "page_id", "rule"), targets, strict=True
    ):
        matching_patterns = [
            pattern for pattern, regex in regexes.items() if re.search(regex, target)
        ]
        assert rule == max(
            matching_patterns, key=lambda pattern: (len(pattern), pattern), default=None
        )


def test_indexes_rule_by_rarest_whole_token(spark):
    occurrences = make_dataframe(spark, [["www"]] * 3 + [["shop"]], "token string")
    index = build_rarest_token_index(
        make_block_rules(spark, ["||www.shop.part", "*part*"]), occurrences
    )
    assert collect_sorted_rows(index, "rule", "token") == [
        ("*part*", ""),
        ("||www.shop.part", "shop"),
    ]


def test_handles_empty_pages_or_rules(spark):
    assert apply_url_rules(pages(spark, []), build_default_rules(spark)).count() == 0
    verdicts = apply_url_rules(
        pages(spark, [(1, "http://a.com/")]), make_block_rules(spark, []), "block"
    )
    assert collect_sorted_rows(verdicts, "rule", "verdict") == [(None, "block")]
