"""URL filtering with rules indexed by their rarest literal token.

An equi-join on tokens finds the few candidate rules for each URL, and only their regexes are
evaluated. Token frequencies come from the URLs themselves, so a rule is not indexed by a hot host's
tokens if it has a rarer one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.corpus import ascii_lower, null_to_empty
from marketpanel.llm.url_rules import tokenize_url
from marketpanel.operators.joins import broadcast_if_small
from marketpanel.storage.scratch import materialize_as_table

_HOST_PATH_QUERY = "://([^/?#]*)([^?#]*)([^#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default_action: str = "allow"
) -> DataFrame:
    """Apply the highest-priority matching rule to each `url`. See `url_rules` to build `rules`.

    Returns `page_id`, `host`, `path`, `rule`, `kind` and `verdict` (the rule's action). On a tie,
    `block` takes precedence over `allow`. Unmatched URLs get a null rule and `default_action`.

    A null URL, or one without `://`, has an empty host and path. Every row is evaluated, including
    duplicates and rows with a null ID. Empty input returns an empty result.
    """
    host, path, query = (
        F.regexp_extract(null_to_empty("url"), _HOST_PATH_QUERY, n) for n in (1, 2, 3)
    )
    urls = pages.select(
        "page_id",
        ascii_lower(host).alias("host"),
        path.alias("path"),
        F.concat(ascii_lower(host), path, query).alias("target"),
    )
    tokens = urls.select(
        "target", F.explode(tokenize_url(F.col("target"))).alias("token")
    )
    index = broadcast_if_small(
        materialize_as_table(build_rarest_token_index(rules, tokens))
    )
    matches = tokens.join(index, "token").filter(F.rlike("target", "regex"))
    best_rule = F.max(F.struct("priority", "action", "rule", "kind")).alias("best")
    # Spark's skew join handling splits a hot URL only if both sides are shuffled just for the join.
    best_matches = matches.groupBy("target").agg(best_rule).hint("rebalance")
    return urls.join(best_matches, "target", "left").select(
        "page_id",
        "host",
        "path",
        "best.rule",
        "best.kind",
        F.coalesce("best.action", F.lit(default_action)).alias("verdict"),
    )


def build_rarest_token_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each distinct rule with a non-null action by its rarest `token` in `url_tokens`."""
    rule_tokens = rules.dropna(subset="action").withColumn("token", F.explode("tokens"))
    distinct_tokens = broadcast_if_small(rule_tokens.select("token").distinct())
    token_counts = (
        url_tokens.join(distinct_tokens, "token", "left_semi").groupBy("token").count()
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), "token")
    return (
        rule_tokens.join(token_counts, "token", "left")
        .groupBy("rule", "kind", "action", "priority", "regex")
        .agg(F.min_by("token", sort_key).alias("token"))
    )
