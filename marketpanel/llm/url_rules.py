"""URL rules, each compiled to a regex and the literal tokens required for a match.

Rules are matched against `host/path?query`. A token is a maximal run of ASCII letters and digits.
Site and pattern rules are both compiled with column expressions, so rule lists can be any size.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.llm.corpus import ascii_lower, create_literal_df, null_to_empty

# The crawl policy, as (action, host, path).
SITE_POLICY = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
# Patterns that indicate adult content, gambling, spam, advertising or non-prose pages.
BLOCKLIST_PATTERNS = [
    "||adult-",
    "^porn^",
    ".xxx/",
    "||casino-",
    "-casino.",
    "-bets.",
    "-pills.",
    "||spam-",
    "||ads.",
    "||ads-",
    "/adserver/",
    "/wp-login.php",
    "/cart/*^add=",
    ".exe|",
]

# Site rules always take precedence over pattern rules.
_SITE_PRIORITY = 1 << 32
# Maps the wildcards in a regex-escaped pattern to their regex equivalents.
_WILDCARDS = {
    r"\\\*": ".*",
    r"\\\^": r"(?:[^\\w.%-]|\\z)",
    r"^\\\|\\\|": r"^(?:[^/?]*\\.)?",
    r"^\\\|": "^",
    r"\\\|\z": r"\\z",
}


def build_default_rules(spark: SparkSession) -> DataFrame:
    """Build the `SITE_POLICY` rules plus lower-priority block rules for `BLOCKLIST_PATTERNS`."""
    sites = create_literal_df(spark, SITE_POLICY, "action", "host", "path")
    blocklist = [("block", pattern) for pattern in BLOCKLIST_PATTERNS]
    return build_site_rules(sites).union(
        build_pattern_rules(create_literal_df(spark, blocklist, "action", "pattern"))
    )


def build_site_rules(sites: DataFrame) -> DataFrame:
    """Build rules that apply an `action` to a `path` prefix on a `host` and its subdomains.

    Longer rules take precedence. A null path matches every path. Rules without a host are ignored.
    """
    host = ascii_lower(F.col("host"))
    path = null_to_empty("path")
    rule = F.concat(host, path)
    regex = F.concat(
        F.lit(r"^(?:[^/?]*\.)?"),
        _escape_regex(host),
        F.lit("(?![^/?])"),
        _escape_regex(path),
    )
    return sites.filter(host != "").select(
        rule.alias("rule"),
        F.lit("site").alias("kind"),
        "action",
        (F.length(rule) + _SITE_PRIORITY).alias("priority"),
        regex.alias("regex"),
        _extract_delimited_tokens(F.concat(F.lit("|"), host, F.lit("^"), path)).alias(
            "tokens"
        ),
    )


def build_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Build rules that apply an `action` where an Adblock-style `pattern` matches, ignoring case.

    `*` matches any text, and `^` matches a separator or the end of the URL. `|` anchors the pattern
    to the start or end, and `||` to the start of a host label. Longer rules take precedence. Empty
    patterns are ignored.
    """
    regex = _escape_regex(F.col("pattern"))
    for wildcard, replacement in _WILDCARDS.items():
        regex = F.regexp_replace(regex, wildcard, replacement)
    return patterns.filter(F.col("pattern") != "").select(
        F.col("pattern").alias("rule"),
        F.lit("pattern").alias("kind"),
        "action",
        F.length("pattern").cast("long").alias("priority"),
        F.concat(F.lit("(?is)"), regex).alias("regex"),
        _extract_delimited_tokens(F.col("pattern")).alias("tokens"),
    )


def tokenize_url(url: Column) -> Column:
    """Return the distinct tokens of `url`, plus "" as the join key for rules without tokens."""
    return F.array_union(F.split(ascii_lower(url), "[^a-z0-9]+"), F.array(F.lit("")))


def _extract_delimited_tokens(pattern: Column) -> Column:
    """Extract tokens delimited on both sides, since others could be part of a longer URL token."""
    token_regex = F.lit("(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])")
    tokens = F.regexp_extract_all(ascii_lower(pattern), token_regex, 0)
    return F.when(F.size(tokens) > 0, tokens).otherwise(F.array(F.lit("")))


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"(\p{Punct})", r"\\$1")
