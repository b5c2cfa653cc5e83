"""Secret detection using regex patterns and the guess cost of candidate credentials.

`password: required` and `pin: 0000` match credential patterns but are false positives. A candidate
is reported only if its cheapest decomposition into words, dates, repeats and keyboard walks is
still costly to guess. Words are ranked by corpus frequency, so prose in any of the corpus's
languages has a low guess cost.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.batches import Batches, split_batches_by_size, array_to_list
from marketpanel.llm.corpus import select_texts
from marketpanel.llm.guess_cost import MAX_WORD_LENGTH, guess_bits
from marketpanel.operators.joins import broadcast_if_small
from marketpanel.storage.scratch import materialize_as_table

# Common passwords and placeholders, ranked ahead of all corpus words.
COMMON_PASSWORDS = """
    password 123456 admin secret changeme example test default your my here none null true false
    required hidden redacted placeholder token key api user root login pass welcome letmein abc
    iloveyou monkey dragon master sunshine football princess summer winter
""".split()

# Regex for each kind of secret. The last matched group captures the secret value.
_SECRET_PATTERNS = {
    "assign": r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]{6,})""",
    "access": r"(AKIA[A-Z0-9]{16,})",
    "hex": r"([0-9a-f]{24,})",
    "credential": (
        r"(?i)(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|\bpin"
        r"""|(?:api|access|private|secret)[-_ ]?key)["']?[ \t]*(?:=>|[:=]+)[ \t]*"""
        r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"',;.]))"""
        r"|\b(?:bearer|pass(?:word|phrase) is) +(\S*[^\s,;.])"
        r"|://[^\s/:@]+:([^\s/@]+)@"
    ),
}
_LETTERS = re.compile(r"[^\W\d_]+")


class Secret(NamedTuple):
    kind: str
    start: int
    end: int
    value_start: int
    guess_bits: float | None


def build_word_ranks(docs: DataFrame, max_words: int = 30_000) -> dict[str, int]:
    """Rank `COMMON_PASSWORDS` first, followed by the `max_words` most frequent corpus words.

    Copies of a secret must not lower its own guess cost. Texts are therefore deduplicated, and all
    texts that use a word in a credential value contribute a combined count of one for that word.
    """
    parts = _distinct_texts(docs).mapInArrow(
        _separate_credential_values, "text string, is_value boolean"
    )
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{2,}"), 0)
    frequency = F.count_if(~F.col("is_value")) + F.max(F.col("is_value").cast("long"))
    counts = parts.select("is_value", F.explode(words).alias("word"))
    counts = counts.groupBy("word").agg(frequency.alias("count"))
    # Drop words counted only once, so that a secret cannot lower its own guess cost.
    is_eligible = (F.col("count") > 1) & (F.length("word") <= MAX_WORD_LENGTH)
    counts = materialize_as_table(counts.filter(is_eligible))

    # Find the minimum qualifying count first, or every partition would send its own top words.
    histogram = (
        counts.groupBy("count")
        .agg(F.count("*"))
        .orderBy(F.desc("count"))
        .take(max_words)
    )
    cumulative = zip(histogram, accumulate(n_words for _, n_words in histogram))
    min_count = next(
        (bucket["count"] for bucket, total in cumulative if total >= max_words), 0
    )
    top_words = (
        counts.filter(F.col("count") >= min_count)
        .orderBy(F.desc("count"), "word")
        .take(max_words)
    )
    ranked_words = dict.fromkeys(
        [*COMMON_PASSWORDS, *(row["word"] for row in top_words)]
    )
    return {word: rank for rank, word in enumerate(ranked_words, 1)}


def find_secrets(
    docs: DataFrame, ranks: Mapping[str, int], min_bits: float = 27.0
) -> DataFrame:
    """Return `doc_id` and the `secrets` in each row, ordered by start offset and then kind.

    The kinds `assign`, `access` and `hex` match by regex alone. A `credential` is any other
    candidate with a guess cost of at least `min_bits`. Each secret has a `start` and exclusive
    `end` in code points, a `value_start` after any assignment key, and `guess_bits` for values
    matched by their context.

    Null or empty text yields no secrets. Rows with a null id are dropped, duplicate rows are
    preserved, and empty input gives an empty result.
    """
    secret_schema = (
        "kind: string, start: long, end: long, value_start: long, guess_bits: double"
    )
    return select_texts(docs).mapInArrow(
        partial(_scan_batches, dict(ranks), min_bits),
        f"doc_id long, secrets array<struct<{secret_schema}>>",
    )


def _distinct_texts(docs: DataFrame) -> DataFrame:
    """Deduplicate `text`. Only texts with a duplicate hash need to be shuffled and compared."""
    texts = select_texts(docs).select("text", F.xxhash64("text").alias("hash"))
    duplicate_hashes = (
        texts.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
    duplicate_hashes = broadcast_if_small(materialize_as_table(duplicate_hashes))
    deduped = texts.join(duplicate_hashes, "hash", "left_semi").distinct()
    return (
        texts.join(duplicate_hashes, "hash", "left_anti")
        .unionByName(deduped)
        .select("text")
    )


def _separate_credential_values(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Remove the words of credential values from each text and emit them as separate rows."""
    for batch in split_batches_by_size(batches, "text"):
        value_words = defaultdict(set)
        for pattern in (_SECRET_PATTERNS["assign"], _SECRET_PATTERNS["credential"]):
            for row, text in _find_matching_texts(batch, pattern):
                for match in re.finditer(pattern, text, re.ASCII):
                    value_words[row].update(
                        _LETTERS.findall(match[match.lastindex].lower())
                    )
        texts = array_to_list(batch["text"])
        for row, excluded_words in value_words.items():
            words = _LETTERS.findall(texts[row].lower())
            texts[row] = " ".join(word for word in words if word not in excluded_words)
        values = [" ".join(words) for words in value_words.values()]
        is_value = [False] * len(texts) + [True] * len(values)
        yield pa.record_batch({"text": texts + values, "is_value": is_value})


def _find_matching_texts(
    batch: pa.RecordBatch, pattern: str
) -> Iterator[tuple[int, str]]:
    # Prefilter with Arrow's regex engine: it is much faster, but only reports which texts match.
    rows = pc.indices_nonzero(pc.match_substring_regex(batch["text"], pattern))
    return zip(array_to_list(rows), array_to_list(batch["text"].take(rows)))


def _scan_batches(
    ranks: dict[str, int], min_bits: float, batches: Batches
) -> Iterator[pa.RecordBatch]:
    field_types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.float64()]
    secrets_type = pa.list_(pa.struct(zip(Secret._fields, field_types)))
    for batch in split_batches_by_size(batches, "text"):
        findings = [[] for _ in range(len(batch))]
        for kind, pattern in _SECRET_PATTERNS.items():
            for row, text in _find_matching_texts(batch, pattern):
                seen_spans = {
                    (secret.value_start, secret.end) for secret in findings[row]
                }
                for match in re.finditer(pattern, text, re.ASCII):
                    start, end = match.span(match.lastindex)
                    has_context = start > match.start()
                    bits = guess_bits(text[start:end], ranks) if has_context else None
                    if kind != "credential":
                        findings[row].append(
                            Secret(kind, match.start(), end, start, bits)
                        )
                    elif bits >= min_bits and (start, end) not in seen_spans:
                        findings[row].append(Secret(kind, start, end, start, bits))
        sorted_findings = [
            sorted(secrets, key=lambda secret: secret.start) for secrets in findings
        ]
        yield batch.select(["doc_id"]).append_column(
            "secrets", pa.array(sorted_findings, secrets_type)
        )
