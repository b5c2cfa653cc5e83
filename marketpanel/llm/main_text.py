"""Main text extraction from web pages using maximum subsequence segmentation.

Based on Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence
Segmentation" (2009). Each word is scored by the probability that its context is content, and each
tag is penalized by the probability that it is not. The probabilities are learned from labelled
pages, and a linear scan finds the highest-scoring region. Ads and other boilerplate within that
region are then removed.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.batches import Batches, split_batches_by_size, array_to_list
from marketpanel.llm.corpus import null_to_empty, deterministic_sample
from marketpanel.llm.markup import BOILERPLATE, Token, get_block_texts, tokenize
from marketpanel.storage.scratch import materialize_as_table

# Prior probability that each context is content, and the prior's strength as a token pseudocount.
_PRIOR_PROBABILITIES = {
    "prose": 0.95,
    "item": 0.8,
    "plain": 0.4,
    "link": 0.05,
    BOILERPLATE: 0.001,
}
_PRIOR_TOKENS = 20
# Penalty for a tag that is never content, measured in content words.
_TAG_COST = 2.0
# Weight multiplier for tags inside, and words outside, an explicitly marked article.
_OUTSIDE_ARTICLE_FACTOR = 0.05


def build_weak_labels(pages: DataFrame, max_pages: int = 5_000) -> DataFrame:
    """Return `html` and `main_text` for up to `max_pages` pages with an `<article>` or `<main>`.

    Weights learned from these generalize to pages without such tags. Hand-labelled pages also work.
    """

    @F.arrow_udf("string")
    def extract_article_text(html_array: pa.Array) -> pa.Array:
        articles = (
            compress(tokens, _in_article(tokens))
            for tokens in map(tokenize, array_to_list(html_array))
        )
        return pa.array(map(_tokens_to_text, articles), pa.string())

    tagged = pages.select("page_id", "html").filter(
        F.col("html").rlike(r"(?i)<(article|main)[\s>]")
    )
    sampled_ids = deterministic_sample(
        tagged.select("page_id").distinct(), "page_id", max_pages
    )
    sample = tagged.join(F.broadcast(materialize_as_table(sampled_ids)), "page_id")
    sample = sample.groupBy("page_id").agg(F.max("html").alias("html"))
    return sample.select("html", extract_article_text("html").alias("main_text"))


def fit_weights(labelled: DataFrame, max_features: int = 10_000) -> dict[str, float]:
    """Fit weights for the most frequent features from labelled pages (`html`, `main_text`).

    Blocks in `main_text` are separated by blank lines. Rows with a null in either column are ignored.
    """
    counts = labelled.select("html", "main_text").dropna()
    counts = counts.mapInArrow(
        _count_features, "feature string, content long, total long"
    )
    totals = counts.groupBy("feature").agg(
        F.sum("content"), F.sum("total").alias("total")
    )
    top_features = totals.orderBy(F.desc("total"), "feature").take(max_features)
    return {
        feature: _compute_feature_weight(feature, content, total)
        for feature, content, total in top_features
    }


def extract_main_text(pages: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Return `page_id`, `url` and article `text` per row, with blocks separated by blank lines.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    Features missing from `weights` fall back to their prior. Ties go to the earliest region.

    Null or empty HTML produces empty text. All rows are preserved, including duplicates and rows
    with a null id or URL. Empty input returns an empty result.
    """
    html_df = pages.select("page_id", "url", null_to_empty("html").alias("text"))
    return html_df.mapInArrow(
        partial(_extract_text_batches, dict(weights)), html_df.schema
    )


def find_max_subarray(scores: Sequence[float]) -> slice:
    """Return the maximum-sum slice (Kadane's algorithm), or an empty one if no sum is positive."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = end, 0.0
        elif running_sum > best_sum:
            best_slice = slice(start, end)
            best_sum = running_sum
    return best_slice


def _extract_text_batches(
    weights: dict[str, float], batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text"):
        pages = map(tokenize, array_to_list(batch["text"]))
        texts = [
            _tokens_to_text(tokens[find_max_subarray(_scores(tokens, weights))])
            for tokens in pages
        ]
        yield batch.drop_columns("text").append_column("text", pa.array(texts))


def _scores(tokens: list[Token], weights: dict[str, float]) -> list[float]:
    article_mask = _in_article(tokens)
    discount = _OUTSIDE_ARTICLE_FACTOR if any(article_mask) else 1.0
    return [
        _size(token)
        * (weights.get(token.feature) or _compute_feature_weight(token.feature, 0, 0))
        * (discount if in_article == (token.text is None) else 1.0)
        for token, in_article in zip(tokens, article_mask)
    ]


def _in_article(tokens: list[Token]) -> list[bool]:
    """Flag tokens whose `mark` is nonzero and at least the highest `mark` of any text token."""
    max_rank = max([1, *(token.mark for token in tokens if token.text)])
    return [token.mark >= max_rank for token in tokens]


def _count_features(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Count content and total occurrences of each feature.

    Text is content if its block appears in `main_text`; a tag is content if it lies between such texts.
    """
    content_counts = Counter()
    total_counts = Counter()
    for batch in split_batches_by_size(batches, "html"):
        for html, main_text in zip(
            array_to_list(batch["html"]), array_to_list(batch["main_text"])
        ):
            tokens, labelled_texts = tokenize(html), set(main_text.split("\n\n"))
            content_blocks = {
                block
                for block, text in get_block_texts(tokens).items()
                if text in labelled_texts
            }
            indices = [
                i
                for i, token in enumerate(tokens)
                if token.text and token.block in content_blocks
            ]
            region = range(indices[0], indices[-1]) if indices else ()
            for index, token in enumerate(tokens):
                is_content = (
                    index in region
                    if token.text is None
                    else token.block in content_blocks
                )
                total_counts[token.feature] += (size := _size(token))
                content_counts[token.feature] += size * is_content
    if total_counts:
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "feature": name,
                    "content": content_counts[name],
                    "total": total_counts[name],
                }
                for name in total_counts
            ]
        )


def _compute_feature_weight(
    feature: str, content_count: int, total_count: int
) -> float:
    prior = _PRIOR_PROBABILITIES[feature.rpartition(" ")[2]]
    probability = (content_count + prior * _PRIOR_TOKENS) / (
        total_count + _PRIOR_TOKENS
    )
    return _TAG_COST * (probability - 1) if feature.startswith("<") else probability


def _size(token: Token) -> int:
    return 1 if token.text is None else len(token.text.split())


def _tokens_to_text(tokens: Iterable[Token]) -> str:
    return "\n\n".join(
        get_block_texts(
            token for token in tokens if token.feature != BOILERPLATE
        ).values()
    )
