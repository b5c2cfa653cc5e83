"""License detection using an exact set-containment join between text blocks and templates.

Tokens are word bigrams. Blocks are twice as long as the longest template and overlap by half, so a
notice is fully contained in at least one block regardless of line wrapping.

The join follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
Tokens are ordered by corpus frequency, and each template is indexed only by its rarest tokens.
The prefix, length and positional filters produce no false negatives.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.corpus import ascii_lower, select_texts
from marketpanel.operators.joins import broadcast_if_small
from marketpanel.storage.scratch import materialize_as_table

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame,
    phrases: Sequence[tuple[str, str]],
    threshold: float = 0.8,
) -> DataFrame:
    """Find blocks matching `templates` (`label`, `text`) with token containment >= `threshold`.

    Returns `doc_id`, `n_words`, `matches` (block start offset `word`, `label`, `containment`) and
    `mentions` (`word`, `label`) for each row. Mentions are exact occurrences of `phrases`, a short
    list of (label, text) pairs. Word offsets are zero-based, and matching ignores ASCII case.

    Null or empty text has no words. Templates with a null field or fewer than two words never
    match. Rows with a null id are dropped, and duplicate rows get the same result. Empty input
    returns an empty result.
    """
    doc_words = select_texts(docs).select(
        "doc_id", _tokenize(F.col("text")).alias("words")
    )
    match = F.struct("word", "label", "containment")
    matches = match_templates(doc_words, templates, threshold).groupBy("doc_id")
    matches = matches.agg(F.sort_array(F.collect_set(match)).alias("matches"))
    n_words = F.size("words").cast("long").alias("n_words")
    mentions = doc_words.select(
        "doc_id", n_words, _find_license_mentions(phrases).alias("mentions")
    )
    result = mentions.join(matches, "doc_id", "left")
    return result.withColumn("matches", F.coalesce("matches", F.array()))


def match_templates(
    doc_words: DataFrame, templates: DataFrame, threshold: float
) -> DataFrame:
    """Return all block-template matches in `doc_words` (`doc_id`, `words`) meeting `threshold`."""
    template_words = (
        templates.select("label", _tokenize(F.col("text")).alias("words"))
        .dropna()
        .distinct()
    )
    stride = template_words.agg(F.max(F.size("words"))).first()[0] or 1
    template_tokens = _explode_bigrams(
        template_words.withColumn("template", F.xxhash64("label", "words"))
    )
    vocabulary = broadcast_if_small(template_tokens.select("token").distinct())

    # Drop tokens outside the template vocabulary during the scan; they cannot affect containment.
    doc_tokens = materialize_as_table(
        _explode_bigrams(doc_words).join(vocabulary, "token", "left_semi")
    )
    token_counts = broadcast_if_small(
        materialize_as_table(doc_tokens.groupBy("token").count())
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "token")
    tokens_by_frequency = F.sort_array(F.collect_set(sort_key))

    block_start = F.col("word") - F.col("word") % stride
    blocks = (
        doc_tokens.join(token_counts, "token")
        .withColumn("word", F.explode(F.array(block_start, block_start - stride)))
        .filter(F.col("word") >= 0)
        .groupBy("doc_id", "word")
        .agg(tokens_by_frequency.alias("held"))
    )
    ratio = Fraction(threshold).limit_denominator(10_000)
    template_sets = template_tokens.join(token_counts, "token", "left").groupBy(
        "template", "label"
    )
    template_sets = materialize_as_table(
        template_sets.agg(tokens_by_frequency.alias("tokens")).withColumn(
            "needed",
            F.ceil(F.size("tokens") * ratio.numerator / ratio.denominator).cast("int"),
        )
    )
    overlap = F.size(F.array_intersect("held.token", "tokens.token"))
    return (
        _find_candidate_pairs(blocks, template_sets)
        .join(broadcast_if_small(template_sets), "template")
        .filter(overlap >= F.col("needed"))
        .select(
            "doc_id", "word", "label", (overlap / F.size("tokens")).alias("containment")
        )
    )


def _find_candidate_pairs(blocks: DataFrame, template_sets: DataFrame) -> DataFrame:
    # Prefix filter: a block with none of the prefix tokens cannot reach the required overlap.
    prefix = F.slice("tokens.token", 1, F.size("tokens") - F.col("needed") + 1)
    index = broadcast_if_small(
        template_sets.select("template", "needed", F.explode(prefix).alias("token"))
    )
    probes = blocks.select("*", F.posexplode("held.token").alias("position", "token"))
    length_filter = F.size("held") >= F.col("needed")
    # Positional filter: enough block tokens must remain from the first shared token onward.
    positional_filter = F.size("held") - F.col("position") >= F.col("needed")
    pairs = probes.join(index, "token").filter(length_filter & positional_filter)
    return pairs.select("doc_id", "word", "held", "template").distinct()


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(text), F.lit(_WORD), 0)


def _explode_bigrams(df: DataFrame) -> DataFrame:
    """Explode `words` into one row per bigram, with the offset of its first word as `word`."""
    unigrams = df.select("*", F.posexplode_outer("words").alias("word", "first"))
    token = F.concat("first", F.lit(" "), F.get("words", F.col("word") + 1))
    bigrams = unigrams.filter(F.col("word") < F.size("words") - 1).withColumn(
        "token", token
    )
    return bigrams.drop("words", "first")


def _find_license_mentions(phrases: Sequence[tuple[str, str]]) -> Column:
    empty_array = F.array().cast("array<struct<word: int, label: string>>")

    def match_phrase(label: Column, phrase: Column) -> Column:
        start_offsets = F.filter(
            F.sequence(F.lit(0), F.size("words") - 1),
            lambda offset: (F.get("words", offset) == phrase[0])
            & (F.slice("words", offset + 1, F.size(phrase)) == phrase),
        )
        mentions = F.transform(
            start_offsets, lambda offset: F.struct(offset.alias("word"), label)
        )
        contains_last_word = F.array_contains(
            "words", F.try_element_at(phrase, F.lit(-1))
        )
        return F.when(contains_last_word, mentions).otherwise(empty_array)

    matches = (
        match_phrase(F.lit(label).alias("label"), _tokenize(F.lit(text)))
        for label, text in phrases
    )
    return F.sort_array(F.concat(empty_array, *matches))
