"""Detect benchmark items in a corpus by exact cosine similarity with item-sized sliding windows.

Windows start at every word. Most share too few shingles with the whole benchmark to match any item,
and are pruned in one pass over the corpus without a shuffle. The rest are joined to items on rare
shingles (prefix filtering), then verified by the exact cosine similarity of their weighted shingles.
Neither step can drop a window that reaches the threshold. A shingle's weight decreases with the
number of items containing it, so a common instruction does not cause false positives.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.llm.corpus import select_texts
from marketpanel.operators.joins import broadcast_if_small
from marketpanel.storage.scratch import materialize_as_table

# Weight of a shingle that occurs in at most one item. Integer weights keep all sums exact.
FULL_WEIGHT = 100
_WINDOW_KEY = ["doc_id", "start", "size"]
# Scripts written without spaces: Thai and Lao, Burmese, Khmer, kana and Han.
_UNSPACED_SCRIPT_RANGES = (
    r"\x{e00}-\x{eff}\x{1000}-\x{109f}\x{1780}-\x{17ff}\x{3005}-\x{30ff}\x{31f0}-\x{31ff}"
    r"\x{ff66}-\x{ff9f}\x{3400}-\x{9fff}\x{f900}-\x{faff}\x{20000}-\x{3ffff}"
)
_WORD = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]+|[\p{{L}}\p{{M}}\p{{N}}]\p{{M}}*"


@dataclass(frozen=True)
class Decontaminator:
    """Finds windows whose cosine similarity with a same-sized benchmark item reaches `threshold`.

    Words are case-insensitive runs of letters and digits, or single characters in scripts without
    spaces. A shingle has `width` words, and a shorter item is a single shingle. A document shorter
    than an item is a single window. Null texts and texts without words never match. Rows with a
    null id are dropped. Items with the same words are deduplicated, keeping the lowest id. An empty
    benchmark produces no matches, and an empty corpus produces an empty result.
    """

    threshold: float = 0.75
    width: int = 5

    def flag(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return `contaminated`, `n_items` and max `similarity` per row, including duplicates."""
        matches = self.leaks(docs, benchmark).groupBy("doc_id")
        matches = matches.agg(
            F.count_distinct("item_id").alias("n_items"),
            F.max("similarity").alias("similarity"),
        )
        flagged = (
            select_texts(docs)
            .select("doc_id")
            .join(matches, "doc_id", "left")
            .fillna(0)
        )
        contaminated = (F.col("n_items") > 0).alias("contaminated")
        return flagged.select("doc_id", contaminated, "n_items", "similarity")

    def leaks(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each contaminated window with the matching `item_id` and its `similarity`.

        A window is identified by `doc_id`, `start` and `size`, the last two measured in words.
        """
        tokenized_items = benchmark.select(
            "item_id", _tokenize().alias("words")
        ).dropna()
        items = tokenized_items.groupBy("words").agg(F.min("item_id").alias("item_id"))
        items = items.select(
            "item_id", F.size("words").alias("size"), self._shingle_set("words")
        )
        terms = items.select(
            "item_id", "size", F.explode("shingles").alias("shingle")
        ).distinct()
        weight = F.ceil(FULL_WEIGHT / F.sqrt(F.count("*"))).alias("weight")
        terms = terms.join(terms.groupBy("shingle").agg(weight), "shingle")
        item_squared_norm = _squared_norm().over(Window.partitionBy("item_id", "size"))
        terms = materialize_as_table(terms.withColumn("item_mass", item_squared_norm))

        windows = materialize_as_table(self._windows(select_texts(docs), terms))
        features = windows.select(*_WINDOW_KEY, F.explode("shingles").alias("shingle"))
        weights = broadcast_if_small(terms.select("shingle", "weight").distinct())
        weighted = features.join(weights, "shingle", "left").fillna(
            {"weight": FULL_WEIGHT}
        )
        squared_norms = weighted.groupBy(*_WINDOW_KEY).agg(
            _squared_norm().alias("mass")
        )
        candidates = features.join(
            broadcast_if_small(self._telling(terms)), ["shingle", "size"]
        )
        candidates = candidates.select(*_WINDOW_KEY, "item_id").distinct()

        vectors = terms.groupBy("item_id", "size", "item_mass")
        vectors = vectors.agg(
            F.collect_list(F.struct("shingle", "weight")).alias("terms")
        )
        shared_terms = F.filter(
            "terms", lambda term: F.array_contains("shingles", term.shingle)
        )
        dot_product = F.aggregate(
            shared_terms, F.lit(0.0), lambda acc, term: acc + term.weight**2
        )
        cosine = dot_product / F.sqrt(F.col("mass").cast("double") * F.col("item_mass"))
        return (
            candidates.join(windows, _WINDOW_KEY)
            .join(squared_norms, _WINDOW_KEY)
            .join(broadcast_if_small(vectors), ["item_id", "size"])
            .select(*_WINDOW_KEY, "item_id", cosine.alias("similarity"))
            .filter(F.col("similarity") >= self.threshold)
        )

    def _needed(self) -> Column:
        """Return the minimum weighted overlap required to reach the threshold.

        A cosine of `t` requires shared shingles covering at least `t * t` of the item's squared
        norm (`item_mass`).
        """
        return F.floor(F.col("item_mass") * self.threshold**2)

    def _telling(self, terms: DataFrame) -> DataFrame:
        """Select each item's rarest shingles for prefix filtering.

        Enough are selected that the remaining shingles alone cannot reach the threshold.
        """
        most_common_first = Window.partitionBy("item_id", "size").orderBy(
            "weight", "shingle"
        )
        cumulative = terms.withColumn("mass", _squared_norm().over(most_common_first))
        return cumulative.filter(F.col("mass") >= self._needed()).select(
            "shingle", "size", "item_id"
        )

    def _windows(self, texts: DataFrame, terms: DataFrame) -> DataFrame:
        """Return the candidate windows that could reach the threshold, with their `shingles`."""
        min_overlap = F.min(self._needed()).alias("needed")
        lookup = terms.select("shingle", "size", "weight").distinct()
        lookup = broadcast_if_small(
            lookup.join(terms.groupBy("size").agg(min_overlap), "size")
        )

        short_sizes = (
            terms.filter(F.col("size") < self.width).select("size").distinct().collect()
        )
        widths = [self.width, *sorted(size for (size,) in short_sizes)]
        shingles_at_pos = F.array(
            [_shingle_at("words", F.col("pos"), width) for width in widths]
        )
        tokenized_docs = texts.select("doc_id", _tokenize().alias("words"))
        shingles = tokenized_docs.select("*", F.posexplode_outer("words")).select(
            "doc_id",
            "pos",
            F.size("words").alias("length"),
            F.explode(shingles_at_pos).alias("shingle"),
        )
        hits = shingles.join(lookup, "shingle")
        hits = hits.withColumn(
            "mass", _squared_norm().over(Window.partitionBy("doc_id", "size"))
        )

        min_start = F.greatest(F.col("pos") + self.width - F.col("size"), F.lit(0))
        max_start = F.greatest(
            F.least("pos", F.col("length") - F.col("size")), F.lit(0)
        )
        spans = (
            hits.filter(F.col("mass") >= F.col("needed"))
            .withColumn("start", F.explode(F.sequence(min_start, max_start)))
            .groupBy(*_WINDOW_KEY, "needed")
            .agg(_squared_norm().alias("mass"))
            .filter(F.col("mass") >= F.col("needed"))
            .groupBy("doc_id")
            .agg(F.collect_list(F.struct("start", "size")).alias("places"))
        )
        candidate_docs = texts.join(
            broadcast_if_small(materialize_as_table(spans)), "doc_id"
        )
        candidate_docs = candidate_docs.groupBy("doc_id", "places").agg(
            F.max("text").alias("text")
        )
        return (
            candidate_docs.select("doc_id", "places", _tokenize().alias("words"))
            .select("doc_id", "words", F.inline("places"))
            .select(
                *_WINDOW_KEY,
                F.slice("words", F.col("start") + 1, F.col("size")).alias("words"),
            )
            .repartition(*_WINDOW_KEY)
            .select(*_WINDOW_KEY, self._shingle_set("words"))
        )

    def _shingle_set(self, words_col: str) -> Column:
        shingles = F.transform(
            words_col, lambda _, pos: _shingle_at(words_col, pos, self.width)
        )
        num_shingles = F.greatest(F.size(words_col) - self.width + 1, F.lit(1))
        return F.array_distinct(F.slice(shingles, 1, num_shingles)).alias("shingles")


def _shingle_at(words_col: str, position: Column, width: int) -> Column:
    """Hash the `width` words starting at `position`, or the remaining words if there are fewer."""
    return F.xxhash64(*(F.get(words_col, position + offset) for offset in range(width)))


def _squared_norm() -> Column:
    return F.sum(F.col("weight") * F.col("weight"))


def _tokenize() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0)
