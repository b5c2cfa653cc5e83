"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_dataframe

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "anchor bucket chosen_id chunk content data digest grade host kept keep_id labels node path "
    "position rule score shingle size start token token_ids verdict weight words"
).split()


def with_clashing_columns(frame: DataFrame) -> DataFrame:
    return frame.withColumns(
        {name: F.lit("extra") for name in CLASHING_COLUMNS if name not in frame.columns}
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame from (id, text) rows, with extra columns to expose name collisions."""
    return with_clashing_columns(
        make_dataframe(spark, rows, "doc_id long, text string")
    )


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("ghijklmnoprstu", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def prose(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def replace_words(text: str, seed: int, num_edits: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced."""
    tokens = text.split()
    positions = random.Random(seed).sample(range(len(tokens)), num_edits)
    for position in positions:
        tokens[position] = f"edit{seed}x{position}"
    return " ".join(tokens)


def uses_python_udf(result: DataFrame) -> bool:
    plan = result._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "InPandas", "InArrow"))
