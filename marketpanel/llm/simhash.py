"""SimHash fingerprints and a similarity join on Hamming distance.

The join uses multi-index hashing (Norouzi, Punjani and Fleet, 2012). Two fingerprints that differ
in at most `radius` bits differ in at most `radius // num_blocks` bits in at least one block.
"""

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.operators.joins import broadcast_if_small

_BITS = 64


def compute_fingerprints(features: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute a SimHash `fingerprint` per key from rows of `shingle` hash and integer `weight`.

    Each bit is a weighted majority vote over the hashes. `mass` is the sum of squared weights.
    """
    votes = [
        f"sum(weight * getbit(shingle, {bit})) AS vote{bit}" for bit in range(_BITS)
    ]
    agg_exprs = ["sum(weight) AS total", "sum(weight * weight) AS mass", *votes]
    bits = [
        F.expr(f"shiftleft(bigint(2 * vote{bit} > total), {bit})")
        for bit in range(_BITS)
    ]
    vote_totals = features.groupBy(*keys).agg(*map(F.expr, agg_exprs))
    return vote_totals.select(
        *keys, "mass", reduce(operator.add, bits).alias("fingerprint")
    )


def join_within_hamming_distance(
    probes: DataFrame, indexed: DataFrame, radius: int, num_blocks: int
) -> DataFrame:
    """Join rows whose `fingerprint` values differ in at most `radius` bits, once per pair.

    Any other columns shared by both sides are used as equi-join keys.
    """
    block_radius = radius // num_blocks
    block_width = -(-_BITS // num_blocks)
    masks = [
        sum(1 << bit for bit in bits)
        for count in range(block_radius + 1)
        for bits in combinations(range(block_width), count)
    ]

    def split_into_blocks(fingerprint: Column) -> list[Column]:
        shifted = (
            F.shiftrightunsigned(fingerprint, block * block_width)
            for block in range(num_blocks)
        )
        return [bits.bitwiseAND(2**block_width - 1) for bits in shifted]

    def explode_blocks(df: DataFrame) -> DataFrame:
        return df.select(
            "*", F.posexplode(F.array(split_into_blocks(F.col("fingerprint"))))
        )

    index = (
        explode_blocks(indexed)
        .withColumn("mask", F.explode(F.expr(f"array({', '.join(map(str, masks))})")))
        .withColumn("col", F.col("col").bitwiseXOR(F.col("mask")))
        .withColumnRenamed("fingerprint", "indexed")
        .drop("mask")
    )
    diff_bits = F.col("fingerprint").bitwiseXOR(F.col("indexed"))
    block_matches = F.array(
        [F.bit_count(bits) <= block_radius for bits in split_into_blocks(diff_bits)]
    )
    # A pair can match on several blocks. Deduplicate by keeping only the first matching block.
    is_first_match = F.array_position(block_matches, True) == F.col("pos") + 1
    join_keys = [
        name for name in index.columns if name in (*probes.columns, "pos", "col")
    ]
    candidates = explode_blocks(probes).join(broadcast_if_small(index), join_keys)
    return candidates.filter((F.bit_count(diff_bits) <= radius) & is_first_match).drop(
        "pos", "col", "indexed"
    )
