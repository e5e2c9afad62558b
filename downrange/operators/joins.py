"""Join and union helpers for DataFrames."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    greatest,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

# Maximum number of rows in a broadcast Bloom filter, each holding a word index and its bits.
FILTER_WORDS = 2**20


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows with potentially skewed keys to a lookup table with few rows per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle, and a lookup that was just aggregated by the join key would not be shuffled again.
    Wrapping its key in an identity expression opaque to the optimizer forces that small shuffle.
    """
    rekeyed = lookup.withColumns({key: greatest(key, key) for key in keys})
    return rows.join(rekeyed, list(keys), how)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on same-named keys, using null-safe equality."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_cond = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_cond, how).drop(
        *right_keys.values()
    )


def split_by_keys(
    rows: DataFrame, listed: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose key is definitely not in `listed`, and candidate matches.

    `rows` is not shuffled, and only the candidates then need an exact join. The listed keys are
    broadcast as a Bloom filter of bounded size, so more keys mean more false positives. Null keys
    never match. Both DataFrames must have the same key type and be deterministic across reads.
    """
    word_idx, mask = _bloom_filter_position(key)
    bloom_filter = broadcast(
        listed.groupBy(word_idx.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    all_bits_set = col("_bits").bitwiseAND(mask) == mask
    join_cond = col(key).isNotNull() & (word_idx == col("_word")) & all_bits_set
    return rows.join(bloom_filter, join_cond, "anti"), rows.join(
        bloom_filter, join_cond, "semi"
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _bloom_filter_position(key: str) -> tuple[Column, Column]:
    """Return the index of a key's 64-bit Bloom filter word and a mask of the four bits it sets."""
    key_hash = xxhash64(key)
    one = lit(1).cast("bigint")
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12, 18)
    )
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    return shiftrightunsigned(key_hash, 24) % FILTER_WORDS, mask
