"""A fixed-size Bloom filter that identifies rows with no matching join key without shuffling them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter is a table of at most this many rows of two bigints (8 MB), regardless of the lookup size.
BLOOM_FILTER_BLOCKS = 2**19
# With this many keys, the false positive rate is about 40%.
SIEVE_KEYS = 32 * BLOOM_FILTER_BLOCKS

MAY_MATCH = "_may_match"


def apply_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Add ``MAY_MATCH``, true for every row whose ``key`` is in ``lookup_df`` and for some false positives.

    ``how="left"`` keeps every row. ``"inner"`` drops some of the non-matching rows during the join.
    """
    block, mask = _block_and_mask(key)
    bloom_filter_df = lookup_df.groupBy(block.alias("_block")).agg(
        F.bit_or(mask).alias("_bits")
    )
    all_bits_set = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    joined_df = df.join(F.broadcast(bloom_filter_df), block == F.col("_block"), how)
    return joined_df.withColumn(MAY_MATCH, all_bits_set).drop("_block", "_bits")


def _block_and_mask(key: str) -> tuple[Column, Column]:
    """Return a key's block index and two-bit mask. Shifts use only the low six bits of the shift count."""
    hash_sql = f"xxhash64(`{key}`)"
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned({hash_sql}, {shift})))"
        for shift in (52, 58)
    )
    return F.expr(f"pmod({hash_sql}, {BLOOM_FILTER_BLOCKS})"), F.expr(mask_sql)
