"""A Bloom filter stored as a table, so it can exceed the memory of a single machine.

Each key hashes to one 256-bit block and eight bits within it (a *blocked* Bloom filter). Building is
a bitwise OR aggregation, and probing is a join on the block index.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from lapledger.functions.arithmetic import single_bit_mask

_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")

# A block and its index take 40 bytes, so this is under 3 bytes per key, for a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 14


def _block(key_col: str, num_blocks: int) -> Column:
    return pmod(xxhash64(key_col), lit(num_blocks))


def _bit_masks(key_col: str) -> list[Column]:
    """Return a two-bit mask per word, with each bit position taken from six bits of a second hash."""
    key_hash = xxhash64(lit("bits"), key_col)
    bits = [
        single_bit_mask(shiftrightunsigned(key_hash, 6 * i))
        for i in range(2 * len(_WORD_COLUMNS))
    ]
    return [first.bitwiseOR(second) for first, second in zip(bits[::2], bits[1::2])]


def build_filter(df: DataFrame, key_col: str) -> DataFrame:
    """Build a Bloom filter from a column's values. Empty blocks are omitted."""
    distinct_count = df.agg(
        hll_sketch_estimate(hll_sketch_agg(xxhash64(key_col)))
    ).first()[0]
    num_blocks = distinct_count // KEYS_PER_BLOCK + 1
    word_aggs = [
        bit_or(mask).alias(word)
        for word, mask in zip(_WORD_COLUMNS, _bit_masks(key_col))
    ]
    bloom_df = df.groupBy(_block(key_col, num_blocks).alias("block")).agg(*word_aggs)
    return bloom_df.withColumn("blocks", lit(num_blocks).cast("long"))


def probe_filter(
    df: DataFrame, key_col: str, bloom_df: DataFrame, output_col: str
) -> DataFrame:
    """Add a membership flag with no false negatives and few false positives. The key type must match the filter's."""
    metadata = bloom_df.select("blocks").first()
    num_blocks = metadata["blocks"] if metadata else 1
    all_bits_set = reduce(
        and_,
        [
            col(word).bitwiseAND(mask) == mask
            for word, mask in zip(_WORD_COLUMNS, _bit_masks(key_col))
        ],
    )
    return (
        df.withColumn("block", _block(key_col, num_blocks))
        .join(bloom_df, "block", "left")
        .select(*df.columns, coalesce(all_bits_set, lit(False)).alias(output_col))
    )
