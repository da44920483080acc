"""Exact Jaccard similarity join over sets represented as distinct (``set_id``, ``item``) rows.

When each set's items are sorted by ascending frequency, two similar sets must share an item in their
prefixes (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006). Each set is therefore bucketed by its
prefix items only, so very frequent items generate no candidates. The second shared item follows soon
after the first, so oversized buckets are split on that item, and so on. Buckets full of truly similar
sets are divided into blocks, and each pair of blocks gets its own join key.
No qualifying pair is missed, and no set is ever collected into a single value.
"""

from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_xor,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from lapledger.functions.arithmetic import ceil_div, single_bit_mask
from lapledger.operators.columns import union_by_name
from lapledger.operators.joins import lookup_join
from lapledger.operators.ordered import add_row_numbers
from lapledger.scratch import materialize

_BLOCK_PAIR_KEY = ["bucket", "smaller_block", "larger_block"]


def find_similar_sets(
    members: DataFrame, threshold: Fraction, bucket_size: int = 1_000
) -> DataFrame:
    """Return all pairs ``set_a`` < ``set_b`` with ``similarity`` >= threshold, and their ``shared`` item count."""
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    items = _find_shared_items(members)
    candidates = _generate_candidate_pairs(
        _add_block_counts(_assign_buckets(items, threshold, bucket_size), bucket_size),
        threshold,
    )
    intersection_size = col("shared")
    union_size = col("sizes") - col("shared")
    smaller_set_items = lookup_join(
        items.select("set_id", "item"), candidates, ["set_id"]
    )
    return (
        smaller_set_items.join(
            items.withColumnRenamed("set_id", "larger_id"),
            ["larger_id", "item"],
            "left_semi",
        )
        .groupBy("set_id", "larger_id", "sizes")
        .agg(F.count("*").alias("shared"))
        .where(_meets_threshold(intersection_size, threshold, union_size))
        .select(
            least("set_id", "larger_id").alias("set_a"),
            greatest("set_id", "larger_id").alias("set_b"),
            "shared",
            (intersection_size / union_size).alias("similarity"),
        )
    )


def _meets_threshold(part: Column, threshold: Fraction, total: Column) -> Column:
    return part * threshold.denominator >= total * threshold.numerator


def _find_shared_items(members: DataFrame) -> DataFrame:
    """Return rows whose item occurs in multiple sets, with the number of items ranked ``after`` it in its set.

    Each row also has its set's ``size`` and bit ``mask``. Every item flips one bit of the mask, so the
    Hamming distance between two masks is a lower bound on the size of the sets' symmetric difference.
    """
    frequencies = members.groupBy("item").agg(F.count("*").alias("frequency"))
    ranked = add_row_numbers(
        lookup_join(members, frequencies, ["item"]),
        ["set_id"],
        ["frequency", "item"],
        "rank",
    )
    mask = bit_xor(single_bit_mask(xxhash64("item")))
    set_stats = members.groupBy("set_id").agg(
        F.count("*").alias("size"), mask.alias("mask")
    )
    shared = lookup_join(ranked.where(col("frequency") > 1), set_stats, ["set_id"])
    return materialize(
        shared.select(
            "set_id", "item", "size", "mask", (col("size") - col("rank")).alias("after")
        )
    )


def _assign_buckets(
    items: DataFrame, threshold: Fraction, bucket_size: int
) -> DataFrame:
    """Assign sets to buckets so that every qualifying pair shares at least one bucket.

    The bucket key is a hash of the smaller set's size class and the pair's first shared items.
    """

    def size_class(size: Column) -> Column:
        return floor(log(float(1 / threshold), size))

    min_match_size = ceil_div(col("size") * threshold.numerator, threshold.denominator)
    entries = (
        items.withColumn(
            "class",
            explode(sequence(size_class(min_match_size), size_class(col("size")))),
        )
        .withColumn("bucket", xxhash64("class", "item"))
        .withColumn("own_class", col("class") == size_class(col("size")))
        .drop("class", "item")
        .transform(_filter_by_max_overlap, threshold, 1)
    )

    finalized = []
    for matched in count(1):
        bucket_stats = entries.groupBy("bucket").agg(
            F.count("*").alias("load"), F.min("size").alias("smallest")
        )
        needs_more_overlap = ~_meets_threshold(lit(matched), threshold, col("smallest"))
        oversized = materialize(
            bucket_stats.where((col("load") > bucket_size) & needs_more_overlap).drop(
                "smallest"
            )
        )
        if oversized.isEmpty():
            return union_by_name([*finalized, entries])
        unsplit_entries, entries = _split(
            entries, oversized, items, threshold, matched + 1
        )
        finalized.append(unsplit_entries)


def _filter_by_max_overlap(
    entries: DataFrame, threshold: Fraction, matched: int
) -> DataFrame:
    """Add ``reach``, a set's maximum possible overlap in this bucket, and keep rows that can meet the threshold."""
    with_max_overlap = entries.withColumn("reach", col("after") + matched)
    return with_max_overlap.where(
        _meets_threshold(col("reach"), threshold, col("size"))
    )


def _split(
    entries: DataFrame,
    oversized: DataFrame,
    items: DataFrame,
    threshold: Fraction,
    matched: int,
) -> tuple[DataFrame, DataFrame]:
    """Split oversized buckets, returning the unsplit entries and the entries of the new child buckets.

    Truly similar sets would just be compared again in several child buckets, so a bucket is split
    only if that at least halves its number of comparisons.
    """
    child_entries = materialize(
        lookup_join(entries, oversized, ["bucket"])
        .withColumnsRenamed({"bucket": "parent", "after": "after_last"})
        .join(items.select("set_id", "item", "after"), "set_id")
        .where(col("after") < col("after_last"))
        .withColumn("bucket", xxhash64("parent", "item"))
        .transform(_filter_by_max_overlap, threshold, matched)
        .select("parent", "load", *entries.columns)
    )
    rejected_splits = materialize(
        child_entries.groupBy("parent", "load", "bucket")
        .count()
        .groupBy("parent", "load")
        .agg(F.sum(col("count") ** 2).alias("comparisons"))
        .where(2 * col("comparisons") > col("load") ** 2)
    )
    split_buckets = oversized.join(
        rejected_splits.withColumnRenamed("parent", "bucket"), "bucket", "left_anti"
    )
    unsplit_entries = lookup_join(entries, split_buckets, ["bucket"], "left_anti")
    return unsplit_entries, lookup_join(
        child_entries, rejected_splits, ["parent"], "left_anti"
    ).select(*entries.columns)


def _add_block_counts(entries: DataFrame, bucket_size: int) -> DataFrame:
    """Add the number of ``blocks`` per bucket. Blocks target half of ``bucket_size`` to allow for hash skew."""
    entries = materialize(entries)
    row_count = F.count("*")
    num_blocks = when(
        row_count > bucket_size, ceil_div(2 * row_count, bucket_size)
    ).otherwise(1)
    return lookup_join(
        entries, entries.groupBy("bucket").agg(num_blocks.alias("blocks")), ["bucket"]
    )


def _join_side(entries: DataFrame, own: str, other: str) -> DataFrame:
    """Pack each entry into struct ``own``, hash it to a block, and replicate it for every block of ``other``."""
    replicated = entries.select(
        "bucket",
        struct("size", "set_id", "mask", "reach").alias(own),
        pmod(xxhash64("set_id"), "blocks").alias(f"{own}_block"),
        explode(sequence(lit(0), col("blocks") - 1)).alias(f"{other}_block"),
    )
    # Block pairs are small but expensive to compare, so set the partition count to stop AQE coalescing by size.
    return replicated.repartition(
        int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        *_BLOCK_PAIR_KEY,
    )


def _generate_candidate_pairs(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the (``set_id``, ``larger_id``) pairs that pass the cheap filters, with their summed ``sizes``."""
    # A qualifying pair's overlap is at least this fraction of its summed set sizes.
    min_overlap_ratio = threshold / (1 + threshold)
    smaller = entries.where(
        col("own_class")
        & _meets_threshold(col("reach"), min_overlap_ratio, 2 * col("size"))
    )
    total_size = col("smaller.size") + col("larger.size")
    hamming_distance = bit_count(col("smaller.mask").bitwiseXOR(col("larger.mask")))
    return (
        _join_side(smaller, "smaller", "larger")
        .join(_join_side(entries, "larger", "smaller"), _BLOCK_PAIR_KEY)
        .where(
            _meets_threshold(
                total_size - hamming_distance, 2 * min_overlap_ratio, total_size
            )
        )
        .where(
            _meets_threshold(
                least("smaller.reach", "larger.reach"), min_overlap_ratio, total_size
            )
        )
        .where(
            struct("smaller.size", "smaller.set_id")
            < struct("larger.size", "larger.set_id")
        )
        .select(
            "smaller.set_id",
            col("larger.set_id").alias("larger_id"),
            total_size.alias("sizes"),
        )
        .distinct()
    )
