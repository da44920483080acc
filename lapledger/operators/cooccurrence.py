"""Frequent pair mining over sets represented as distinct (``set_id``, ``item``) rows.

Three exact optimizations keep the number of candidate pairs close to the output size:

- Identical sets are deduplicated and weighted by their count.
- A pair that occurs in ``k`` sets still occurs after excluding any ``k - 1`` of them. Each item is therefore
  pruned from its largest sets during candidate generation, and those sets are only probed afterwards to
  complete the counts. A very large set thus generates no pairs.
- Any remaining large set is split into blocks, and each pair of blocks gets its own join key.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from lapledger.functions.arithmetic import ceil_div
from lapledger.functions.identifiers import set_fingerprint
from lapledger.operators.columns import union_by_name
from lapledger.operators.joins import lookup_join
from lapledger.operators.ranking import top_per_group
from lapledger.scratch import materialize

_MEMBER_COLUMNS = ["set_id", "item"]
_PAIR_COLUMNS = ["item_a", "item_b"]


def deduplicate_sets(members_df: DataFrame, min_size: int) -> DataFrame:
    """Return the members of each distinct set under its lowest ``set_id``, with its ``size`` and ``copies``."""
    representatives_df = (
        members_df.groupBy("set_id")
        .agg(set_fingerprint("item").alias("fingerprint"), count("*").alias("size"))
        .where(col("size") >= min_size)
        .groupBy("fingerprint", "size")
        .agg(F.min("set_id").alias("set_id"), count("*").alias("copies"))
    )
    return materialize(
        lookup_join(members_df, representatives_df.drop("fingerprint"), ["set_id"])
    )


def find_frequent_pairs(
    members_df: DataFrame, min_support: int, block_size: int = 128
) -> DataFrame:
    """Find pairs ``item_a`` < ``item_b`` that co-occur in at least ``min_support`` sets, counted in ``shared``."""
    sets_df = deduplicate_sets(members_df, min_size=2)
    large_sets_df = sets_df.where(col("size") > block_size)
    if large_sets_df.isEmpty():
        return _count_pairs(sets_df, block_size).where(col("shared") >= min_support)

    pruned_df = (
        top_per_group(
            large_sets_df.where(col("copies") < min_support),
            ["item"],
            [desc("size"), "set_id"],
            min_support - 1,
        )
        .withColumn(
            "skipped", F.sum("copies").over(Window.partitionBy("item").orderBy("rank"))
        )
        .where(col("skipped") < min_support)
        .select(*_MEMBER_COLUMNS, "copies")
    )
    retained_df = sets_df.join(pruned_df, _MEMBER_COLUMNS, "left_anti").drop("size")
    resized_df = lookup_join(
        retained_df,
        retained_df.groupBy("set_id").agg(count("*").alias("size")),
        ["set_id"],
    )
    candidates_df = materialize(_count_pairs(materialize(resized_df), block_size))

    def build_probes(pruned_col: str, probe_col: str) -> DataFrame:
        pair_sets_df = lookup_join(
            candidates_df.select(*_PAIR_COLUMNS),
            pruned_df.withColumnRenamed("item", pruned_col),
            [pruned_col],
        )
        return pair_sets_df.withColumn("item", col(probe_col))

    probes_df = union_by_name(
        [build_probes("item_a", "item_b"), build_probes("item_b", "item_a")]
    )
    matched_df = (
        lookup_join(probes_df, large_sets_df, _MEMBER_COLUMNS, "left_semi")
        .drop("item")
        .distinct()
    )
    return (
        union_by_name(
            [
                candidates_df,
                matched_df.select(*_PAIR_COLUMNS, col("copies").alias("shared")),
            ]
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("shared").alias("shared"))
        .where(col("shared") >= min_support)
    )


def _count_pairs(sets_df: DataFrame, block_size: int) -> DataFrame:
    num_blocks = ceil_div(col("size"), block_size)

    def build_join_side(suffix: str, other_suffix: str, *extra_cols: str) -> DataFrame:
        return sets_df.select(
            "set_id",
            *extra_cols,
            col("item").alias(f"item_{suffix}"),
            pmod(xxhash64("item"), num_blocks).alias(f"block_{suffix}"),
            explode(sequence(lit(0), num_blocks - 1)).alias(f"block_{other_suffix}"),
        )

    return (
        build_join_side("a", "b", "copies")
        .join(build_join_side("b", "a"), ["set_id", "block_a", "block_b"])
        .where(col("item_a") < col("item_b"))
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("copies").alias("shared"))
    )
