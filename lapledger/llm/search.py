"""Exact top-k maximum inner product search over integer vectors, with one ball tree per shard.

Each query first searches one initial shard. The k-th best score there is a lower bound for the final result,
and is sent with the query to all other shards so they can prune from the root node onward. Shards and
query blocks are both bounded in size, and nothing is broadcast.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    desc,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from lapledger.llm.ball_tree import NO_SCORE, BallTree
from lapledger.llm.ragged import from_lists
from lapledger.operators.ranking import first_per_key, top_per_group
from lapledger.scratch import materialize

_CELL_KEY = ("shard", "block")
_HITS_SCHEMA = "query_id long, vec_id long, score long"


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``, or null if that is not a finite 64-bit integer."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def _clean_vectors(df: DataFrame, id_column: str) -> DataFrame:
    typed = df.select(col(id_column).cast("long"), col("vector").cast("array<long>"))
    valid = typed.where(col(id_column).isNotNull() & forall("vector", isnotnull))
    return materialize(first_per_key(valid, [id_column], ["vector"]))


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to ``width`` (default: the longest vector's length)."""
    values, offsets = from_lists(vectors.combine_chunks())
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def _search_cell(
    k: int, leaf_size: int, exclude_self: bool, shard: pa.Table, queries: pa.Table
) -> pa.Table:
    if not shard.num_rows or not queries.num_rows:
        return pa.table(
            {name: pa.array([], pa.int64()) for name in ("query_id", "vec_id", "score")}
        )
    vectors = _to_matrix(shard["vector"])
    query_ids = queries["query_id"].to_numpy()
    top_k = BallTree(shard["vec_id"].to_numpy(), vectors, leaf_size).search(
        _to_matrix(queries["vector"], vectors.shape[1]),
        queries["floor"].fill_null(NO_SCORE).to_numpy(),
        k,
        query_ids if exclude_self else None,
    )
    is_hit = top_k.scores != NO_SCORE
    return pa.table(
        {
            "query_id": query_ids[np.nonzero(is_hit)[0]],
            "vec_id": top_k.ids[is_hit],
            "score": top_k.scores[is_hit],
        }
    )


def _measure_vectors(df: DataFrame) -> tuple[int, int]:
    """Return the vector count and the number of elements in their padded matrix, using a minimum width of 16."""
    width = greatest(F.max(array_size("vector")), lit(16))
    return df.agg(F.count("*"), F.count("*") * width).first()


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1)))


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_self: bool = False,
    shard_values: int = 2**20,
    block_queries: int = 8_192,
    leaf_size: int = 128,
) -> DataFrame:
    """Return the top ``k`` vectors (``vec_id``, ``vector``) by inner product for each query (``query_id``, ``vector``).

    Vectors are integer arrays; see ``quantize``. The result has ``query_id``, a 1-based ``rank``, ``vec_id``
    and ``score``. Ties go to the smaller id, a query with fewer than ``k`` candidates returns them all, and
    ``exclude_self`` excludes the vector whose id matches the query's.

    In both inputs, rows with a null id, vector or component are dropped, and rows are deduplicated by id, keeping
    the smallest vector. Shorter vectors are zero-padded, and scores that overflow are clamped to the 64-bit range.
    Each shard holds about ``shard_values`` components, and the same limit applies to each query block.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors = _clean_vectors(vectors, "vec_id")
    queries = _clean_vectors(queries, "query_id")
    (_, vector_values), (query_count, query_values) = _measure_vectors(
        vectors
    ), _measure_vectors(queries)
    num_shards = vector_values // shard_values + 1
    num_blocks = max(query_count // block_queries, query_values // shard_values) + 1

    # Each (shard, block) cell is small but compute-heavy, so Spark must not coalesce these partitions by size.
    num_partitions = min(
        4 * num_shards * num_blocks,
        int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    search_cell = partial(_search_cell, k, leaf_size, exclude_self)
    sharded = vectors.withColumn(
        "shard", pmod(xxhash64("vec_id"), num_shards)
    ).withColumn("block", _explode_range(num_blocks))

    def search_shards(routed_queries: DataFrame) -> DataFrame:
        left, right = (
            df.repartition(num_partitions, *_CELL_KEY).groupBy(*_CELL_KEY)
            for df in (sharded, routed_queries)
        )
        return left.cogroup(right).applyInArrow(
            lambda shard, block: search_cell(shard, block), _HITS_SCHEMA
        )

    query_blocks = queries.withColumn(
        "block", pmod(F.hash("query_id").cast("long"), num_blocks)
    )
    initial_shard = pmod(xxhash64("query_id"), num_shards)
    initial_hits = materialize(
        search_shards(
            query_blocks.withColumns(
                {"shard": initial_shard, "floor": lit(None).cast("long")}
            )
        )
    )
    lower_bounds = initial_hits.groupBy("query_id").agg(
        when(F.count("*") == k, F.min("score")).alias("floor")
    )
    fanout_queries = (
        query_blocks.join(lower_bounds, "query_id", "left")
        .withColumn("shard", _explode_range(num_shards))
        .where(col("shard") != initial_shard)
    )
    ranked = top_per_group(
        initial_hits.unionByName(search_shards(fanout_queries)),
        ["query_id"],
        [desc("score"), "vec_id"],
        k,
    )
    return ranked.select("query_id", col("rank").cast("int"), "vec_id", "score")
