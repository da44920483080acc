"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from lapledger.scratch import materialize

MAX_BROADCAST_IDS = 1_000_000


def in_fold(n_folds: int, fold_index: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold_index``. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold_index)


def join_by_id(
    documents: DataFrame, lookup: DataFrame, how: str, join_key: Column | None = None
) -> DataFrame:
    """Join documents on ``join_key`` (default ``doc_id``) to a narrow lookup table with one row per ``doc_id``.

    The lookup table is counted first. Up to ``MAX_BROADCAST_IDS`` rows it is broadcast to avoid shuffling
    the texts; above that, both sides are shuffled. The result is the same either way.
    """
    lookup = materialize(lookup)
    right = broadcast(lookup) if lookup.count() <= MAX_BROADCAST_IDS else lookup
    join_key = documents["doc_id"] if join_key is None else join_key
    return documents.join(right, join_key == right["doc_id"], how).drop(right["doc_id"])


def resolve_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one ``label``, 0 or 1, per labelled ``doc_id`` in ``documents``. Conflicting labels resolve to 1."""
    valid_labels = labels.select(
        "doc_id", col("label").cast("int").alias("label")
    ).where(col("label").isin(0, 1))
    resolved_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    return materialize(
        resolved_labels.join(documents.select("doc_id").distinct(), "doc_id")
    )


def sample_by_hash(labels: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample the ``max_rows`` rows of a materialized DataFrame with the lowest ``doc_id`` hashes.

    Hashes far above the expected cutoff are filtered out first to keep the final sort small.
    """
    id_hash = xxhash64("doc_id")
    fraction = min(1, (2 * max_rows + 100) / max(labels.count(), 1))
    return (
        labels.where(id_hash <= (2 * fraction - 1) * 2.0**63)
        .orderBy(id_hash, "doc_id")
        .limit(max_rows)
    )


def with_texts(sample: DataFrame, documents: DataFrame) -> DataFrame:
    """Add each document's ``text`` to the sample, taking the lexicographic maximum if an id has several."""
    joined = join_by_id(documents.select("doc_id", "text"), sample, "inner")
    return joined.groupBy(*sample.columns).agg(F.max("text").alias("text"))
