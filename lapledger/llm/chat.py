"""Build training examples from conversations: one per assistant turn, with all earlier turns as context.

Each turn is formatted as ``<turn>role<text>text</turn>`` plus a newline. Roles and texts are escaped by doubling
backslashes and inserting one after the ``<`` of each of the three markers, so content cannot open or close a turn.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_size,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    length,
    lit,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lapledger.functions.arithmetic import floor_div
from lapledger.llm.texts import sanitize_text
from lapledger.operators.columns import union_by_name, union_with_label
from lapledger.operators.joins import lookup_join
from lapledger.operators.ordered import add_row_numbers
from lapledger.scratch import materialize

OPEN = "<turn>"
TEXT = "<text>"
CLOSE = "</turn>\n"

_TOTALS = ("n_turns", "loss_chars", "formatted_chars")
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def escape(text: Column) -> Column:
    return regexp_replace(
        replace(text, lit("\\"), lit("\\\\")), "<(?=/?turn>|text>)", r"<\\"
    )


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"\\(.)", "$1")


def _format_turns(turns_df: DataFrame, keys: list[str], reply_role: str) -> DataFrame:
    """Collect each key's ordered, formatted turns into ``written``, with the escaped text length of each reply."""
    turn = struct(col("turn").isNull(), "turn", "role", "text")

    def format_turn(turn: Column) -> Column:
        return concat(
            lit(OPEN), escape(turn["role"]), lit(TEXT), escape(turn["text"]), lit(CLOSE)
        )

    def get_reply_size(turn: Column) -> Column:
        return when(turn["role"] == reply_role, length(escape(turn["text"])))

    grouped_df = turns_df.groupBy(*keys).agg(
        sort_array(collect_list(turn)).alias("turns")
    )
    return grouped_df.select(
        *keys,
        transform("turns", format_turn).alias("written"),
        transform("turns", get_reply_size).alias("reply_sizes"),
    )


def _select_target_turns(
    parts_df: DataFrame, keep_unanswered: bool, turns_per_part: int
) -> DataFrame:
    """Return one row for each turn that ends an example, with its index within the part as ``place``."""
    turns_df = parts_df.select(
        "*", posexplode("reply_sizes").alias("place", "reply_size")
    )
    position = col("part") * turns_per_part + col("place") + 1
    numbered_df = turns_df.withColumns(
        {"n_turns": position, "is_complete": position == col("length")}
    )
    return numbered_df.where(
        col("reply_size").isNotNull() | (col("is_complete") & keep_unanswered)
    )


def _build_last_parts(targets_df: DataFrame) -> DataFrame:
    """Build the ``text`` of each target turn's own part, up to and including that turn."""
    return targets_df.withColumn(
        "text", array_join(F.slice("written", 1, col("place") + 1), "")
    )


def _build_preceding_parts(
    parts_df: DataFrame, targets_df: DataFrame, turns_per_part: int
) -> DataFrame:
    """Join each target turn to the full ``text`` of every preceding part.

    Each part is replicated with a separate join key for each later part, which spreads the fan-out across tasks.
    """
    required_parts_df = targets_df.where(col("part") > 0).select(
        "conv_id",
        "conversation",
        "n_turns",
        "is_complete",
        col("part").alias("later_part"),
        explode(sequence(lit(0), col("part") - 1)).alias("part"),
    )
    later_parts = explode(sequence("part", floor((col("length") - 1) / turns_per_part)))
    texts_df = parts_df.select(
        "conversation", "length", "part", array_join("written", "").alias("text")
    )
    return required_parts_df.join(
        texts_df.withColumn("later_part", later_parts),
        ["conversation", "part", "later_part"],
    )


def expand_prefix_targets(
    conversations_df: DataFrame,
    reply_role: str = "assistant",
    keep_unanswered: bool = False,
    turns_per_part: int = 1_024,
) -> DataFrame:
    """Expand rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one training example per reply.

    The result has ``conv_id``, ``n_turns`` (the example's turn count, which also identifies it), ``part``,
    ``text``, and the loss mask as ``loss_start`` (zero-based) and ``loss_length`` in code points. The mask covers
    only the text of the example's last turn. ``is_complete`` is true if that turn ends the conversation.

    An example is a single row with ``part`` 0 unless it exceeds ``turns_per_part`` turns. Longer examples are
    split into rows ordered by ``part``, with the mask on the last, so no task has to collect a huge conversation.
    ``is_divided`` is true for every row of a conversation that exceeds the limit.
    Turns after the last reply add no training signal. ``keep_unanswered`` emits them in an extra example with an empty mask.

    Null texts and roles become empty strings. Turns are ordered by ``turn`` (nulls last), then by role and text.
    Duplicate rows count as separate turns, and rows with a null ``conv_id`` form one conversation.
    """
    turns_df = conversations_df.select(
        col("conv_id").cast("long"),
        array(col("conv_id").cast("long")).alias("conversation"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    lengths_df = turns_df.groupBy("conversation").agg(count("*").alias("length"))
    oversized_df = materialize(lengths_df.where(col("length") > turns_per_part))
    short_convs_df = lookup_join(
        turns_df, oversized_df, ["conversation"], "left"
    ).where(col("length").isNull())
    order = [asc_nulls_last("turn"), "role", "text"]
    long_convs_df = add_row_numbers(
        lookup_join(turns_df, oversized_df, ["conversation"]),
        ["conversation"],
        order,
        "position",
    )
    long_convs_df = long_convs_df.withColumn(
        "part", floor_div(col("position") - 1, turns_per_part)
    )
    parts_df = _format_turns(
        long_convs_df, ["conv_id", "conversation", "length", "part"], reply_role
    )
    single_part_df = _format_turns(short_convs_df, ["conv_id"], reply_role).withColumns(
        {"length": array_size("written"), "part": lit(0).cast("long")}
    )

    targets_df = _select_target_turns(parts_df, keep_unanswered, turns_per_part)
    example_dfs = {
        False: _build_last_parts(
            _select_target_turns(single_part_df, keep_unanswered, turns_per_part)
        ),
        True: union_by_name(
            [
                _build_last_parts(targets_df),
                _build_preceding_parts(parts_df, targets_df, turns_per_part),
            ]
        ),
    }
    return union_with_label("is_divided", example_dfs).select(
        "conv_id",
        "n_turns",
        "part",
        "text",
        zeroifnull(length("text") - len(CLOSE) - col("reply_size")).alias("loss_start"),
        zeroifnull("reply_size").alias("loss_length"),
        "is_complete",
        "is_divided",
    )


def parse_turns(formatted_text: Column | str) -> Column:
    """Parse formatted text into an array of structs with unescaped ``role`` and ``text`` fields."""

    def parse_turn(raw_turn: Column) -> Column:
        role = substr(substring_index(raw_turn, TEXT, 1), lit(len(OPEN) + 1))
        return struct(
            unescape(role).alias("role"),
            unescape(substring_index(raw_turn, TEXT, -1)).alias("text"),
        )

    return transform(array_remove(split(formatted_text, CLOSE), ""), parse_turn)


def masked_text() -> Column:
    """Return the unescaped text covered by an example row's loss mask."""
    return unescape(substr("text", col("loss_start") + 1, "loss_length"))


def _digest_conversation(conv_id: int | None, rows: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(_TOTALS, 0)
    for row in rows:
        turns_hash.update(row["turns"])
        loss_hash.update(row["loss"])
        totals = {name: total + row[name] for name, total in totals.items()}
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **totals,
    }


def _digest_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    digests = (
        _digest_conversation(conv_id, conv_rows)
        for conv_id, conv_rows in groupby(rows, itemgetter("conv_id"))
    )
    while digest_batch := list(islice(digests, 4_096)):
        yield pa.RecordBatch.from_pylist(digest_batch, _DIGEST_SCHEMA)


def _compute_streaming_digests(parts_df: DataFrame) -> DataFrame:
    """Compute digests in constant memory. Hashing is sequential, so each conversation streams through one task."""
    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return sorted_df.mapInArrow(
        _digest_sorted_batches, from_arrow_schema(_DIGEST_SCHEMA)
    )


def _compute_single_part_digests(parts_df: DataFrame) -> DataFrame:
    """Compute digests of single-part conversations. Right after expansion, rows are co-located and need no shuffle."""

    def compute_digest(name: str) -> Column:
        sorted_values = sort_array(collect_list(struct("place", name)))[name]
        return sha2(array_join(sorted_values.cast("array<string>"), ""), 256).alias(
            f"{name}_sha256"
        )

    totals = [F.sum(name).alias(name) for name in _TOTALS]
    return (
        parts_df.groupBy("conv_id")
        .agg(compute_digest("turns"), compute_digest("loss"), *totals)
        .select(*_DIGEST_SCHEMA.names)
    )


def audit_examples(examples_df: DataFrame) -> DataFrame:
    """Parse the examples and compute per-conversation digests for validation against the source data.

    ``n_turns`` and ``turns_sha256`` (over role, newline, text, newline for each turn) come from the complete
    example, so generate the examples with ``keep_unanswered``. ``loss_chars`` and ``loss_sha256`` cover the masked
    text of all examples in order, and ``formatted_chars`` is the total length of the examples.
    """
    parsed_df = examples_df.select(
        "conv_id",
        "is_divided",
        struct("n_turns", "part").alias("place"),
        when(col("is_complete"), parse_turns("text")).alias("turns"),
        masked_text().alias("loss"),
        length("text").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parts_df = parsed_df.withColumns(
        {
            "n_turns": zeroifnull(array_size("turns")),
            "turns": concat_ws("", lines).cast("binary"),
            "loss_chars": length("loss"),
            "loss": col("loss").cast("binary"),
        }
    )
    is_divided = col("is_divided")
    return _compute_single_part_digests(parts_df.where(~is_divided)).unionByName(
        _compute_streaming_digests(parts_df.where(is_divided))
    )
