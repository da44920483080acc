"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984; Teahan, 2000).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest context
in which it was observed; each longer context costs an escape (method C) and excludes its symbols from the
shorter ones. Counts are not updated during scoring, so a byte's code length depends only on the few
preceding bytes. The predicted language is the one that encodes the text in the fewest bits.

An n-gram (``gram``) is a byte and its preceding context, packed into one big-endian integer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    sort_array,
    struct,
    when,
)

from lapledger.llm.ragged import flag_changes, offsets_to_parent_indices, sum_lists
from lapledger.llm.texts import (
    TextBuffer,
    sanitize_text,
    iter_text_slices,
    map_text_column,
)
from lapledger.operators.joins import lookup_join
from lapledger.scratch import materialize

UNDETERMINED_LANGUAGE = "und"

# This byte never occurs in valid UTF-8, so it can pad the context at the start of a text.
_START_PAD_BYTE = 0xFF

_SLICE_BYTES = 4 * 2**20
_PREDICTION_SCHEMA = "struct<lang: string, score: double, bits_per_byte: double>"


def _ngram_mask(order: int) -> int:
    return 256 ** (order + 1) - 1


def _extract_ngrams(strings: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte, with ``order`` bytes of context, and the text offsets."""
    texts = TextBuffer.of(strings)
    width = 4 if order < 4 else 8
    windows = np.ndarray(
        len(texts.raw), f">u{width}", bytes(width - 1) + texts.raw, strides=(1,)
    )
    ngrams = windows.astype(f"u{width}") & _ngram_mask(order)
    for position in range(order):
        pad_indices = texts.offsets[:-1][np.diff(texts.offsets) > position] + position
        ngrams[pad_indices] |= int.from_bytes(
            bytes([_START_PAD_BYTE]) * (order - position) + bytes(position + 1), "big"
        )
    return ngrams, texts.offsets


def _search_sorted_keys(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``values`` present in the sorted ``keys``, and the indices of the matching keys."""
    indices = np.searchsorted(keys, values)
    is_match = np.append(keys, -1)[indices] == values
    return is_match, indices[is_match]


@dataclass(frozen=True)
class _ContextLevel:
    """Statistics for all contexts of one order.

    ``excluded`` is the total count of a context's symbols in the next shorter context.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    excluded: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """Static PPM statistics for one language, stored as sorted arrays per context order."""

    levels: tuple[_ContextLevel, ...]

    @classmethod
    def from_counts(
        cls, orders: np.ndarray, ngrams: np.ndarray, counts: np.ndarray
    ) -> ContextTree:
        """Build a tree from rows sorted by n-gram. Every suffix of each n-gram must also be present."""
        levels: list[_ContextLevel] = []
        for order in range(orders.max(initial=-1) + 1):
            level_ngrams = ngrams[orders == order]
            level_counts = counts[orders == order]
            offsets = np.append(
                np.flatnonzero(flag_changes(level_ngrams >> 8)), len(level_ngrams)
            )
            suffix_counts = (
                levels[-1].counts[
                    _search_sorted_keys(
                        levels[-1].grams, level_ngrams & _ngram_mask(order - 1)
                    )[1]
                ]
                if order
                else level_counts
            )
            contexts = level_ngrams[offsets[:-1]] >> 8
            levels.append(
                _ContextLevel(
                    level_ngrams,
                    level_counts,
                    contexts,
                    sum_lists(level_counts, offsets),
                    np.diff(offsets),
                    sum_lists(suffix_counts, offsets),
                )
            )
        return cls(tuple(levels))

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte."""
        probs = np.ones(len(ngrams))
        escaping = np.ones(len(ngrams), bool)
        excluded_count = np.zeros(len(ngrams))
        excluded_symbols = np.zeros(len(ngrams))
        for order, level in reversed(list(enumerate(self.levels))):
            rows = np.flatnonzero(escaping)
            has_context, nodes = _search_sorted_keys(
                level.contexts, (ngrams[rows] & _ngram_mask(order)) >> 8
            )
            rows = rows[has_context]
            num_symbols = level.kinds[nodes] - excluded_symbols[rows]
            denominator = level.totals[nodes] - excluded_count[rows] + num_symbols
            has_ngram, entries = _search_sorted_keys(
                level.grams, ngrams[rows] & _ngram_mask(order)
            )
            numerator = num_symbols.copy()
            numerator[has_ngram] = level.counts[entries]
            # Skip a context at no cost if all of its symbols are excluded.
            probs[rows] *= np.where(
                num_symbols > 0, numerator / np.maximum(denominator, 1), 1
            )
            excluded_count[rows], excluded_symbols[rows] = (
                level.excluded[nodes],
                level.kinds[nodes],
            )
            escaping[rows[has_ngram]] = False
        probs[escaping] /= 256 - excluded_symbols[escaping]
        return -np.log2(probs)


def _has_letter(strings: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(strings, r"\pL").to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class LanguageModel:
    """In-memory model whose context trees are shipped to every task to avoid shuffling the text."""

    order: int
    trees: dict[str, ContextTree]

    @property
    def languages(self) -> list[str]:
        return list(self.trees)

    def identify(self, documents: DataFrame) -> DataFrame:
        """Return each document as a ``row`` struct, with the ``predict`` result for its ``text`` in ``found``."""
        return documents.select(
            struct("*").alias("row"), self.predict("text").alias("found")
        )

    def predict(self, text: Column | str) -> Column:
        """Predict the full text's language as a struct of ``lang``, posterior ``score`` and ``bits_per_byte``.

        Ties go to the language that sorts first. If the text is null or has no letters, or the model
        has no languages, the result is (``und``, 0, null).
        """
        return map_text_column(text, self._predict, _PREDICTION_SCHEMA, _SLICE_BYTES)

    def code_lengths(self, strings: pa.Array) -> np.ndarray:
        """Return code lengths in bits by text (rows) and language (columns), scoring each distinct n-gram once."""
        ngrams, offsets = _extract_ngrams(strings, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        distinct = encoded.dictionary.to_numpy().astype(np.int64)
        indices = encoded.indices.to_numpy().astype(np.intp)
        return np.column_stack(
            [
                sum_lists(tree.code_lengths(distinct)[indices], offsets)
                for tree in self.trees.values()
            ]
        )

    def _predict(self, strings: pa.Array) -> pa.Array:
        bits = self.code_lengths(strings) if self.trees else np.zeros((len(strings), 1))
        has_prediction = _has_letter(strings) & bool(self.trees)
        min_bits = bits.min(axis=1)
        fields = {
            "lang": pa.array([*self.trees, UNDETERMINED_LANGUAGE]).take(
                np.where(has_prediction, bits.argmin(axis=1), len(self.trees))
            ),
            "score": pa.array(
                has_prediction / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            ),
            "bits_per_byte": pa.array(
                min_bits / np.maximum(pc.binary_length(strings).to_numpy(), 1),
                mask=~has_prediction,
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), fields.keys())


def _count_ngrams_per_row(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count n-gram occurrences per text, skipping texts with no letters."""
    for batch in batches:
        filtered = batch.filter(_has_letter(batch["text"]))
        for row_slice in iter_text_slices(filtered["text"]):
            ngrams, offsets = _extract_ngrams(filtered["text"][row_slice], order)
            pairs = pa.table(
                {
                    "number": filtered["number"][row_slice].take(
                        offsets_to_parent_indices(offsets)
                    ),
                    "gram": ngrams.astype("i8"),
                }
            )
            counts = pairs.group_by(["number", "gram"], use_threads=False).aggregate(
                [([], "count_all")]
            )
            yield from counts.rename_columns({"count_all": "times"}).select(
                ["number", "gram", "times"]
            ).to_batches()


@dataclass(frozen=True)
class JoinedLanguageModel:
    """Model backed by a counts DataFrame (``lang``, ``order``, ``gram``, ``seen``) too large to ship to tasks.

    Joining the texts' n-grams to the counts gives the same code lengths as ``ContextTree``, but requires a shuffle.
    """

    order: int
    languages: list[str]
    counts: DataFrame

    def identify(self, documents: DataFrame) -> DataFrame:
        """Return the same rows as ``LanguageModel.identify``."""
        row_id = monotonically_increasing_id().alias("number")
        indexed = materialize(documents.select(struct("*").alias("row"), row_id))
        texts = indexed.select("number", sanitize_text("row.text").alias("text"))
        ngrams = texts.mapInArrow(
            partial(_count_ngrams_per_row, self.order),
            "number long, gram long, times long",
        )
        scored_ngrams = lookup_join(
            ngrams, self._code_lengths(ngrams.select("gram").distinct()), ["gram"]
        )
        bits = array(
            *[F.sum(col("times") * col("bits")[i]) for i in range(len(self.languages))]
        )
        document_totals = scored_ngrams.groupBy("number").agg(
            bits.alias("bits"), F.sum("times").alias("bytes")
        )

        min_bits = array_min("bits")
        best_language = element_at(
            lit(self.languages), array_position("bits", min_bits).cast("int")
        )
        normalizer = aggregate(
            "bits", lit(0.0), lambda acc, x: acc + F.pow(2.0, min_bits - x)
        )
        prediction = struct(
            when(col("bits").isNull(), UNDETERMINED_LANGUAGE)
            .otherwise(best_language)
            .alias("lang"),
            coalesce(1 / normalizer, lit(0.0)).alias("score"),
            (min_bits / col("bytes")).alias("bits_per_byte"),
        )
        return indexed.join(document_totals, "number", "left").select(
            "row", prediction.alias("found")
        )

    def _level(self, order: int) -> DataFrame:
        return self.counts.where(col("order") == order).select(
            "lang", col("gram").alias("ending"), "seen"
        )

    def _contexts(self, order: int) -> DataFrame:
        """Aggregate ``total``, ``kinds`` and ``excluded`` per context of the given order, as in ``_ContextLevel``."""
        level = self._level(order).withColumn("context", shiftright("ending", 8))
        lower_order = max(order - 1, 0)
        level = level.withColumn(
            "ending", col("ending").bitwiseAND(_ngram_mask(lower_order))
        )
        joined = level.join(
            self._level(lower_order).withColumnRenamed("seen", "below"),
            ["lang", "ending"],
        )
        agg_exprs = (
            F.sum("seen").alias("total"),
            count("*").alias("kinds"),
            F.sum("below").alias("excluded"),
        )
        return materialize(joined.groupBy("lang", "context").agg(*agg_exprs))

    def _code_lengths(self, ngrams: DataFrame) -> DataFrame:
        """Return the code length of each distinct ``gram``'s last byte, as a ``bits`` array sorted by language."""
        state = ngrams.withColumn("lang", explode(lit(self.languages))).withColumns(
            {
                "chance": lit(1.0),
                "escaping": lit(True),
                "excluded_count": lit(0),
                "excluded_kinds": lit(0),
            }
        )
        num_symbols = col("kinds") - col("excluded_kinds")
        step_prob = coalesce("seen", num_symbols) / (
            col("total") - col("excluded_count") + num_symbols
        )
        for order in range(self.order, -1, -1):
            suffix = col("gram").bitwiseAND(_ngram_mask(order))
            state = state.withColumns(
                {"ending": suffix, "context": shiftright(suffix, 8)}
            )
            state = lookup_join(
                state, self._contexts(order), ["lang", "context"], "left"
            )
            state = lookup_join(
                state, self._level(order), ["lang", "ending"], "left"
            ).select(
                "gram",
                "lang",
                (
                    col("chance")
                    * when(col("escaping") & (num_symbols > 0), step_prob).otherwise(1)
                ).alias("chance"),
                (col("escaping") & col("seen").isNull()).alias("escaping"),
                coalesce("excluded", "excluded_count").alias("excluded_count"),
                coalesce("kinds", "excluded_kinds").alias("excluded_kinds"),
            )
        bits = -log2(
            col("chance")
            / when(col("escaping"), 256 - col("excluded_kinds")).otherwise(1)
        )
        by_language = sort_array(collect_list(struct("lang", bits.alias("bits"))))
        return materialize(state.groupBy("gram").agg(by_language["bits"].alias("bits")))


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            strings = batch["text"].filter(pc.equal(batch["lang"], language))
            for row_slice in iter_text_slices(strings, _SLICE_BYTES):
                ngrams, counts = np.unique(
                    _extract_ngrams(strings[row_slice], order)[0], return_counts=True
                )
                columns = [
                    pa.repeat(language, len(ngrams)),
                    ngrams.astype(np.int64),
                    counts,
                ]
                yield pa.record_batch(columns, names=["lang", "gram", "seen"])


def fit_language_model(
    documents: DataFrame, order: int = 3, max_entries: int = 4_000_000
) -> LanguageModel | JoinedLanguageModel:
    """Fit a PPM model with contexts of up to ``order`` bytes on the full ``text`` of documents with a ``lang``.

    Null and empty texts are ignored, rows are not deduplicated, and counts are not pruned. A model with at most
    ``max_entries`` counts is shipped to tasks as context trees; a larger one stays in a DataFrame and is applied
    with joins. ``identify`` returns the same rows either way.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be between 0 and 6")
    labelled = documents.select(
        col("lang").cast("string"), sanitize_text("text").alias("text")
    ).dropna(subset="lang")
    partial_counts = labelled.mapInArrow(
        partial(_count_ngrams, order), "lang string, gram long, seen long"
    )
    max_order_counts = partial_counts.groupBy("lang", "gram").agg(
        F.sum("seen").alias("seen")
    )

    suffixes = array(
        *[col("gram").bitwiseAND(_ngram_mask(length)) for length in range(order + 1)]
    )
    suffix_counts = max_order_counts.select(
        "lang", "seen", posexplode(suffixes).alias("order", "gram")
    )
    counts = materialize(
        suffix_counts.groupBy("lang", "order", "gram").agg(F.sum("seen").alias("seen"))
    )
    if counts.count() > max_entries:
        languages = counts.select("lang").distinct().toArrow()["lang"].to_pylist()
        return JoinedLanguageModel(order, sorted(languages), counts)
    table = counts.toArrow().sort_by("gram")

    trees = {}
    for language in sorted(table["lang"].unique().to_pylist()):
        lang_counts = table.filter(pc.equal(table["lang"], language))
        trees[language] = ContextTree.from_counts(
            *(lang_counts[name].to_numpy() for name in ("order", "gram", "seen"))
        )
    return LanguageModel(order, trees)
