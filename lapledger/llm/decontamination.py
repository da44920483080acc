"""Detect exact and edited copies of benchmark items in training documents using seeded local alignment.

Texts are tokenized into lowercase words without punctuation. A Smith-Waterman alignment scores +1 for each
matching word and -1 for each substitution, insertion or deletion.

Alignment is expensive, so seeds select the candidate passages. An alignment with score ``s`` preserves a known
number of the item's n-grams (``s - 1`` for bigrams). Up to half that many of its n-grams, the most frequent in
the corpus, are pruned; the rest are its seeds. Only passages with enough seed hits close together are aligned.
Bigram seeds guarantee no false negatives. Longer seeds are more selective but can miss densely edited copies.

Short items are searched separately, as exact phrases with unigram seeds.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    lit,
    min_by,
    octet_length,
    struct,
    xxhash64,
)

from lapledger.llm.frames import join_by_id
from lapledger.llm.ragged import (
    split_by_size,
    flag_changes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from lapledger.llm.texts import (
    hash_ngrams,
    tokenize_alphanumeric,
    sanitize_text,
    iter_text_slices,
)
from lapledger.operators.joins import lookup_join
from lapledger.operators.ordered import partition_ordered_groups, total
from lapledger.scratch import materialize

logger = logging.getLogger(__name__)

_MATCH_COLUMNS = (
    "item_id long, score long, similarity double, first_word long, last_word long"
)

# Each alignment cell packs its score into the high 32 bits and its start column into the low 32 bits.
_SCORE_UNIT = 2**32

_MAX_HITS = 2**21
_MAX_COLUMNS = 2**18


@dataclass(frozen=True)
class MatchThresholds:
    """Minimum score for a match: ``share`` of the item's word count, clamped to ``[least, enough]``.

    Two rules take precedence. An item of ``least`` words or more always tolerates one substitution, and a
    shorter item requires an exact, full-length match.
    """

    share: float = 0.4
    least: int = 8
    enough: int = 13
    seed_words: int = 2

    def needed_scores(self, lengths: np.ndarray) -> np.ndarray:
        base_scores = np.clip(
            np.ceil(self.share * lengths - 1e-9).astype(np.int64),
            self.least,
            self.enough,
        )
        return np.maximum(
            np.where(
                lengths < self.least, lengths, np.minimum(base_scores, lengths - 2)
            ),
            1,
        )

    def intact_grams(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum number of n-grams a match shares with its item.

        In the worst case all words match, separated by the maximum number of edits allowed.
        """
        max_edits = lengths - self.needed_scores(lengths)
        return np.maximum(lengths - (self.seed_words - 1) * (max_edits + 1), 1)


def _find_known_ngrams(
    ngrams: np.ndarray, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the n-grams found in ``vocabulary``, and their vocabulary indices."""
    vocab_indices = (
        pc.index_in(pa.array(ngrams), pa.array(vocabulary)).fill_null(-1).to_numpy()
    )
    positions = np.flatnonzero(vocab_indices >= 0)
    return positions, vocab_indices[positions].astype(np.int64)


def smith_waterman(
    items: np.ndarray,
    item_starts: np.ndarray,
    item_lengths: np.ndarray,
    passages: np.ndarray,
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Align each (item, passage) pair and return the best score with its first and last passage positions.

    Pairs must be sorted by item length, descending. The passages are concatenated along the columns of one
    matrix, which is filled row by row. Horizontal gaps are computed with a running maximum, and
    ``gap_offsets`` jumps at passage boundaries so that scores don't leak into the next passage.
    """
    columns = np.arange(offsets[-1])
    pair_indices = offsets_to_parent_indices(offsets)
    gap_offsets = (
        columns + lengths_to_offsets(item_lengths + 1)[pair_indices]
    ) * _SCORE_UNIT
    row = columns + 1
    best = np.zeros(len(columns), np.int64)
    column_item_starts = item_starts[pair_indices]
    for row_index in range(item_lengths[0]):
        n_active = np.count_nonzero(item_lengths > row_index)
        width = offsets[n_active]
        diagonal = np.roll(row[:width], 1)
        diagonal[offsets[:n_active]] = offsets[:n_active]
        diagonal += np.where(
            items[column_item_starts[:width] + row_index] == passages[:width],
            _SCORE_UNIT,
            -_SCORE_UNIT,
        )
        row = np.maximum(
            np.maximum(diagonal, row[:width] - _SCORE_UNIT), columns[:width] + 1
        )
        row = np.maximum.accumulate(row + gap_offsets[:width]) - gap_offsets[:width]
        np.maximum(best[:width], row, out=best[:width])
    scores = np.maximum.reduceat(best, offsets[:-1]) // _SCORE_UNIT
    ends = np.minimum.reduceat(
        np.where(best // _SCORE_UNIT == scores[pair_indices], columns, len(columns)),
        offsets[:-1],
    )
    return scores, best[ends] % _SCORE_UNIT - offsets[:-1], ends - offsets[:-1]


class _BenchmarkBlock:
    """A size-bounded block of tokenized benchmark items, with an inverted index from seeds to items."""

    def __init__(self, items: pa.Table, strictness: MatchThresholds) -> None:
        words = tokenize_alphanumeric(items["text"].combine_chunks())
        self.seed_words = strictness.seed_words
        self.item_ids = items["item_id"].combine_chunks()
        self.words = words.hashes()
        self.starts = words.offsets[:-1]
        self.lengths = words.counts
        self.needed_scores = strictness.needed_scores(self.lengths)
        self.needed_seeds = strictness.intact_grams(self.lengths)
        ngrams, offsets = hash_ngrams(self.words, words.offsets, self.seed_words)
        item_indices = offsets_to_parent_indices(offsets)
        is_matchable = (self.lengths >= self.needed_scores)[item_indices]
        self._set_seeds(ngrams[is_matchable], item_indices[is_matchable])

    def _set_seeds(self, ngrams: np.ndarray, items: np.ndarray) -> None:
        self.seeds, counts = np.unique(ngrams, return_counts=True)
        self.seed_items, self.seed_offsets = items[
            np.argsort(ngrams, kind="stable")
        ], lengths_to_offsets(counts)

    def set_aside_chance_phrases(
        self, word_counts: np.ndarray, n_corpus_words: int
    ) -> None:
        """Exclude and log the items expected to occur more than once under a unigram model of the corpus.

        Matching such a phrase is no evidence of contamination, so its required score is made unreachable.
        """
        word_probs = word_counts[offsets_to_parent_indices(self.seed_offsets)] / max(
            n_corpus_words, 1
        )
        expected_counts = np.full(len(self.lengths), float(n_corpus_words))
        np.multiply.at(expected_counts, self.seed_items, word_probs)
        occurs_by_chance = expected_counts > 1 + 1e-9
        self.needed_scores = self.needed_scores + occurs_by_chance
        if occurs_by_chance.any():
            ids = self.item_ids.filter(occurs_by_chance).to_pylist()
            logger.warning(
                "%d short benchmark items occur by chance and mark no document: %s",
                len(ids),
                ids,
            )

    def keep_rare_seeds(self, corpus_counts: np.ndarray) -> None:
        """Prune each item's n-grams that would produce the most hits, and lower its required hit count to match."""
        seeds = offsets_to_parent_indices(self.seed_offsets)
        order = np.lexsort(
            (-(corpus_counts * np.diff(self.seed_offsets))[seeds], self.seed_items)
        )
        seeds = seeds[order]
        items = self.seed_items[order]
        n_pruned = self.needed_seeds // 2
        keep_mask = (
            concat_ranges(0, np.bincount(items, minlength=len(self.lengths)))
            >= n_pruned[items]
        )
        keep_mask &= (self.lengths >= self.needed_scores)[items]
        pairs = np.unique(np.column_stack([seeds[keep_mask], items[keep_mask]]), axis=0)
        self.needed_seeds = self.needed_seeds - n_pruned
        self._set_seeds(self.seeds[pairs[:, 0]], pairs[:, 1])

    def count_seeds(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count the occurrences of each seed. Index ``len(self.seeds)`` holds the total count of all n-grams."""
        counts = np.zeros(len(self.seeds) + 1, np.int64)
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                words = tokenize_alphanumeric(batch["text"][row_slice])
                ngrams, _ = hash_ngrams(words.hashes(), words.offsets, self.seed_words)
                counts += np.bincount(
                    _find_known_ngrams(ngrams, self.seeds)[1], minlength=len(counts)
                )
                counts[-1] += len(ngrams)
        yield pa.record_batch(
            {"seed": np.flatnonzero(counts), "seen": counts[counts > 0]}
        )

    def find_copies(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                yield from self._copies_in(batch[row_slice])

    def _copies_in(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = tokenize_alphanumeric(batch["text"])
        hashes = words.hashes()
        ngrams, ngram_offsets = hash_ngrams(hashes, words.offsets, self.seed_words)
        hit_indices, seeds = _find_known_ngrams(ngrams, self.seeds)
        hit_offsets = np.searchsorted(hit_indices, ngram_offsets)
        positions = (
            hit_indices
            + (words.offsets - ngram_offsets)[offsets_to_parent_indices(hit_offsets)]
        )
        fan_out = np.diff(self.seed_offsets)[seeds]
        for doc_slice in split_by_size(
            np.diff(lengths_to_offsets(fan_out)[hit_offsets]), _MAX_HITS
        ):
            hit_slice = slice(hit_offsets[doc_slice.start], hit_offsets[doc_slice.stop])
            items = self.seed_items[
                concat_ranges(self.seed_offsets[seeds[hit_slice]], fan_out[hit_slice])
            ]
            passages = self._passages(
                items,
                np.repeat(positions[hit_slice], fan_out[hit_slice]),
                words.offsets,
            )
            for passage_slice in split_by_size(passages[:, 3], _MAX_COLUMNS):
                yield self._aligned(
                    passages[passage_slice], batch["doc_id"], hashes, words.offsets
                )

    def _passages(
        self, items: np.ndarray, positions: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return an (item, document, start, length) window around each dense cluster of seed hits, longest item first."""
        items, positions = np.divmod(
            np.sort(items * _SCORE_UNIT + positions), _SCORE_UNIT
        )
        doc_indices = np.searchsorted(offsets, positions, "right") - 1
        pair_keys = items * _SCORE_UNIT + doc_indices
        max_span = (2 * self.lengths - self.needed_scores)[items]
        last_hit = np.minimum(
            np.arange(len(items)) + self.needed_seeds[items] - 1, len(items)
        )
        is_dense = (np.append(pair_keys, -1)[last_hit] == pair_keys) & (
            np.append(positions, 0)[last_hit] - positions < max_span
        )
        starts = np.maximum(positions - max_span, offsets[doc_indices])[is_dense]
        stops = np.minimum(positions + max_span, offsets[doc_indices + 1])[is_dense]
        is_start = flag_changes(pair_keys[is_dense]) | (starts > np.roll(stops, 1))
        sizes = stops[np.roll(is_start, -1)] - starts[is_start]
        columns = [
            items[is_dense][is_start],
            doc_indices[is_dense][is_start],
            starts[is_start],
            sizes,
        ]
        return np.column_stack(columns)[
            np.argsort(-self.lengths[columns[0]], kind="stable")
        ]

    def _aligned(
        self,
        passages: np.ndarray,
        doc_ids: pa.Array,
        hashes: np.ndarray,
        offsets: np.ndarray,
    ):
        items, doc_indices, starts, sizes = passages.T
        lengths = self.lengths[items]
        scores, first_positions, last_positions = smith_waterman(
            self.words,
            self.starts[items],
            lengths,
            hashes[concat_ranges(starts, sizes)],
            lengths_to_offsets(sizes),
        )
        alignments = {
            "doc_id": doc_ids.take(doc_indices),
            "item_id": self.item_ids.take(items),
            "score": scores,
            "similarity": scores / lengths,
            "first_word": starts - offsets[doc_indices] + first_positions,
            "last_word": starts - offsets[doc_indices] + last_positions,
        }
        return pa.record_batch(alignments).filter(scores >= self.needed_scores[items])


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the deduplicated items in blocks that exceed ``block_bytes`` by at most one item."""
    items = benchmark.select(
        col("item_id").cast("long"), sanitize_text("text").alias("text")
    ).distinct()
    item_bytes = octet_length("text") + 8
    n_blocks = (items.agg(F.sum(item_bytes)).first()[0] or 0) // block_bytes + 1
    if n_blocks == 1:
        yield items.toArrow()
        return
    with_offsets = partition_ordered_groups(
        items.withColumn("all", lit(0)), ["all"], ["item_id", "text"]
    ).with_earlier(before=total(item_bytes))
    for block in range(n_blocks):
        yield with_offsets.rows.where(
            floor(col("before") / block_bytes) == block
        ).toArrow()


def _search_block(
    texts: DataFrame, strictness: MatchThresholds, items: pa.Table
) -> DataFrame:
    lengths = tokenize_alphanumeric(items["text"].combine_chunks()).counts
    is_short = (lengths > 0) & (lengths < strictness.least)
    if not is_short.any():
        return _search(texts, _BenchmarkBlock(items, strictness))
    phrase_matches = _search(
        texts,
        _BenchmarkBlock(items.filter(is_short), replace(strictness, seed_words=1)),
        phrases=True,
    )
    return phrase_matches.unionByName(
        _search(texts, _BenchmarkBlock(items.filter(~is_short), strictness))
    )


def _search(
    texts: DataFrame, block: _BenchmarkBlock, phrases: bool = False
) -> DataFrame:
    partial_counts = texts.select("text").mapInArrow(
        block.count_seeds, "seed long, seen long"
    )
    totals = partial_counts.groupBy("seed").agg(F.sum("seen").alias("seen")).toArrow()
    counts = np.bincount(
        totals["seed"].to_numpy(), totals["seen"].to_numpy(), len(block.seeds) + 1
    )
    if phrases:
        block.set_aside_chance_phrases(counts[:-1], int(counts[-1]))
    block.keep_rare_seeds(counts[:-1])
    return materialize(
        texts.mapInArrow(block.find_copies, f"doc_id long, {_MATCH_COLUMNS}")
    )


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    strictness: MatchThresholds = MatchThresholds(),
    block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Find all passages in the documents (``doc_id``, ``text``) that match a benchmark item (``item_id``, ``text``).

    Each row has both ids, the alignment ``score``, the ``similarity`` (score divided by the item's word count),
    and the zero-based ``first_word`` and ``last_word`` of the match in the document. Nearby matches of the
    same item produce one row: the highest-scoring, with ties broken by earliest position. Null and empty
    texts never match, and null ids are preserved. Benchmark items are deduplicated; documents are not.

    A short item that is expected to recur in this corpus by chance, such as "of the", is excluded and logged
    in a warning. Any other short item is matched wherever it occurs, regardless of frequency.

    Documents are never shuffled. The benchmark is sent to the tasks in blocks of ``block_bytes``, and each
    block requires two corpus scans: one to count its n-grams, and one to seed and align. A block with short
    items requires two additional scans.
    """
    texts = documents.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    search = partial(_search_block, texts, strictness)
    return reduce(
        DataFrame.unionByName, map(search, _split_benchmark(benchmark, block_bytes))
    )


def build_contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    strictness: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and its most similar match (nulls if there is none).

    Ties are broken by the smallest item id. Rows with the same id, including null, get the same result.
    """
    matches = find_benchmark_matches(documents, benchmark, strictness)
    match_cols = matches.columns[1:]
    sort_key = struct(-col("similarity"), "item_id", "first_word", "last_word")
    best_matches = matches.groupBy(array("doc_id").alias("key")).agg(
        min_by(struct(*match_cols), sort_key).alias("copy")
    )
    ids = documents.select(col("doc_id").cast("long")).withColumn(
        "key", array("doc_id")
    )
    joined = lookup_join(ids, best_matches, ["key"], "left")
    return joined.select(
        "doc_id", col("copy").isNotNull().alias("contaminated"), "copy.*"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    strictness: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Drop rows whose id has a benchmark match, keeping all columns. Rows with a null id are keyed by text hash."""
    join_key = coalesce(documents["doc_id"].cast("long"), xxhash64(documents["text"]))
    matches = find_benchmark_matches(
        documents.select(join_key.alias("doc_id"), "text"), benchmark, strictness
    )
    return join_by_id(
        documents, matches.select("doc_id").distinct(), "left_anti", join_key
    )
