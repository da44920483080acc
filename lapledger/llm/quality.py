"""Document quality classifier using gradient-boosted trees on character, word and line statistics.

Features are computed on the executors, including during training, so the driver collects only a bounded matrix.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from lapledger.llm.boosting import Boosting, Forest
from lapledger.llm.frames import sample_by_hash, resolve_labels, with_texts
from lapledger.llm.ragged import (
    flag_changes,
    offsets_to_parent_indices,
    sum_lists,
    to_lists,
)
from lapledger.llm.texts import (
    TextBuffer,
    WordSpans,
    hash_ngrams,
    tokenize_whitespace,
    map_text_column,
)

# Each entry defines one feature: the fraction of a text's bytes that belong to the given set.
_BYTE_SHARES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "blanks": string.whitespace.encode(),
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "separators": b"|/\\_=~",
    "symbols": b"#$%&*+@^",
    "brackets": b"()<>[]{}",
    "beyond_ascii": bytes(range(128, 256)),
}

STATISTICS = (
    *_BYTE_SHARES,
    "byte_entropy",
    "words",
    "word_length",
    "short_words",
    "long_words",
    "stutter",
    "repeated_words",
    "commonest_word",
    "repeated_trigrams",
    "commonest_trigram",
    "words_per_line",
    "repeated_lines",
)


def _compute_repetition_ratios(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fractions of items that duplicate any earlier item and the most frequent item."""
    keys = np.sort(
        offsets_to_parent_indices(offsets) << 44
        | (hashes >> np.uint64(20)).view(np.int64)
    )
    run_starts = np.flatnonzero(flag_changes(keys))
    text_indices = keys[run_starts] >> 44
    repeats = np.diff(run_starts, append=len(keys)) - 1
    max_repeats = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(max_repeats, text_indices, repeats)
    item_counts = np.maximum(np.diff(offsets), 1)
    return (
        np.bincount(text_indices, repeats, len(item_counts)) / item_counts,
        max_repeats / item_counts,
    )


def compute_document_statistics(strings: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and one column per ``STATISTICS`` entry. Empty texts get zeros."""
    texts = TextBuffer.of(strings)
    byte_counts = np.bincount(
        offsets_to_parent_indices(texts.offsets) << 8 | texts.data,
        minlength=256 * len(strings),
    )
    byte_freqs = (
        byte_counts.reshape(-1, 256) / np.maximum(np.diff(texts.offsets), 1)[:, None]
    )
    features = {
        name: byte_freqs[:, list(members)].sum(axis=1)
        for name, members in _BYTE_SHARES.items()
    }
    features["byte_entropy"] = -(
        byte_freqs * np.log2(np.where(byte_freqs > 0, byte_freqs, 1))
    ).sum(axis=1)

    words = tokenize_whitespace(texts)
    hashes = words.hashes()
    per_word = {
        "word_length": words.lengths,
        "short_words": words.lengths <= 3,
        "long_words": words.lengths >= 15,
        "stutter": ~(flag_changes(hashes) | flag_changes(words.owners())),
    }
    features |= {
        name: sum_lists(values, words.offsets) / np.maximum(words.counts, 1)
        for name, values in per_word.items()
    }
    features["words"] = words.counts
    features["repeated_words"], features["commonest_word"] = _compute_repetition_ratios(
        hashes, words.offsets
    )
    features["repeated_trigrams"], features["commonest_trigram"] = (
        _compute_repetition_ratios(*hash_ngrams(hashes, words.offsets, 3))
    )

    lines = WordSpans.where(texts, texts.data != ord("\n"))
    features["words_per_line"] = words.counts / np.maximum(lines.counts, 1)
    features["repeated_lines"], _ = _compute_repetition_ratios(
        lines.hashes(), lines.offsets
    )
    return np.column_stack([features[name] for name in STATISTICS])


def _compute_statistics_lists(strings: pa.Array) -> pa.Array:
    return to_lists(
        compute_document_statistics(strings).ravel(),
        np.arange(len(strings) + 1) * len(STATISTICS),
    )


@dataclass(frozen=True)
class QualityModel:
    forest: Forest

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for the full text.

        Null is treated as empty, and identical texts get identical scores.
        """
        return map_text_column(text, self._score, "double")

    def _score(self, strings: pa.Array) -> pa.Array:
        return pa.array(self.forest.probabilities(compute_document_statistics(strings)))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    boosting: Boosting = Boosting(),
) -> QualityModel:
    """Fit a classifier to ``labels`` (``doc_id``, ``label``) on the ``text`` of up to ``max_rows`` labelled documents.

    Null labels and labels with a null or unmatched id are ignored, and labels are deduplicated by id.
    With no labels, every text scores 0.5; with a single class, every text is assigned that class.
    """
    sample = with_texts(
        sample_by_hash(resolve_labels(documents, labels), max_rows), documents
    )
    statistics = map_text_column("text", _compute_statistics_lists, "array<double>")
    table = (
        sample.select("doc_id", "label", statistics.alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        table["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    return QualityModel(boosting.fit(features, table["label"].to_numpy()))
