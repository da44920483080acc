"""A toxicity classifier that scores overlapping word windows with a recurrent network and takes the maximum.

Each word is represented by two concatenated embeddings: a word embedding, and the sum of its prefix and
suffix character n-gram embeddings, which generalises to inflections not seen in training.

Labels are document-level, so training uses multiple-instance learning: each step scores the windows of a
mini-batch of documents and backpropagates through each document's top-scoring window. For very long
documents, a step scores a random range of windows plus the previous top-scoring window.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from lapledger.llm.boosting import sigmoid
from lapledger.llm.frames import sample_by_hash, resolve_labels, with_texts
from lapledger.llm.gru import Adam, ForwardPass, Weights, init_weights
from lapledger.llm.ragged import (
    flag_changes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from lapledger.llm.texts import (
    hash_spans,
    tokenize_alphanumeric,
    sanitize_text,
    map_text_column,
)
from lapledger.scratch import materialize

# Lengths in bytes of a word's prefix and suffix n-grams.
_PREFIX_LENGTHS = (3, 4, 5, 6, 7, 8)
_SUFFIX_LENGTHS = (4, 6)
_NGRAM_SCALE = len(_PREFIX_LENGTHS + _SUFFIX_LENGTHS) ** -0.5

_WINDOW_BATCH_SIZE = 256


@dataclass(frozen=True)
class NetworkSettings:
    """Model and training hyperparameters. Windows of ``window`` words start every ``stride`` words."""

    window: int = 64
    stride: int = 48
    vocabulary: int = 20_000
    embedding: int = 6
    hidden: int = 12
    steps: int = 250
    documents_per_step: int = 24
    windows_per_step: int = 96
    learning_rate: float = 0.02
    embedding_rate: float = 1.0
    dropout: float = 0.15
    seed: int = 0


class _WindowedTexts:
    """Dictionary-encoded words split into sliding windows. ``features`` has one row of hashes per distinct word."""

    def __init__(self, strings: pa.Array, settings: NetworkSettings) -> None:
        words = tokenize_alphanumeric(strings)
        encoded = pa.array(words.hashes()).dictionary_encode()
        self.words = encoded.indices.to_numpy()
        self.word_offsets = words.offsets
        occurrences = np.empty(len(encoded.dictionary), np.int64)
        occurrences[self.words] = np.arange(len(self.words))
        starts = words.starts[occurrences]
        lengths = words.lengths[occurrences]
        self.features = np.zeros(
            (len(occurrences), 1 + len(_PREFIX_LENGTHS + _SUFFIX_LENGTHS)), np.uint64
        )
        self.features[:, 0] = encoded.dictionary.to_numpy()
        for slot, size in enumerate(_PREFIX_LENGTHS + _SUFFIX_LENGTHS, 1):
            rows = np.flatnonzero(lengths >= size)
            ngram_starts = (
                starts[rows]
                if slot <= len(_PREFIX_LENGTHS)
                else starts[rows] + lengths[rows] - size
            )
            self.features[rows, slot] = (
                hash_spans(words.raw, ngram_starts, np.full(len(rows), size)) + slot
            )

        self._window = settings.window
        max_starts = np.maximum(words.counts - settings.window, 0)
        window_counts = np.where(
            words.counts > 0, -(-max_starts // settings.stride) + 1, 0
        )
        self.window_offsets = lengths_to_offsets(window_counts)
        parents = offsets_to_parent_indices(self.window_offsets)
        self._starts = words.offsets[parents] + np.minimum(
            concat_ranges(0, window_counts) * settings.stride, max_starts[parents]
        )
        self._ends = words.offsets[parents + 1]

    def windows(self, window_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word ids of these windows, shaped (time step, window), and a mask that is false for padding."""
        positions = self._starts[window_ids] + np.arange(self._window)[:, None]
        return (
            self.words.take(positions, mode="clip"),
            positions < self._ends[window_ids],
        )

    def stretches(
        self, text_ids: np.ndarray, limit: int, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return up to ``limit`` window ids per text, cycling from a random start, and their parent indices."""
        counts = np.diff(self.window_offsets)[text_ids]
        sizes = np.minimum(counts, limit)
        parents = offsets_to_parent_indices(lengths_to_offsets(sizes))
        return (
            self.window_offsets[text_ids][parents]
            + concat_ranges(rng.integers(counts), sizes) % counts[parents],
            parents,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity model. ``embeddings`` has a row per ``vocabulary`` hash, plus a final zero row for unknown hashes."""

    settings: NetworkSettings
    vocabulary: np.ndarray
    embeddings: np.ndarray
    weights: Weights

    def score(self, text: Column | str) -> Column:
        """Return the maximum probability of label 1 over the text's windows, or 0 if it is null or has no words."""
        return map_text_column(text, self._score, "double")

    def _score(self, strings: pa.Array) -> pa.Array:
        texts = _WindowedTexts(strings, self.settings)
        vectors = self._word_vectors(self._entries(texts))
        all_windows = np.arange(texts.window_offsets[-1])
        logits = self._window_logits(
            texts, all_windows, lambda words: vectors.take(words, 0)
        )
        max_logits = np.full(len(strings), -np.inf)
        np.maximum.at(
            max_logits, offsets_to_parent_indices(texts.window_offsets), logits
        )
        return pa.array(sigmoid(max_logits))

    def _entries(self, texts: _WindowedTexts) -> np.ndarray:
        vocab_ids = pc.index_in(
            pa.array(texts.features.ravel()), pa.array(self.vocabulary)
        )
        return (
            vocab_ids.fill_null(len(self.vocabulary))
            .to_numpy()
            .reshape(texts.features.shape)
        )

    def _word_vectors(self, vocab_ids: np.ndarray) -> np.ndarray:
        parts = [
            self.embeddings.take(vocab_ids[..., slot], axis=0)
            for slot in range(vocab_ids.shape[-1])
        ]
        return np.concatenate([parts[0], sum(parts[1:]) * _NGRAM_SCALE], axis=-1)

    def _run(
        self, vectors: np.ndarray, mask: np.ndarray, for_training: bool = False
    ) -> ForwardPass:
        return ForwardPass(
            self.weights,
            np.ascontiguousarray(vectors.mT) * mask[:, None],
            mask,
            for_training,
        )

    def _window_logits(
        self, texts: _WindowedTexts, window_ids: np.ndarray, embed: Callable
    ) -> np.ndarray:
        logits = np.empty(len(window_ids))
        for start in range(0, len(window_ids), _WINDOW_BATCH_SIZE):
            words, mask = texts.windows(window_ids[start : start + _WINDOW_BATCH_SIZE])
            logits[start : start + _WINDOW_BATCH_SIZE] = self._run(
                embed(words), mask
            ).logits
        return logits

    def _train(
        self,
        texts: _WindowedTexts,
        docs_by_class: list[np.ndarray],
        rng: np.random.Generator,
    ) -> None:
        """Fit the weights and embeddings in place on balanced mini-batches of clean and toxic documents."""
        settings = self.settings
        vocab_ids = self._entries(texts)
        optimisers = {name: Adam(values) for name, values in self.weights.items()}
        labels = np.repeat([0, 1], settings.documents_per_step // 2)
        top_windows = texts.window_offsets[:-1].copy()
        for step in range(settings.steps):
            batch = np.concatenate(
                [
                    rng.choice(class_docs, len(labels) // 2)
                    for class_docs in docs_by_class
                ]
            )
            sampled, parents = texts.stretches(batch, settings.windows_per_step, rng)
            candidates = np.append(sampled, top_windows[batch])
            parents = np.append(parents, np.arange(len(batch)))
            logits = self._window_logits(
                texts,
                candidates,
                lambda words: self._word_vectors(vocab_ids.take(words, 0)),
            )
            sort_order = np.lexsort((-logits, parents))
            top_windows[batch] = candidates[sort_order][
                flag_changes(parents[sort_order])
            ]

            words, mask = texts.windows(top_windows[batch])
            # Feature dropout on toxic windows trains the model to recognise a word from a subset of its features.
            input_ids = vocab_ids[words]
            input_ids[
                rng.random(input_ids.shape) < settings.dropout * labels[:, None]
            ] = len(self.vocabulary)
            forward = self._run(self._word_vectors(input_ids), mask, for_training=True)
            grads, d_inputs = forward.gradients(
                ((sigmoid(forward.logits) - labels) / len(labels)).astype(np.float32)
            )
            lr_scale = min(1, 2 * (1 - step / settings.steps))
            for name, optimiser in optimisers.items():
                optimiser.step(grads[name], lr_scale * settings.learning_rate)
            self._move_embeddings(
                input_ids[mask],
                d_inputs.mT[mask] * (lr_scale * settings.embedding_rate),
            )

    def _move_embeddings(self, vocab_ids: np.ndarray, updates: np.ndarray) -> None:
        """Apply a plain SGD update. This keeps rare features near zero; an adaptive optimiser would overfit them."""
        word_updates, ngram_updates = np.split(updates, 2, axis=1)
        np.subtract.at(self.embeddings, vocab_ids[:, 0], word_updates)
        np.subtract.at(
            self.embeddings, vocab_ids[:, 1:], ngram_updates[:, None] * _NGRAM_SCALE
        )
        self.embeddings[-1] = 0


def _select_vocabulary(
    texts: _WindowedTexts, labels: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select up to ``size`` features to embed, and return their hashes and toxicity association scores.

    The score is a lower confidence bound on the log ratio of toxic to clean document frequency, clipped at 0.
    """
    keys = np.sort(
        texts.words.astype(np.int64) * len(labels)
        + offsets_to_parent_indices(texts.word_offsets)
    )
    words, documents = np.divmod(keys[flag_changes(keys)], max(len(labels), 1))
    exposure = (labels[documents].sum() + 1) / ((1 - labels[documents]).sum() + 1)
    candidates = []
    for slot_hashes in texts.features.T:
        hashes, inverse = np.unique(slot_hashes, return_inverse=True)
        keys = np.sort(inverse[words] * len(labels) + documents)
        features, doc_ids = np.divmod(keys[flag_changes(keys)], max(len(labels), 1))
        total = np.bincount(features, minlength=len(hashes))
        toxic = np.bincount(features, labels[doc_ids], len(hashes))
        eligible = (total >= 3) & (hashes != 0)
        candidates.append(
            (
                hashes[eligible],
                toxic[eligible] + 0.5,
                (total - toxic)[eligible] + 0.5 / min(exposure, 1),
            )
        )
    hashes, toxic, clean = map(np.concatenate, zip(*candidates))
    scores = np.maximum(
        np.log(toxic / clean / exposure) - 1.5 * np.sqrt(4 / toxic + 1 / (clean + 1)), 0
    )
    top_indices = np.lexsort((hashes, -(toxic + clean), -scores))[:size]
    return hashes[top_indices], scores[top_indices]


def train_network(
    strings: pa.Array, labels: np.ndarray, settings: NetworkSettings = NetworkSettings()
) -> ToxicityModel:
    """Fit the network on in-memory texts. Given one class, it always predicts that class; given none, class 0."""
    rng = np.random.default_rng(settings.seed)
    texts = _WindowedTexts(strings, settings)
    vocabulary, scores = _select_vocabulary(texts, labels, settings.vocabulary)
    # Initialise one dimension with the association scores to guide window selection in the first steps.
    embeddings = np.zeros((len(vocabulary) + 1, settings.embedding), np.float32)
    embeddings[:-1, 0] = scores
    weights = init_weights(2 * settings.embedding, settings.hidden, rng)
    model = ToxicityModel(settings, vocabulary, embeddings, weights)

    window_counts = np.diff(texts.window_offsets)
    docs_by_class = [
        np.flatnonzero((labels == label) & (window_counts > 0)) for label in (0, 1)
    ]
    if all(map(len, docs_by_class)):
        model._train(texts, docs_by_class, rng)
    else:
        weights["bias"] += 5 if len(docs_by_class[1]) else -5
    return model


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 6_000,
    max_bytes: int = 12 * 2**20,
    settings: NetworkSettings = NetworkSettings(),
) -> ToxicityModel:
    """Fit a model to ``labels`` (``doc_id``, ``label``) using a sample of untruncated labelled texts.

    The sample is capped at ``max_rows`` documents and ``max_bytes`` of text, split evenly between the classes.
    Null labels and labels with a null or unmatched id are ignored. Ids and texts are deduplicated.
    """
    labelled = resolve_labels(documents, labels)
    clean, toxic = (
        sample_by_hash(labelled.where(col("label") == label), max_rows // 2)
        for label in (0, 1)
    )
    texts = with_texts(clean.union(toxic), documents).groupBy(
        "label", sanitize_text("text").alias("text")
    )
    sample = materialize(texts.agg(F.min(xxhash64("doc_id")).alias("lot")))

    remaining_bytes = [max_bytes // 2] * 2
    selected_keys = []
    for sample_key, label, size in sorted(
        sample.select("lot", "label", octet_length("text")).take(max_rows)
    ):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_keys.append(sample_key)
    keys_df = documents.sparkSession.createDataFrame(
        pa.table({"lot": pa.array(selected_keys, pa.int64())})
    )
    table = sample.join(broadcast(keys_df), "lot", "left_semi").toArrow().sort_by("lot")
    return train_network(
        table["text"].combine_chunks(), table["label"].to_numpy(), settings
    )
