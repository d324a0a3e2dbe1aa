"""Classify a text by scoring its overlapping word windows with a recurrent network and taking the maximum.

Each word is represented by two embeddings: one for the word itself, and one summed from its character n-grams,
which generalises to other inflections and spellings. Labels apply to whole texts, so each training step
backpropagates through the highest-scoring window of each text.

The training set is small relative to its vocabulary. To limit overfitting, embeddings are only assigned to words
and n-grams that are significantly more frequent under label 1, plus the most common words for context.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tallyhouse.llm import recurrent
from tallyhouse.llm.words import (
    SortedHashIndex,
    Words,
    all_characters,
    counts_to_offsets,
    concat_ranges,
    make_range_hasher,
)

WINDOW_WORDS, STRIDE_WORDS = 32, 24
_NGRAM_LENGTHS = (4, 5, 6, 7)
_VECTOR, _HIDDEN = 8, 12
_WINDOW_BATCH_SIZE = 1024
_TEXTS_PER_STEP = 32
_NUM_COMMON_WORDS = 100
# Feature selection thresholds: minimum frequency ratio of label 1 to label 0, and minimum G statistic.
_LEAST_RATIO, _LEAST_EVIDENCE = 10.0, 15.0
_LEARNING_RATE = 0.01


class Model(NamedTuple):
    """Sorted word and n-gram vocabulary hashes, and a network with embeddings for each and for unknown tokens."""

    word_hashes: np.ndarray
    gram_hashes: np.ndarray
    network: recurrent.Network


class _Batch(NamedTuple):
    """Texts encoded as ``windows`` of batch-local word IDs. ``offsets`` gives the first window of each text.

    ``word_rows`` maps each word ID to its row in the embedding matrix, with a final entry for padding.
    ``gram_words`` and ``gram_rows`` pair word IDs with the embedding rows of their in-vocabulary n-grams.
    """

    windows: np.ndarray
    offsets: np.ndarray
    word_rows: np.ndarray
    gram_words: np.ndarray
    gram_rows: np.ndarray


def _split(texts: Sequence[str], char_mask: np.ndarray) -> Words:
    return Words([text.lower() for text in texts], char_mask)


def _grams(words: Words, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the position in ``word_indices`` and the hash of each character n-gram, with word boundaries marked."""
    hash_ranges = make_range_hasher(words.points * words.inside)
    starts = words.starts[word_indices] - 1
    lengths = (words.ends - words.starts)[word_indices] + 2
    positions, hashes = [], []
    for length in _NGRAM_LENGTHS:
        counts = np.maximum(lengths - length + 1, 0)
        gram_starts = concat_ranges(starts, counts)
        positions.append(np.repeat(np.arange(len(word_indices)), counts))
        hashes.append(hash_ranges(gram_starts, gram_starts + length))
    return np.concatenate(positions), np.concatenate(hashes)


class Classifier:
    """Scores texts with a model and computes gradients for training it."""

    def __init__(self, model: Model):
        self._network = model.network
        self._letters = np.char.isalnum(all_characters())
        self._words = SortedHashIndex(model.word_hashes)
        self._grams = SortedHashIndex(model.gram_hashes)

    def batch(self, texts: Sequence[str]) -> _Batch:
        """Encode texts as sliding windows that cover every word. A text without words becomes one window of padding."""
        words = _split(texts, self._letters)
        unique_hashes, word_ids = np.unique(words.hashes, return_inverse=True)
        unique_indices = np.empty(len(unique_hashes), np.int64)
        unique_indices[word_ids] = np.arange(len(word_ids))
        gram_words, gram_hashes = _grams(words, unique_indices)
        gram_rows = self._grams.find(gram_hashes)

        counts = (
            1
            + (np.maximum(words.counts - WINDOW_WORDS, 0) + STRIDE_WORDS - 1)
            // STRIDE_WORDS
        )
        starts = np.repeat(words.offsets[:-1], counts) + STRIDE_WORDS * concat_ranges(
            np.zeros_like(counts), counts
        )
        positions = starts + np.arange(WINDOW_WORDS)[:, None]
        positions[positions >= np.repeat(words.offsets[1:], counts)] = -1
        windows = np.append(word_ids, len(unique_hashes)).astype(np.int32)[positions]
        word_rows = np.append(self._words.find(unique_hashes), -1)
        in_vocab = gram_rows >= 0
        return _Batch(
            windows,
            counts_to_offsets(counts),
            word_rows,
            gram_words[in_vocab],
            gram_rows[in_vocab],
        )

    def _vectors(self, batch: _Batch) -> np.ndarray:
        subword_embeddings = np.zeros((len(batch.word_rows), _VECTOR), np.float32)
        np.add.at(
            subword_embeddings,
            batch.gram_words,
            self._network["grams"][batch.gram_rows],
        )
        return np.hstack(
            [self._network["words"][batch.word_rows], np.tanh(subword_embeddings)]
        )

    def _logits(self, batch: _Batch, embeddings: np.ndarray) -> np.ndarray:
        chunks = np.split(
            batch.windows,
            range(_WINDOW_BATCH_SIZE, batch.offsets[-1], _WINDOW_BATCH_SIZE),
            axis=1,
        )
        inputs = (embeddings.take(chunk, axis=0).swapaxes(1, 2) for chunk in chunks)
        return np.concatenate([recurrent.logits(self._network, x) for x in inputs])

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Return each text's maximum probability of label 1 across its windows."""
        batch = self.batch(texts)
        max_logits = np.maximum.reduceat(
            self._logits(batch, self._vectors(batch)), batch.offsets[:-1]
        )
        return recurrent.sigmoid(max_logits.astype(np.float64))

    def gradients(
        self, batch: _Batch, labels: np.ndarray, weights: np.ndarray
    ) -> recurrent.Network:
        """Compute the gradients of the weighted log loss of the text scores."""
        embeddings = self._vectors(batch)
        logits_per_text = np.split(self._logits(batch, embeddings), batch.offsets[1:-1])
        top_windows = batch.windows[
            :, batch.offsets[:-1] + [logits.argmax() for logits in logits_per_text]
        ]
        grads, input_grads = recurrent.gradients(
            self._network, embeddings[top_windows].swapaxes(1, 2), labels, weights
        )
        embedding_grads = np.zeros_like(embeddings)
        np.add.at(embedding_grads, top_windows, input_grads.swapaxes(1, 2))
        subword_grads = embedding_grads[:, _VECTOR:] * (
            1 - embeddings[:, _VECTOR:] ** 2
        )
        grads |= {
            name: np.zeros_like(self._network[name]) for name in ("words", "grams")
        }
        in_vocab_ids = np.flatnonzero(batch.word_rows >= 0)
        grads["words"][batch.word_rows[in_vocab_ids]] = embedding_grads[
            in_vocab_ids, :_VECTOR
        ]
        np.add.at(grads["grams"], batch.gram_rows, subword_grads[batch.gram_words])
        return grads


def _extract_features(
    texts: Sequence[str], char_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct words, and the hashes of their n-grams."""
    words = _split(texts, char_mask)
    _, unique_indices = np.unique(
        words.hashes + words.owners.astype(np.uint64), return_index=True
    )
    return words.hashes[unique_indices], _grams(words, unique_indices)[1]


def _split_into_minibatches(values: Sequence) -> list[Sequence]:
    """Split the values round-robin into minibatches of about ``_TEXTS_PER_STEP``."""
    num_batches = -(-len(values) // _TEXTS_PER_STEP)
    return [values[i::num_batches] for i in range(num_batches)]


def _count_features_by_label(
    texts: np.ndarray, labels: np.ndarray, char_mask: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the label 1 hashes and per-label counts, for words and n-grams. The last column counts all other hashes."""
    vocabs = [np.empty(0, np.uint64)] * 2
    for batch in _split_into_minibatches(texts[labels == 1]):
        merged = [
            np.sort(np.append(old, new))
            for old, new in zip(vocabs, _extract_features(batch, char_mask))
        ]
        vocabs = [
            np.append(vocab[:1], vocab[1:][vocab[1:] != vocab[:-1]]) for vocab in merged
        ]
    indexes = [SortedHashIndex(vocab) for vocab in vocabs]
    counts = [np.zeros((2, len(vocab) + 1)) for vocab in vocabs]
    for label in (0, 1):
        for batch in _split_into_minibatches(texts[labels == label]):
            for index, count, hashes in zip(
                indexes, counts, _extract_features(batch, char_mask)
            ):
                np.add.at(count[label], index.find(hashes), 1.0)
    return list(zip(vocabs, counts))


def _vocabulary(
    hashes: np.ndarray, counts: np.ndarray, num_common: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the vocabulary hashes and initialise their embeddings: 0 except for a first element that grows with G."""
    class_priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    counts = counts[:, :-1]
    g_statistic = 2 * (
        counts * np.log(np.maximum(counts, 1) / (class_priors * counts.sum(axis=0)))
    ).sum(axis=0)
    rates = counts / class_priors
    is_discriminative = (g_statistic >= _LEAST_EVIDENCE) & (
        rates[1] >= _LEAST_RATIO * rates[0]
    )
    is_selected = is_discriminative.copy()
    is_selected[np.argsort(-counts.sum(axis=0), kind="stable")[:num_common]] = True
    embeddings = np.zeros((is_selected.sum() + 1, _VECTOR))
    embeddings[:-1, 0] = np.log(
        np.where(is_discriminative, g_statistic / _LEAST_EVIDENCE, 1)
    )[is_selected]
    return hashes[is_selected], np.tanh(embeddings)


def fit(
    texts: Sequence[str],
    labels: Sequence[int],
    weights: Sequence[float],
    steps: int,
    seed: int,
) -> Model:
    """Train on labelled texts, dropping near-duplicates within each label.

    Unless both classes are present, training is skipped and the model always predicts the smoothed rate of label 1.
    """
    rng = np.random.default_rng(seed)
    char_mask = np.char.isalnum(all_characters())
    texts, labels, weights = (
        np.array(texts, object),
        np.array(labels, np.float32),
        np.array(weights, np.float32),
    )
    # Sorting by label before the round-robin split stratifies the minibatches.
    index_by_key = {
        (label, _split([text], char_mask).families()[0]): i
        for i, (text, label) in enumerate(zip(texts, labels))
    }
    train_indices = np.array(
        [index_by_key[key] for key in sorted(index_by_key)], np.int64
    )

    word_counts, gram_counts = _count_features_by_label(
        texts[train_indices], labels[train_indices], char_mask
    )
    network = recurrent.init_network(2 * _VECTOR, _HIDDEN, rng)
    word_hashes, network["words"] = _vocabulary(*word_counts, _NUM_COMMON_WORDS)
    gram_hashes, network["grams"] = _vocabulary(*gram_counts, 0)
    # Positive weights make discriminative words raise a window's score from step one, so training picks the right windows.
    for name in ("forward_input", "backward_input", "attention", "query", "output"):
        network[name] = np.abs(network[name])
    network["output_bias"] += np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 1))
    model = Model(
        word_hashes,
        gram_hashes,
        {name: values.astype(np.float32) for name, values in network.items()},
    )
    if len(set(labels)) < 2:
        model.network["output"][:] = 0
        return model

    classifier = Classifier(model)
    optimiser = recurrent.Adam(model.network)
    batches = [
        (classifier.batch(texts[rows]), labels[rows], weights[rows])
        for rows in _split_into_minibatches(train_indices)
    ]
    for step in range(steps):
        optimiser.step(
            classifier.gradients(*batches[step % len(batches)]),
            _LEARNING_RATE * (1 - step / steps),
        )
    return model
