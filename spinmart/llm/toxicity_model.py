"""Training and scoring for a support vector machine (SVM) that detects toxic sentences.

The kernel between two sentences is the sum of the string kernel over their words, and the Nyström
landmarks are single-word sentences. A sentence's margin is therefore the bias plus one term per
word, which is computed once for each distinct word.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa

from spinmart.llm.arrays import (
    flatten,
    sizes_to_offsets,
    concat_ranges,
    mix64,
    to_binary_array,
)
from spinmart.llm.sentences import MAX_WORD_LENGTH, Sentences, split_sentences
from spinmart.llm.string_kernel import LandmarkIndex, to_padded_code_points, fit_svm

_NUM_REFITS = 3
_SENTENCES_PER_CLASS = 3000
_VARIANTS_PER_POSITION = 2
_WORDS_AT_ONCE, _SENTENCES_AT_ONCE = 10_000, 500
# A word is initially flagged if a character n-gram of this length has this lift in toxic texts.
_CLUE_LENGTH, _TELLING_RATIO = 5, 4
# A sentence adds to its text's toxicity by the square root of its margin in excess of this value.
_MIN_MARGIN = -0.25


@dataclass(frozen=True)
class ToxicityModel:
    """An SVM with a logistic calibration from sentence margins and text length to a probability."""

    landmarks: LandmarkIndex
    coefficients: np.ndarray
    bias: float
    curve: np.ndarray

    def word_margins(self, words: pa.Array) -> np.ndarray:
        """Return each word's contribution to the margin of its sentence."""
        return self.landmarks.project(words, self.coefficients)

    def score(
        self, texts: pa.Array, word_margins: Callable[[pa.Array], np.ndarray]
    ) -> np.ndarray:
        """Return the probability that each text is toxic; ``word_margins`` may cache results."""
        sentences = split_sentences(texts)
        margins = _sum_by_sentence(word_margins(sentences.words), sentences) + self.bias
        has_words = np.bincount(sentences.texts, minlength=len(texts)) > 0
        return (
            _logistic(
                (
                    _build_calibration_features(margins, sentences, len(texts))
                    * self.curve
                ).sum(1)
            )
            * has_words
        )


class Scorer:
    """Scores texts with a model, storing word margins in a fixed-size, direct-mapped cache.

    Words are keyed by their 64-bit hash. On a slot collision the existing entry is evicted and
    recomputed when next needed, so ``cache_size`` affects only performance.
    """

    def __init__(self, model: ToxicityModel, cache_size: int = 1 << 21):
        self._model = model
        self._slots = cache_size

    def __call__(self, texts: pa.Array) -> np.ndarray:
        return self._model.score(texts, self._word_margins)

    @cached_property
    def _table(self) -> tuple[np.ndarray, np.ndarray]:
        """The cache arrays, allocated lazily to keep them out of the broadcast."""
        return np.zeros(self._slots, np.uint64), np.zeros(self._slots, np.float32)

    def _word_margins(self, words: pa.Array) -> np.ndarray:
        cached_hashes, cached_margins = self._table
        hashes = _hash_words(words)
        slots = (hashes % self._slots).astype(np.intp)
        margins = cached_margins[slots].astype(np.float64)
        misses = np.flatnonzero(cached_hashes[slots] != hashes)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        margins[misses] = self._model.word_margins(words.take(unique_misses))[inverse]

        cached_hashes[slots[unique_misses]] = hashes[unique_misses]
        inserted = unique_misses[
            cached_hashes[slots[unique_misses]] == hashes[unique_misses]
        ]
        cached_margins[slots[inserted]] = margins[inserted]
        return margins


def fit_sample(
    texts: pa.Array, toxic: np.ndarray, num_landmarks: int, cost: float
) -> ToxicityModel:
    """Fit a model to labeled texts, each either a sentence or a whole document.

    Every sentence of a clean text is a negative, and a toxic text has at least one positive.
    Positives are selected by word lift initially, and by highest margin in later iterations. See
    Andrews et al., "Support Vector Machines for Multiple-Instance Learning", 2002.
    """
    sample = _TrainingSample(texts, toxic)
    if sample.in_toxic_text.all() or not sample.in_toxic_text.any():
        log_odds = np.log((toxic.sum() + 0.5) / ((~toxic).sum() + 0.5))
        empty_index = LandmarkIndex(sample.vocabulary[:0])
        return ToxicityModel(
            empty_index, np.zeros(0, np.float32), -1.0, np.array([log_odds, 0, 0])
        )

    rng = np.random.default_rng(0)
    word_scores = sample.suspicions()
    margins = np.maximum.reduceat(
        word_scores[sample.words], sample.sentences.starts[:-1]
    )
    clean_indices = np.flatnonzero(~sample.in_toxic_text & sample.is_first)
    negatives = rng.permutation(clean_indices)[:_SENTENCES_PER_CLASS]
    flagged = sample.in_toxic_text & (margins >= _TELLING_RATIO)
    for _ in range(_NUM_REFITS):
        positives = np.flatnonzero(sample.witnesses(margins) | flagged)
        positives = rng.permutation(np.unique(sample.firsts[positives]))[
            :_SENTENCES_PER_CLASS
        ]
        hard_negatives = clean_indices[
            np.argsort(-margins[clean_indices], kind="stable")[
                : _SENTENCES_PER_CLASS // 3
            ]
        ]
        negatives = np.union1d(negatives, hard_negatives)

        toxic_words, counts = _rank_by_frequency(
            sample.strongest_words(positives, word_scores)
        )
        hard_negative_words, _ = _rank_by_frequency(
            sample.strongest_words(hard_negatives, word_scores)
        )
        candidates = dict.fromkeys(
            [*toxic_words[: num_landmarks - num_landmarks // 3], *hard_negative_words]
        )
        basis = LandmarkIndex(sample.vocabulary.take(list(candidates)[:num_landmarks]))

        # For robustness to obfuscation, add toxic words with an inserted letter to clean sentences.
        variants = _generate_insertion_variants(
            sample.vocabulary.take(toxic_words[counts > 2]), rng
        )
        negative_kernel = sample.kernel(basis, negatives)
        augmented_kernel = basis.kernel(variants) + rng.choice(
            negative_kernel, len(variants)
        )
        whitening = basis.whitening()
        features = (
            np.vstack(
                [sample.kernel(basis, positives), augmented_kernel, negative_kernel]
            )
            @ whitening
        )
        labels = np.repeat(
            [1.0, -1.0], [len(features) - len(negative_kernel), len(negative_kernel)]
        )
        weights, bias = fit_svm(features, labels, cost)

        coefficients = (whitening @ weights).astype(np.float32)
        word_scores = basis.project(sample.vocabulary, coefficients)
        margins = _sum_by_sentence(word_scores[sample.words], sample.sentences) + bias
        flagged = sample.in_toxic_text & (margins > 0)
    calibration_weights = _fit_logistic_regression(
        _build_calibration_features(margins, sample.sentences, len(texts)), toxic
    )
    return ToxicityModel(basis, coefficients, bias, calibration_weights)


class _TrainingSample:
    """The sentences of the labeled texts, with words encoded as indices into ``vocabulary``."""

    def __init__(self, texts: pa.Array, toxic: np.ndarray):
        sentences = split_sentences(texts)
        encoded = sentences.words.dictionary_encode()
        self.sentences = replace(sentences, words=encoded)
        self.vocabulary = encoded.dictionary
        self.words = encoded.indices.to_numpy()
        self.sizes = np.diff(self.sentences.starts)
        self.in_toxic_text = toxic[self.sentences.texts]
        sentence_codes = (
            to_binary_array(self.words, self.sentences.starts)
            .dictionary_encode()
            .indices.to_numpy()
        )
        dedup_keys = 2 * sentence_codes + self.in_toxic_text
        _, first_indices, inverse = np.unique(
            dedup_keys, return_index=True, return_inverse=True
        )
        self.firsts = first_indices[inverse]
        self.is_first = self.firsts == np.arange(len(sentence_codes))

    def suspicions(self) -> np.ndarray:
        """Return each word's maximum lift in toxic texts, over the word itself and its n-grams."""
        toxic_counts, clean_counts = map(
            self._uses, (self.in_toxic_text, ~self.in_toxic_text)
        )
        batch_starts = range(0, len(self.vocabulary), _WORDS_AT_ONCE)
        batches = (
            _extract_word_features(
                self.vocabulary[start : start + _WORDS_AT_ONCE], start
            )
            for start in batch_starts
        )
        hashes, word_ids = map(np.concatenate, zip(*batches))
        feature_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
        feature_counts = (
            np.bincount(feature_ids, counts[word_ids])
            for counts in (toxic_counts, clean_counts)
        )
        lifts = _compute_smoothed_lift(
            *feature_counts, odds=toxic_counts.sum() / clean_counts.sum()
        )
        word_scores = np.zeros(len(self.vocabulary))
        np.maximum.at(word_scores, word_ids, lifts[feature_ids])
        return word_scores

    def witnesses(self, margins: np.ndarray) -> np.ndarray:
        """Return a mask of the sentences with the highest margin in each toxic text."""
        max_margins = np.full(self.sentences.texts.max() + 1, -np.inf)
        np.maximum.at(max_margins, self.sentences.texts, margins)
        return self.in_toxic_text & (margins == max_margins[self.sentences.texts])

    def strongest_words(
        self, sentence_ids: np.ndarray, word_scores: np.ndarray
    ) -> np.ndarray:
        """Return the id of the highest-scoring word in each given sentence."""
        return np.array(
            [
                words[word_scores[words].argmax()]
                for words in self._words_of(sentence_ids)
            ]
        )

    def kernel(self, basis: LandmarkIndex, sentence_ids: np.ndarray) -> np.ndarray:
        """Return the kernel matrix between the given sentences and the landmarks."""
        blocks = []
        for batch in np.array_split(
            sentence_ids, math.ceil(len(sentence_ids) / _SENTENCES_AT_ONCE)
        ):
            word_kernel = basis.kernel(
                self.vocabulary.take(np.concatenate(self._words_of(batch)))
            )
            blocks.append(
                np.add.reduceat(word_kernel, sizes_to_offsets(self.sizes[batch])[:-1])
            )
        return np.vstack(blocks)

    def _uses(self, sentence_mask: np.ndarray) -> np.ndarray:
        """Count each word once per distinct neighbor, so near-duplicates do not inflate counts."""
        words = self.words[np.repeat(sentence_mask, self.sizes)]
        vocab_size = np.int64(len(self.vocabulary))
        bigram_keys = (
            np.unique(words * vocab_size + np.roll(words, shift)) for shift in (1, -1)
        )
        return np.minimum(
            *(
                np.bincount(keys // vocab_size, minlength=vocab_size)
                for keys in bigram_keys
            )
        )

    def _words_of(self, sentence_ids: np.ndarray) -> list[np.ndarray]:
        words = self.words[
            concat_ranges(self.sentences.starts[sentence_ids], self.sizes[sentence_ids])
        ]
        return np.split(words, sizes_to_offsets(self.sizes[sentence_ids])[1:-1])


def _hash_words(words: pa.Array) -> np.ndarray:
    """Compute a multilinear hash of each word, with a separate factor per character position."""
    code_points, offsets = flatten(words, np.uint32)
    factors = mix64(np.arange(1, MAX_WORD_LENGTH + 1)) | np.uint64(1)
    positions = np.arange(len(code_points)) - np.repeat(offsets[:-1], np.diff(offsets))
    return mix64(np.add.reduceat(factors[positions] * code_points, offsets[:-1]))


def _extract_word_features(
    words: pa.Array, start_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return keys for whole words and character n-grams, with word ids offset by ``start_id``."""
    characters, local_ids = to_padded_code_points(words)
    count = max(len(local_ids) - _CLUE_LENGTH + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for position in range(_CLUE_LENGTH):
        hashes = mix64(hashes ^ characters[position : position + count])
    within_word = local_ids[:count] == local_ids[_CLUE_LENGTH - 1 :]
    word_ids = (
        np.concatenate([np.arange(len(words)), local_ids[:count][within_word]])
        + start_id
    )
    return np.append(
        word_ids[: len(words)], hashes[within_word].view(np.int64)
    ), word_ids.astype(np.int32)


def _compute_smoothed_lift(
    toxic: np.ndarray, clean: np.ndarray, odds: float
) -> np.ndarray:
    """Return the smoothed ratio of observed to expected toxic counts.

    Ratios that could arise by chance, given the number of features tested, are shrunk toward zero.
    """
    totals = toxic + clean
    toxic_rate = odds / (1 + odds)
    log_likelihood_ratio = sum(
        count * np.log(np.maximum(count, 1) / (totals * probability))
        for count, probability in ((toxic, toxic_rate), (clean, 1 - toxic_rate))
    )
    return (
        toxic
        / (clean * odds + 2)
        * np.minimum(log_likelihood_ratio / np.log(len(totals) + 1), 1) ** 2
    )


def _sum_by_sentence(values: np.ndarray, sentences: Sentences) -> np.ndarray:
    return np.add.reduceat(values, sentences.starts[:-1])


def _rank_by_frequency(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique_words, first_indices, counts = np.unique(
        words, return_index=True, return_counts=True
    )
    order = np.lexsort((first_indices, -counts))
    return unique_words[order], counts[order]


def _generate_insertion_variants(words: pa.Array, rng: np.random.Generator) -> pa.Array:
    variants = []
    for word in (encoded.decode("utf-32-le") for encoded in words.to_pylist()):
        for position in [*range(1, len(word))] * _VARIANTS_PER_POSITION:
            letter = chr(rng.integers(ord("a"), ord("z") + 1))
            variants.append(
                (word[:position] + letter + word[position:]).encode("utf-32-le")
            )
    return pa.array(variants, pa.large_binary())


def _build_calibration_features(
    margins: np.ndarray, sentences: Sentences, num_texts: int
) -> np.ndarray:
    """Return an intercept, log-scaled toxicity weight and log-scaled sentence count per text."""
    weights = np.sqrt(np.maximum(margins - _MIN_MARGIN, 0))
    total_weights = np.bincount(sentences.texts, weights, num_texts)
    sentence_counts = np.bincount(sentences.texts, minlength=num_texts)
    return np.column_stack(
        [np.ones(num_texts), np.log1p(total_weights), np.log1p(sentence_counts / 32)]
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_logistic_regression(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Fit a ridge logistic regression, bounding the Hessian so that every step reduces the loss."""
    penalty = 0.02
    inverse_hessian = np.linalg.inv(
        features.T @ features / 4 + penalty * np.eye(features.shape[1])
    )
    weights = np.zeros(features.shape[1])
    while True:
        step = inverse_hessian @ (
            features.T @ (toxic - _logistic(features @ weights)) - penalty * weights
        )
        weights += step
        if np.abs(step).max() < 1e-6:
            return weights
