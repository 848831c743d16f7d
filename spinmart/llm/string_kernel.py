"""A gap-weighted subsequence kernel for words, and a support vector machine (SVM) solver.

Two words are similar if they share subsequences of three characters, including word boundary
markers. A match decays with each skipped character, so an insertion reduces similarity without
eliminating it. See Lodhi et al., "Text Classification using String Kernels", 2002, and Williams and
Seeger, "Using the Nyström Method to Speed Up Kernel Machines", 2001.
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa

from spinmart.llm.arrays import flatten, sizes_to_offsets, concat_ranges, mix64

DECAY = 0.55
MAX_SKIPPED = 3
# The normalized kernel is raised to this power so that weak similarities do not accumulate.
DEGREE = 3

_WORD_BATCH_SIZE = 512
_GAP_BITS, _HASH_BITS, _PREFIX_BITS = 3, 48, 17


def to_padded_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of UTF-32 words with boundary markers, and each one's word index."""
    code_points, offsets = flatten(words, np.uint32)
    lengths = np.diff(offsets)
    word_ids = np.repeat(np.arange(len(lengths)), lengths + 2)
    characters = np.ones(len(word_ids), np.uint64)
    characters[concat_ranges(sizes_to_offsets(lengths + 2)[:-1] + 1, lengths)] = (
        code_points
    )
    return characters, word_ids


def _extract_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse (word index, subsequence hash, weight) features, L2-normalized per word."""
    characters, word_ids = to_padded_code_points(words)
    hash_mask = (1 << _HASH_BITS) - 1
    first, second, third = (
        (mix64(characters + np.uint64(position << 32)).view(np.int64) & hash_mask)
        << _GAP_BITS
        for position in range(3)
    )
    first |= word_ids << (_HASH_BITS + _GAP_BITS)
    subsequence_keys = []
    for middle, last in combinations(range(1, MAX_SKIPPED + 3), 2):
        count = max(len(word_ids) - last, 0)
        keys = first[:count] ^ second[middle : middle + count] ^ third[last:] | (
            last - 2
        )
        subsequence_keys.append(keys[word_ids[:count] == word_ids[last:]])
    keys = np.sort(np.concatenate(subsequence_keys))
    starts = np.flatnonzero(np.diff(keys >> _GAP_BITS, prepend=-1))
    decay_factors = DECAY ** np.arange(1 << _GAP_BITS)
    weights = np.add.reduceat(decay_factors[keys & ((1 << _GAP_BITS) - 1)], starts)
    keys = keys[starts] >> _GAP_BITS
    rows = keys >> _HASH_BITS
    return (
        rows,
        keys & hash_mask,
        weights / np.sqrt(np.bincount(rows, weights**2))[rows],
    )


class LandmarkIndex:
    """An inverted index from subsequences to landmark words, used to evaluate the kernel."""

    def __init__(self, words: pa.Array):
        self.words = words
        columns, hashes, weights = _extract_features(words)
        order = np.argsort(hashes)
        self._columns = columns[order]
        self._weights = weights[order]
        unique_hashes, self._counts = np.unique(hashes, return_counts=True)
        self._hashes = np.append(unique_hashes, 1 << _HASH_BITS)
        self._starts = sizes_to_offsets(self._counts)
        prefixes = np.arange(1 << _PREFIX_BITS) << (_HASH_BITS - _PREFIX_BITS)
        self._first_slots = np.searchsorted(unique_hashes, prefixes).astype(np.int32)

    def kernel(self, words: pa.Array) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        return np.concatenate(
            [np.zeros((0, len(self.words)), np.float32), *self._blocks(words)]
        )

    def project(self, words: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Return each word's weighted sum of kernel values without building the full matrix."""
        sums = ((block * coefficients).sum(axis=1) for block in self._blocks(words))
        return np.concatenate([np.zeros(0), *sums])

    def whitening(self) -> np.ndarray:
        """Return the Nyström map from kernel rows to features whose dot product is the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(self.words).astype(np.float64)
        )
        return eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
            eigenvalues[eigenvalues > 1e-4]
        )

    def _blocks(self, words: pa.Array) -> Iterator[np.ndarray]:
        num_landmarks = len(self.words)
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words[start : start + _WORD_BATCH_SIZE]
            rows, hashes, weights = _extract_features(batch)
            matched, slots = self._find(hashes)
            counts = self._counts[slots]
            postings = concat_ranges(self._starts[slots], counts)
            flat_indices = (
                np.repeat(rows[matched] * num_landmarks, counts)
                + self._columns[postings]
            )
            products = np.repeat(weights[matched], counts) * self._weights[postings]
            cosines = np.bincount(
                flat_indices, products, len(batch) * num_landmarks
            ).astype(np.float32)
            yield math.prod([cosines] * (DEGREE - 1), start=cosines).reshape(
                len(batch), num_landmarks
            )

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the hashes found in the index, and their index slots."""
        slots = self._first_slots[hashes >> (_HASH_BITS - _PREFIX_BITS)].astype(np.intp)
        pending = np.flatnonzero(self._hashes[slots] < hashes)
        while len(pending):
            slots[pending] += 1
            pending = pending[self._hashes[slots[pending]] < hashes[pending]]
        matched = np.flatnonzero(self._hashes[slots] == hashes)
        return matched, slots[matched]


def fit_svm(
    features: np.ndarray, labels: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with squared hinge loss by Newton's method and return (weights, bias)."""
    design_matrix = np.column_stack([features, np.ones(len(labels), features.dtype)])
    penalty = np.append(np.ones(features.shape[1]), 1e-3)

    def objective(weights: np.ndarray) -> float:
        slack = np.maximum(1 - labels * (design_matrix @ weights), 0)
        return penalty @ weights**2 + cost * slack @ slack

    weights = np.zeros(design_matrix.shape[1])
    while True:
        violates_margin = labels * (design_matrix @ weights) < 1
        support_vectors = design_matrix[violates_margin]
        hessian = support_vectors.T @ support_vectors + np.diag(penalty / cost)
        step = (
            np.linalg.solve(hessian, support_vectors.T @ labels[violates_margin])
            - weights
        )
        previous_loss = objective(weights)
        weights = min(
            (weights + step * step_size for step_size in (0, 1, 0.5, 0.2, 0.05)),
            key=objective,
        )
        if objective(weights) > previous_loss * (1 - 1e-4):
            return weights[:-1], float(weights[-1])
