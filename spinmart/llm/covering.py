"""Perfect binary codes whose codewords serve as anchor points for fingerprint matching.

Every word is within the covering radius of exactly one codeword. Two words at most ``distance``
bits apart are therefore each within radius plus distance of the other's nearest codeword. See
Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce", 2014.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from spinmart.llm.arrays import sizes_to_offsets, concat_ranges

MAX_FLIP_PATTERNS = 2_000_000
# Approximate cost of shuffling one fingerprint, measured in comparisons.
_SHUFFLE_COST = 500


@dataclass(frozen=True)
class PerfectCode:
    """A cyclic code of ``length`` bits with generator polynomial ``generator``."""

    length: int
    generator: int
    radius: int

    @property
    def check_bits(self) -> int:
        """The syndrome length in bits."""
        return self.generator.bit_length() - 1

    def ball_size(self, distance: int) -> int:
        """Return the number of words in a Hamming ball of radius ``self.radius + distance``."""
        return sum(
            math.comb(self.length, weight)
            for weight in range(self.radius + distance + 1)
        )

    def fold(self, fingerprints: np.ndarray) -> np.ndarray:
        """XOR-fold 64-bit fingerprints to the code length. Hamming distances never increase."""
        folded = np.zeros(len(fingerprints), np.uint64)
        for shift in range(0, 64, self.length):
            folded ^= fingerprints.astype(np.uint64) >> np.uint64(shift)
        return folded.astype(np.int64) & ((1 << self.length) - 1)

    def syndromes(self, words: np.ndarray) -> np.ndarray:
        """Return each word modulo the generator polynomial, which is zero for codewords."""
        remainders = words.copy()
        for bit in reversed(range(self.check_bits, self.length)):
            remainders ^= (remainders >> bit & 1) * (
                self.generator << (bit - self.check_bits)
            )
        return remainders


# The binary Golay code and two Hamming codes.
GOLAY_23 = PerfectCode(23, 0b110001110101, 3)
HAMMING_31 = PerfectCode(31, 0b100101, 1)
HAMMING_63 = PerfectCode(63, 0b1000011, 1)


def select_cheapest_code(num_fingerprints: int, distance: int) -> PerfectCode:
    """Return the code with the lowest estimated cost. All codes find the same matches.

    A longer code replicates each fingerprint to more anchors but needs far fewer comparisons at each.
    """

    def estimate_cost(code: PerfectCode) -> float:
        replication = code.ball_size(distance) / 2**code.check_bits
        return replication * (
            _SHUFFLE_COST + num_fingerprints / 2 ** (code.length - code.check_bits)
        )

    codes = (GOLAY_23, HAMMING_31, HAMMING_63)
    candidates = [
        code for code in codes if code.ball_size(distance) <= MAX_FLIP_PATTERNS
    ]
    if distance < 0 or not candidates:
        raise ValueError(f"no covering code serves a distance of {distance} bits")
    return min(candidates, key=estimate_cost)


class AnchorFinder:
    """Finds each fingerprint's anchors within the covering radius plus ``distance``, nearest first.

    XORing a word with a flip pattern gives a codeword if and only if both have the same syndrome.
    All patterns within the search radius are therefore indexed by syndrome, in Hamming weight order.
    """

    def __init__(self, code: PerfectCode, distance: int):
        flips_by_weight = [np.zeros(1, np.int64)]
        for _ in range(code.radius + distance):
            prev_flips = flips_by_weight[-1]
            next_flips = [
                prev_flips[prev_flips < 1 << bit] | 1 << bit
                for bit in range(code.length)
            ]
            flips_by_weight.append(np.concatenate(next_flips))
        flips = np.concatenate(flips_by_weight)
        syndromes = code.syndromes(flips)
        self._code = code
        self._flips = flips[np.argsort(syndromes, kind="stable")]
        self._starts = sizes_to_offsets(np.bincount(syndromes))

    def __call__(self, fingerprints: pa.Array) -> pa.Array:
        words = self._code.fold(fingerprints.to_numpy())
        syndromes = self._code.syndromes(words)
        counts = np.diff(self._starts)[syndromes]
        anchors = (
            np.repeat(words, counts)
            ^ self._flips[concat_ranges(self._starts[syndromes], counts)]
        )
        return pa.ListArray.from_arrays(sizes_to_offsets(counts), anchors)
