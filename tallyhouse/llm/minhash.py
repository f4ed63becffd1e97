"""Shingle sets and their b-bit MinHash signatures (Li and König, 2010)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.texts import ASCII_WHITESPACE, TextBatch, run_starts, split_words

_SHINGLE_BATCH_SIZE = 512

# A pair is pruned if its estimated similarity is more than this many standard errors below the threshold.
_STANDARD_ERRORS = 5.5


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on all input bits."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _odd_constants(count: int) -> np.ndarray:
    return _mix64(np.arange(1, count + 1, dtype=np.uint64)) | 1


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate threshold and MinHash sketching scheme.

    Two documents are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``min_percent``. A sketch has ``hashes`` min-hashes, a multiple of 64. LSH
    bands of ``band_rows`` min-hashes generate candidates, and the low ``bits`` of each min-hash form
    the signature. With the defaults, a signature is 64 bytes and the false negative rate for a pair
    exactly at the threshold is about one in a million.
    """

    min_percent: int = 75
    shingle_words: int = 5
    hashes: int = 256
    band_rows: int = 5
    bits: int = 2

    def shingle_sets(self, texts: TextBatch) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes.

        A text with at least one word but fewer than ``shingle_words`` produces a single shingle.
        """
        words = split_words(texts, ASCII_WHITESPACE)
        encoded = words.values.dictionary_encode()
        vocab_hashes = np.fromiter(
            map(xxh3_64_intdigest, TextBatch.of(encoded.dictionary)), np.uint64
        )
        word_hashes = vocab_hashes[encoded.indices.to_numpy()]
        weights = _odd_constants(self.shingle_words)
        for begin, end in pairwise(words.offsets.tolist()):
            doc_hashes = word_hashes[begin:end]
            shingles = (
                np.sort(np.correlate(doc_hashes, weights[: len(doc_hashes)]))
                if len(doc_hashes)
                else doc_hashes
            )
            yield shingles[run_starts(shingles)]

    @cached_property
    def _seeds(self) -> np.ndarray:
        return _odd_constants(self.hashes)

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        """Compute a non-empty set's min-hash under each permutation, mixed to make the low bits uniform."""
        multipliers = self._seeds.astype(np.uint32)
        values = (shingles >> 32).astype(np.uint32)[:, None] | 1
        min_hashes = np.full(self.hashes, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            min_hashes = np.minimum(
                min_hashes,
                (values[start : start + _SHINGLE_BATCH_SIZE] * multipliers).min(axis=0),
            )
        return _mix64(min_hashes + self._seeds)

    def band_keys(self, min_hashes: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band."""
        bands = min_hashes[: self.hashes - self.hashes % self.band_rows].reshape(
            -1, self.band_rows
        )
        return bands.sum(axis=1).view(np.int64)

    def signature(self, min_hashes: np.ndarray) -> bytes:
        """Pack the low bits of the min-hashes by bit plane, least significant plane first."""
        planes = np.arange(self.bits, dtype=np.uint8)[:, None]
        return np.packbits(min_hashes.astype(np.uint8) >> planes & 1).tobytes()

    def planes(self, signatures: list[bytes]) -> np.ndarray:
        """Convert signatures to 64-bit words, indexed by signature, bit plane and word."""
        return np.frombuffer(b"".join(signatures), np.uint64).reshape(
            len(signatures), self.bits, -1
        )

    def estimate(
        self, query_planes: np.ndarray, candidate_planes: np.ndarray
    ) -> np.ndarray:
        """Estimate Jaccard similarities from ``planes``: the min-hash match rate, corrected for chance collisions."""
        n_mismatches = np.bitwise_count(
            np.bitwise_or.reduce(candidate_planes ^ query_planes, axis=1)
        ).sum(axis=1)
        return 1 - n_mismatches / (self.hashes * (1 - 0.5**self.bits))

    @cached_property
    def min_estimate(self) -> float:
        """The minimum estimated similarity that qualifies a pair for exact verification."""
        threshold = self.min_percent / 100
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * threshold
        standard_error = math.sqrt(match_prob * (1 - match_prob) / self.hashes) / (
            1 - collision_prob
        )
        return threshold - _STANDARD_ERRORS * standard_error
