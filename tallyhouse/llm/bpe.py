"""Byte-pair encoding using dynamic programming over the prefixes of each word.

Removing the last token from an encoding leaves the encoding of the shorter prefix (Berglund and
van der Merwe, 2023), so each prefix only needs to store its last token:

    count[end] = count[end - size of last[end]] + 1

That token starts as the final byte. Until it is merged, the preceding bytes merge exactly as they do
in the prefix that ends there, whose last token is known. It can therefore only merge with a suffix
of that token, and does so if that merge ranks before the one that would otherwise consume the suffix.
"""

import numpy as np
import pandas as pd

from tallyhouse.llm.texts import TextBatch

# Minimum number of remaining words for a vectorized one-byte step to be worth the NumPy overhead.
_FEWEST_TOGETHER = 400

# Vocabulary files map these bytes to the same code points, and all others to code points from 256 up.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class MergeTable:
    """The merge rules of a ``tokenizers`` definition, stored as arrays indexed by token id."""

    def __init__(self, definition: dict):
        vocab = definition["model"]["vocab"]
        merges = definition["model"]["merges"]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in merges]
        left_ids, right_ids, self._made = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        ).T
        self.specials = {
            token["content"].encode(): token["id"]
            for token in definition["added_tokens"]
        }
        self.n_ids = max(*vocab.values(), *self.specials.values()) + 1
        self.sizes = np.zeros(self.n_ids, np.int32)
        for token_to_id in (vocab, self.specials):
            self.sizes[list(token_to_id.values())] = list(map(len, token_to_id))

        self._ranks, self._right_ends = np.full((2, self.n_ids), -1)
        self._ranks[self._made], self._right_ends[self._made] = (
            np.arange(len(pairs)),
            right_ids,
        )
        is_ordered = np.maximum(
            self._ranks[left_ids], self._ranks[right_ids]
        ) < np.arange(len(pairs))
        if len(set(self._made)) < len(pairs) or not is_ordered.all():
            raise ValueError(
                "every token must be made by one merge, which ranks after those of its parts"
            )
        self._pairs = pd.Index(left_ids * self.n_ids + right_ids)
        self._rank_of_pair = {
            pair: rank
            for rank, pair in enumerate(zip(left_ids.tolist(), right_ids.tolist()))
        }

        non_printable = (byte for byte in range(256) if byte not in _PRINTABLE)
        code_points = {
            byte: code_point for code_point, byte in enumerate(non_printable, start=256)
        }
        self._of_byte = np.array(
            [vocab[chr(code_points.get(byte, byte))] for byte in range(256)], np.int32
        )

    def prefixes(self, words: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the last token and token count of the word prefix ending at each byte, inclusive."""
        last_tokens = self._of_byte[np.frombuffer(words.data, np.uint8)]
        counts = np.ones(len(last_tokens), np.int32)
        starts = words.offsets[:-1]
        sizes = np.diff(words.offsets)
        prefix_len = 1
        while True:
            starts = starts[sizes > prefix_len]
            sizes = sizes[sizes > prefix_len]
            if len(starts) < _FEWEST_TOGETHER:
                break
            self._advance_all(last_tokens, counts, starts + prefix_len, prefix_len)
            prefix_len += 1
        for start, size in zip(starts.tolist(), sizes.tolist()):
            self._finish_one(
                last_tokens[start : start + size].data,
                counts[start : start + size].data,
                prefix_len,
            )
        return last_tokens, counts

    def _advance_all(
        self,
        last_tokens: np.ndarray,
        counts: np.ndarray,
        ends: np.ndarray,
        prefix_len: int,
    ) -> None:
        """Update ``last_tokens`` and ``counts`` at ``ends``, each at offset ``prefix_len`` within its word."""
        active_ends, sizes = ends, 1
        while len(active_ends):
            merged = self._absorb_all(
                last_tokens[active_ends - sizes].astype(np.int64),
                last_tokens[active_ends],
            )
            merged_indices = np.flatnonzero(merged >= 0)
            last_tokens[active_ends[merged_indices]] = merged[merged_indices]
            extendable_indices = merged_indices[
                self.sizes[merged[merged_indices]] <= prefix_len
            ]
            active_ends = active_ends[extendable_indices]
            sizes = self.sizes[merged[extendable_indices]]
        sizes = self.sizes[last_tokens[ends]]
        counts[ends] = counts[ends - sizes] * (sizes <= prefix_len) + 1

    def _absorb_all(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Merge each right token with a suffix of its left token. Return the merged ids, or -1 for no merge."""
        merged = np.full(len(right_ids), -1)
        rows = np.arange(len(right_ids))
        rank_limits = len(self._made)
        while len(rows):
            ranks = self._pairs.get_indexer(left_ids * self.n_ids + right_ids)
            mergeable_indices = np.flatnonzero((ranks >= 0) & (ranks < rank_limits))
            merged[rows[mergeable_indices]] = self._made[ranks[mergeable_indices]]
            rank_limits = self._ranks[left_ids]
            active_indices = np.flatnonzero(rank_limits > self._ranks[right_ids])
            rows = rows[active_indices]
            right_ids = right_ids[active_indices]
            rank_limits = rank_limits[active_indices]
            left_ids = self._right_ends[left_ids[active_indices]]
        return merged

    def _finish_one(
        self, last_tokens: memoryview, counts: memoryview, prefix_len: int
    ) -> None:
        """Apply the scalar form of the recurrence to the remaining bytes of one word of any length."""
        for end in range(prefix_len, len(last_tokens)):
            prev_end = end - 1
            while (
                prev_end >= 0
                and (
                    merged := self._absorb_one(last_tokens[prev_end], last_tokens[end])
                )
                >= 0
            ):
                last_tokens[end], prev_end = merged, end - self.sizes.item(merged)
            counts[end] = counts[prev_end] + 1 if prev_end >= 0 else 1

    def _absorb_one(self, left_id: int, right_id: int) -> int:
        merged = -1
        rank_limit = len(self._made)
        right_rank = self._ranks.item(right_id)
        while rank_limit > right_rank:
            if (
                rank := self._rank_of_pair.get((left_id, right_id), rank_limit)
            ) < rank_limit:
                merged = self._made.item(rank)
            rank_limit = self._ranks.item(left_id)
            left_id = self._right_ends.item(left_id)
        return merged
