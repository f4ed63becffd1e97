"""Suffix sorting by prefix-free parsing (Boucher, Gagie, Kuhnle, Langmead, Manzini and Mun, 2019).

A trigger is a short byte window whose rolling hash is below a threshold. A phrase runs from one
trigger to the end of the next, so repetitive text produces few distinct phrases. No suffix of a
phrase is a proper prefix of another. Suffixes of the text are therefore ordered by the remainder of
their first phrase, with ties broken by the sequence of phrases that follows. Only the distinct
phrases (the dictionary) and the phrase sequence (the parse) need suffix sorting.
"""

from functools import lru_cache

import numpy as np

from tallyhouse.llm.texts import sizes_to_offsets, run_starts

TRIGGER_BYTES = 6
TRIGGER_SPACING = 48

_HASH_RANGE = 1 << 64
_HASH_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=4)
def _compute_hash_powers(log_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the powers 2, 3, 4, ... and -1, -2, -3, ... of the hash base, modulo 2**64."""
    powers = np.full(1 << log_size, _HASH_BASE, np.uint64).cumprod() * np.uint64(
        _HASH_BASE
    )
    return (
        powers,
        np.full(1 << log_size, pow(_HASH_BASE, -1, _HASH_RANGE), np.uint64).cumprod(),
    )


def rolling_hashes(text: bytes, width: int) -> np.ndarray:
    """Return the polynomial hash of every sliding window of ``width`` bytes."""
    n_windows = max(len(text) - width + 1, 0)
    powers, inverse_powers = _compute_hash_powers(len(text).bit_length())
    prefix_sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(np.frombuffer(text, np.uint8) * powers[: len(text)], out=prefix_sums[1:])
    return (prefix_sums[width:] - prefix_sums[:n_windows]) * inverse_powers[:n_windows]


def _run_start_per_element(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the start index of its run of equal values."""
    starts = run_starts(values)
    return np.repeat(starts, np.diff(starts, append=len(values)))


def compute_suffix_ranks(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the rank of the suffix at each position, with suffix lengths given by ``lengths``.

    This is the inverse suffix array, computed by prefix doubling. A rank is the number of smaller
    suffixes, so equal suffixes have the same rank.
    """
    size = len(symbols)
    symbol_bits = (int(symbols.max(initial=0)) + 1).bit_length()
    prefix_len = 63 // symbol_bits
    padded = np.append(symbols.astype(np.int64) + 1, [0] * prefix_len)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys = keys << symbol_bits | padded[offset : offset + size] * (lengths > offset)

    ranks = np.zeros(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        tied, keys = tied[order], keys[order]
        ranks[tied] += _run_start_per_element(keys) - _run_start_per_element(
            ranks[tied]
        )
        equals_previous = np.concatenate(([False], keys[1:] == keys[:-1], [False]))
        tied = tied[equals_previous[1:] | equals_previous[:-1]]
        tied = tied[lengths[tied] >= prefix_len]
        next_ranks = (ranks.take(tied + prefix_len, mode="clip") + 1) * (
            lengths[tied] > prefix_len
        )
        keys = ranks[tied] * (size + 1) + next_ranks
        prefix_len = 2 * prefix_len
    return ranks


def prefix_free_parse(
    text: bytes, width: int, spacing: int
) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Return the phrase dictionary, the parse as dictionary indices, and each parsed phrase's start offset."""
    triggers = np.flatnonzero(rolling_hashes(text, width) < _HASH_RANGE // spacing)
    starts = np.append(0, triggers[triggers > 0])
    bounds = zip(starts.tolist(), [*(starts[1:] + width).tolist(), len(text)])
    dictionary: dict[bytes, int] = {}
    parse = [
        dictionary.setdefault(text[start:end], len(dictionary)) for start, end in bounds
    ]
    return list(dictionary), np.array(parse), starts


def build_suffix_array(
    text: bytes,
    positions: np.ndarray,
    width: int = TRIGGER_BYTES,
    spacing: int = TRIGGER_SPACING,
) -> np.ndarray:
    """Return ``positions`` sorted by the suffix starting at each one. ``text`` must not be empty."""
    dictionary, parse, starts = prefix_free_parse(text, width, spacing)
    offsets = sizes_to_offsets([len(phrase) for phrase in dictionary])
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])
    dictionary_ranks = compute_suffix_ranks(
        np.frombuffer(b"".join(dictionary), np.uint8), suffix_lengths
    )
    parse_ranks = compute_suffix_ranks(
        dictionary_ranks[offsets[parse]], np.arange(len(parse), 0, -1)
    )

    phrase_indices = np.searchsorted(starts, positions, side="right") - 1
    phrase_suffix_ranks = dictionary_ranks[
        offsets[parse[phrase_indices]] + positions - starts[phrase_indices]
    ]
    next_parse_ranks = np.append(parse_ranks + 1, 0)[phrase_indices + 1]
    return positions[
        np.argsort(phrase_suffix_ranks * (len(parse) + 1) + next_parse_ranks)
    ]
