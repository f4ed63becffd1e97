"""Batch byte-level BPE tokenization that deduplicates words to avoid repeated work.

A byte-level BPE tokenizer never merges whitespace with the preceding text. A text can therefore be
split into *chunks* (leading whitespace plus the text after it) that are tokenized independently.
"""

import json
import os
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.bpe import MergeTable
from tallyhouse.llm.texts import ASCII_WHITESPACE, CONTINUATION_BYTES, TextBatch

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Larger batches deduplicate better, since a smaller fraction of their chunks is distinct.
CHUNKED_BYTES = 12 << 20
_DISTINCT_BYTES = 1 << 19

# The pre-tokenizer splits text into these suffixes and runs of letters, digits, symbols or whitespace.
CONTRACTIONS = ("'s", "'t", "'m", "'d", "'re", "'ve", "'ll")
_CHAR_CLASS_SAMPLES = "a1!\n"
_WHITESPACE_CLASS = 3


def map_chunks(
    texts: TextBatch, boundaries: Iterable[int], func: Callable[[TextBatch], TextBatch]
) -> TextBatch:
    """Apply ``func`` to the distinct chunks and concatenate the results in order for each text.

    ``boundaries`` lists additional byte offsets at which to split.
    """
    is_whitespace = texts.is_one_of(ASCII_WHITESPACE)
    is_chunk_start = np.append(is_whitespace, True)
    is_chunk_start[1:-1] &= ~is_whitespace[:-1]
    # All non-ASCII whitespace starts with one of these UTF-8 lead bytes. Skipping a split is always safe.
    is_chunk_start[2:-1] &= ~texts.is_one_of(b"\xc2")[:-2]
    is_chunk_start[3:-1] &= ~texts.is_one_of(b"\xe1\xe2\xe3")[:-3]
    is_chunk_start[texts.offsets] = is_chunk_start[list(boundaries)] = True
    offsets = np.flatnonzero(is_chunk_start)

    encoded = TextBatch(texts.data, offsets).to_arrow().dictionary_encode()
    distinct_results = TextBatch.joined(
        map(func, TextBatch.of(encoded.dictionary).parts(_DISTINCT_BYTES))
    )
    results = TextBatch.of(distinct_results.to_arrow().take(encoded.indices))
    return TextBatch(
        results.data, results.offsets[np.searchsorted(offsets, texts.offsets)]
    )


@dataclass(frozen=True)
class PreTokenizedChunks:
    """Chunks pre-tokenized into ``words``.

    Three arrays are indexed by character, with one extra entry for the end: ``starts`` holds byte
    offsets, ``is_white`` marks whitespace, and ``is_first`` marks the first character of each chunk.
    ``long_contractions`` holds the character indices at which two-letter contraction suffixes start.
    """

    words: TextBatch
    starts: np.ndarray
    is_white: np.ndarray
    is_first: np.ndarray
    long_contractions: np.ndarray


@dataclass
class Vocabulary:
    """A tokenizer that is sent to executors as its JSON definition, then built lazily and cached."""

    definition: str = field(repr=False)

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a ``tokenizers`` JSON file, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
        definition = file.read_text(encoding="utf-8")
        if not _is_plain_byte_level(json.loads(definition)):
            raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
        return cls(definition)

    @cached_property
    def merges(self) -> MergeTable:
        return MergeTable(json.loads(self.definition))

    @property
    def id_type(self) -> np.dtype:
        """The smallest dtype that can hold every token ID."""
        return np.dtype("<u2" if self.merges.n_ids <= 1 << 16 else "<u4")

    def encode(self, texts: TextBatch) -> list[np.ndarray]:
        """Encode each valid UTF-8 text to token IDs, matching the tokenizer with no special tokens added."""
        boundaries = [
            offset
            for start, end, _ in self.find_specials(texts)
            for offset in (start, end)
        ]
        return [
            np.frombuffer(ids, self.id_type)
            for ids in map_chunks(texts, boundaries, self._encode_chunks)
        ]

    def find_specials(self, texts: TextBatch) -> list[tuple[int, int, int]]:
        """Return the start offset, end offset and ID of each special token string within a text."""
        specials = self.merges.specials
        if not (
            present := sorted(
                filter(texts.data.__contains__, specials), key=len, reverse=True
            )
        ):
            return []
        pattern = re.compile(b"|".join(map(re.escape, present)))
        offsets = texts.offsets.tolist()
        matches = (
            match
            for span in zip(offsets, offsets[1:])
            for match in pattern.finditer(texts.data, *span)
        )
        return [(*match.span(), specials[match[0]]) for match in matches]

    def split(self, chunks: TextBatch) -> PreTokenizedChunks:
        """Pre-tokenize chunks into words, treating special token strings as plain text."""
        codepoints = np.frombuffer(
            (chunks.data.decode() + "\0").encode("utf-32-le"), np.uint32
        )
        starts = np.flatnonzero(np.append(~chunks.is_one_of(CONTINUATION_BYTES), True))
        is_first = np.zeros(len(codepoints), bool)
        is_first[np.searchsorted(starts, chunks.offsets)] = True
        char_classes = self._kinds(codepoints)
        is_whitespace = char_classes == _WHITESPACE_CLASS
        is_word_start = is_first.copy()
        is_word_start[1:] |= char_classes[1:] != char_classes[:-1]

        # Split off the last whitespace character before a word. If it is a space, attach it to that word.
        leading = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_first[1:]
        )
        is_word_start[leading], is_word_start[leading + 1] = True, codepoints[
            leading
        ] != ord(" ")
        apostrophes = np.flatnonzero(is_word_start & (codepoints == ord("'")))
        long_contractions = []
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix[1:], start=1):
                matches = matches[
                    (codepoints[matches + offset] == ord(letter))
                    & ~is_first[matches + offset]
                ]
            is_word_start[matches + 1], is_word_start[matches + len(suffix)] = (
                False,
                True,
            )
            long_contractions += [matches] * (len(suffix) > 2)
        words = TextBatch(chunks.data, starts[is_word_start])
        return PreTokenizedChunks(
            words, starts, is_whitespace, is_first, np.concatenate(long_contractions)
        )

    @cached_property
    def _kind_of_point(self) -> np.ndarray:
        return np.full(0x110000, -1, np.int8)

    def _kinds(self, codepoints: np.ndarray) -> np.ndarray:
        """Classify code points, probing ``tokenizers`` on cache misses since Unicode versions differ."""
        class_cache = self._kind_of_point
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for cp in np.unique(codepoints[class_cache[codepoints] < 0]).tolist():
            class_cache[cp] = [
                len(pre_tokenize(sample + chr(cp))) for sample in _CHAR_CLASS_SAMPLES
            ].index(1)
        return class_cache[codepoints]

    def _encode_chunks(self, chunks: TextBatch) -> TextBatch:
        """Encode each chunk by backtracking from its end through the last token of each prefix."""
        last_tokens, _ = self.merges.prefixes(self.split(chunks).words)
        for _, end, special_id in self.find_specials(chunks):
            last_tokens[end - 1] = special_id
        is_token_end = np.zeros(len(last_tokens), bool)
        starts = chunks.offsets[:-1]
        ends = chunks.offsets[1:]
        while len(ends):
            is_token_end[ends - 1] = True
            ends = ends - self.merges.sizes[last_tokens[ends - 1]]
            starts, ends = starts[starts < ends], ends[starts < ends]
        token_ends = np.flatnonzero(is_token_end)
        ids = last_tokens[token_ends].astype(self.id_type)
        return TextBatch(
            ids.tobytes(), np.searchsorted(token_ends, chunks.offsets) * ids.itemsize
        )


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    return (
        definition["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or model.get("dropout")
            or model.get("ignore_merges")
        )
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            char.isspace() for token in added_tokens for char in token["content"]
        )
    )
