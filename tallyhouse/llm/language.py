"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams of length one to three, in descending frequency.
Each document is assigned the language whose profile has the smallest out-of-place distance from its
own. Text is first NFC-normalised and lowercased, and word separators are collapsed to a single space.
"""

import unicodedata
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.tasks import (
    map_batches,
    make_text_udf,
    iter_text_slices,
    restore_input_columns,
    nest_input_columns,
)
from tallyhouse.llm.texts import TextBatch, sizes_to_offsets, run_starts

LanguageProfiles = Mapping[str, Sequence[str]]

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

# An n-gram is packed as three code points of this width, right-padded with zeros, so it sorts like its text.
_CODE_POINT_BITS = 21
_END, _BLANK = 0, 1

# A slice this small has fewer than 2^17 distinct letters, so three letters and a row index fit in one key.
_SLICE_BYTES = 1 << 18


def learn_profiles(labelled_df: DataFrame, size: int = 1000) -> dict[str, list[str]]:
    """Return the ``size`` most frequent n-grams per ``lang``, counted over each row's full ``text``.

    Ties are broken by code point order. Rows with a null in either column are ignored, and duplicate
    rows are counted each time. The result is JSON-serialisable.
    """
    partial_counts_df = map_batches(
        labelled_df.select("text", "lang").dropna(),
        _count_by_language,
        "lang string, gram long, count long",
    )
    counts_df = partial_counts_df.groupBy("lang", "gram").agg(
        F.sum("count").alias("count")
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    )
    top_grams_df = counts_df.withColumn("rank", rank).filter(F.col("rank") <= size)
    profiles_df = top_grams_df.groupBy("lang").agg(
        F.array_sort(F.collect_list(F.struct("rank", "gram")))["gram"]
    )
    profiles = profiles_df.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, so it can't be a language label"
        )
    return {lang: [_decode_ngram(gram) for gram in grams] for lang, grams in profiles}


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, document_grams: int = 400
) -> DataFrame:
    """Add ``lang_pred``, the language predicted from the top ``document_grams`` n-grams of each ``text``.

    Also adds ``score``: 1 if every n-gram has the same rank in that language's profile, and 0 if none
    occurs in it. Existing columns with these names are replaced. Ties are broken alphabetically. The
    result is "und" with score 0 if the text is null or has no letters, or if ``profiles`` is empty.
    Every row is returned and classified independently on its full text.
    """
    predictions_df = nest_input_columns(
        docs, guess=_predict_language(docs.sparkSession, profiles, document_grams)
    )
    return restore_input_columns(
        predictions_df, lang_pred=F.col("guess.lang"), score=F.col("guess.score")
    )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: Iterable[str] | None = None,
    min_score: float = 0.1,
    document_grams: int = 400,
) -> DataFrame:
    """Keep rows that ``identify_language`` assigns to one of ``languages`` with at least ``min_score``.

    Rows are returned unchanged. By default all learned languages are allowed, and the low threshold
    rejects only texts with no letters or almost no overlap with any profile, such as those in another
    script.
    """
    predictions_df = nest_input_columns(
        docs, guess=_predict_language(docs.sparkSession, profiles, document_grams)
    )
    allowed_languages = sorted(
        set(profiles if languages is None else languages) - {UNDETERMINED}
    )
    return restore_input_columns(
        predictions_df.filter(
            F.col("guess.lang").isin(allowed_languages)
            & (F.col("guess.score") >= min_score)
        )
    )


def _predict_language(
    spark: SparkSession, profiles: LanguageProfiles, document_grams: int
) -> Column:
    classifier = spark.sparkContext.broadcast(
        _LanguageClassifier(dict(sorted(profiles.items())), document_grams)
    )
    schema = "lang string, score double"
    return make_text_udf(
        spark, lambda texts: classifier.value.guess(texts), schema, _SLICE_BYTES
    )("text")


def _encode_ngram(gram: str) -> int:
    return sum(
        ord(char) << _CODE_POINT_BITS * (2 - position)
        for position, char in enumerate(gram)
    )


def _decode_ngram(code: int) -> str:
    code_points = (
        (code >> _CODE_POINT_BITS * position) % (1 << _CODE_POINT_BITS)
        for position in (2, 1, 0)
    )
    return "".join(chr(code_point) for code_point in code_points if code_point)


def _normalise_texts(texts: TextBatch) -> list[str]:
    return [
        unicodedata.normalize("NFC", text.decode(errors="replace")).lower()
        for text in texts
    ]


def _encode_symbols(strings: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Encode strings as indices into a compact alphabet, each space-padded and followed by an end marker."""
    code_points = np.frombuffer(
        "".join(f" {text}  " for text in strings).encode("utf-32-le"), np.uint32
    )
    distinct_code_points = np.flatnonzero(np.bincount(code_points)).tolist()
    letters = [
        code_point
        for code_point in distinct_code_points
        if unicodedata.category(chr(code_point))[0] in "LM"
    ]
    symbol_lookup = np.full(distinct_code_points[-1] + 1, _BLANK, np.int32)
    symbol_lookup[letters] = np.arange(len(letters)) + 2
    symbols = symbol_lookup[code_points]
    symbols[sizes_to_offsets([len(text) + 3 for text in strings])[1:] - 1] = _END
    is_blank = symbols == _BLANK
    return symbols[np.append(True, ~(is_blank[1:] & is_blank[:-1]))], np.array(
        [0, ord(" "), *letters]
    )


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts by key and return them in key order. Fast when the keys form a few sorted runs."""
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


def count_ngrams(
    strings: Sequence[str], group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count n-grams per group. Return group id, encoded n-gram and count arrays, sorted by group and n-gram."""
    symbols, alphabet = _encode_symbols(strings)
    bits = len(alphabet).bit_length()
    mask = (1 << bits) - 1
    symbol_group_ids = np.repeat(
        group_ids.astype(np.int16), np.diff(np.flatnonzero(symbols == _END), prepend=-1)
    )
    padded = np.pad(symbols, (0, 2))
    partial_counts = []
    for start in range(0, len(symbols), _SLICE_BYTES):
        keys = symbol_group_ids[start : start + _SLICE_BYTES].astype(np.int64)
        for offset in range(3):
            keys = keys << bits | padded[start + offset : start + offset + len(keys)]
        partial_counts.append(np.unique(keys, return_counts=True))

    # Shorter n-grams are prefixes of longer ones, so roll their counts up from the trigram counts.
    keys, counts = map(np.concatenate, zip(*partial_counts))
    counts_by_length = []
    for n_trimmed in range(3):
        keys, counts = _summed(keys >> (bits if n_trimmed else 0), counts)
        is_complete = np.all(
            [
                keys >> bits * position & mask != _END
                for position in range(3 - n_trimmed)
            ],
            axis=0,
        )
        counts_by_length.append(
            (keys[is_complete] << bits * n_trimmed, counts[is_complete])
        )
    keys, counts = _summed(*map(np.concatenate, zip(*counts_by_length)))
    grams = sum(
        alphabet[keys >> bits * position & mask] << _CODE_POINT_BITS * position
        for position in range(3)
    )
    is_non_blank = grams != _encode_ngram(" ")
    return keys[is_non_blank] >> 3 * bits, grams[is_non_blank], counts[is_non_blank]


def _count_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        tables = []
        for texts, labels in iter_text_slices(batch.columns, _SLICE_BYTES):
            languages = pa.array(labels).dictionary_encode()
            language_ids, grams, counts = count_ngrams(
                _normalise_texts(texts), languages.indices.to_numpy()
            )
            tables.append(
                pa.table(
                    {
                        "lang": languages.dictionary.take(language_ids),
                        "gram": grams,
                        "n": counts,
                    }
                )
            )
        by_gram = pa.concat_tables(tables).group_by(["lang", "gram"], use_threads=False)
        totals = by_gram.aggregate([("n", "sum")])
        yield from zip(
            *(totals[name].to_pylist() for name in ("lang", "gram", "n_sum"))
        )


@dataclass
class _LanguageClassifier:
    profiles: LanguageProfiles
    document_grams: int

    @cached_property
    def _penalty(self) -> int:
        """The maximum distance per n-gram, also assigned to n-grams missing from a profile."""
        return max([1, *map(len, self.profiles.values())])

    @cached_property
    def _table(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted n-gram vocabulary and its ranks per language. Index 0 is reserved for unknown n-grams."""
        encoded_profiles = [
            [_encode_ngram(gram) for gram in grams] for grams in self.profiles.values()
        ]
        vocabulary = np.array(sorted({0}.union(*encoded_profiles)))
        ranks = np.full(
            (len(encoded_profiles), len(vocabulary)), -self._penalty, np.int32
        )
        for row, grams in zip(ranks, encoded_profiles):
            row[np.searchsorted(vocabulary, grams)] = np.arange(len(grams))
        return vocabulary, ranks

    def _document_profiles(
        self, strings: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each document's top n-grams as arrays of document index, n-gram and rank."""
        doc_indices, grams, counts = count_ngrams(strings, np.arange(len(strings)))
        index = np.arange(len(grams))
        max_count = counts.max(initial=0)
        order = np.sort(
            (doc_indices * max_count + max_count - counts) * len(grams) + index
        ) % max(len(grams), 1)
        ranks = index - sizes_to_offsets(np.bincount(doc_indices))[doc_indices]
        is_top_gram = ranks < self.document_grams
        return doc_indices[is_top_gram], grams[order[is_top_gram]], ranks[is_top_gram]

    def guess(self, texts: TextBatch) -> Iterator[tuple[str, float]]:
        strings = _normalise_texts(texts)
        languages = list(self.profiles)
        doc_indices, grams, ranks = self._document_profiles(strings)
        vocabulary, language_ranks = self._table
        vocab_indices = np.searchsorted(vocabulary, grams, side="right") - 1
        vocab_indices[vocabulary[vocab_indices] != grams] = 0
        distances = np.zeros((len(strings), len(languages)))
        for column, profile_ranks in zip(distances.T, language_ranks):
            out_of_place = np.minimum(
                np.abs(profile_ranks[vocab_indices] - ranks), self._penalty
            )
            column[:] = np.bincount(doc_indices, out_of_place, len(strings))
        max_distances = np.bincount(doc_indices, minlength=len(strings)) * self._penalty
        for text, doc_distances, max_distance in zip(strings, distances, max_distances):
            if languages and any(map(str.isalpha, text)):
                yield languages[
                    doc_distances.argmin()
                ], 1 - doc_distances.min() / max_distance
            else:
                yield UNDETERMINED, 0.0
