"""Test rank-order n-gram profiles against a reference implementation and on held-out documents."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.language import (
    identify_language,
    filter_by_language,
    learn_profiles,
)
from tallyhouse.llm.queries import document_languages, read_table
from tests.llm.corpora import (
    make_documents,
    preserves_conflicting_columns,
    random_text,
    collect_dicts,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

# Two synthetic languages with overlapping alphabets.
ALPHABETS = {"aa": "abcdeé", "bb": "defghß"}
LABELLED_DOCS = [
    *(
        (seed, random_text(seed, 80, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(3)
    ),
    (7, random_text(7, 80, "xyz"), None),
    (8, None, "cc"),
    (9, "123", "cc"),
]


def reference_ngram_profile(texts: list[str], profile_size: int) -> list[str]:
    counts = Counter()
    for text in texts:
        normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
        counts.update(
            normalized[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(normalized) - n + 1)
        )
    return sorted(counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], ngram))[
        :profile_size
    ]


def reference_language_score(text: str, profile: list[str], profile_size: int) -> float:
    doc_profile = reference_ngram_profile([text], 40)
    distance = sum(
        abs(profile.index(ngram) - rank) if ngram in profile else profile_size
        for rank, ngram in enumerate(doc_profile)
    )
    return 1 - distance / (len(doc_profile) * profile_size)


@pytest.fixture(scope="module")
def profiles(spark) -> dict[str, list[str]]:
    return learn_profiles(
        add_conflicting_columns(make_documents(spark, LABELLED_DOCS)), size=100
    )


def test_profiles_rank_ngrams_from_all_labelled_text(profiles):
    assert profiles == {
        lang: reference_ngram_profile(
            [row[1] for row in LABELLED_DOCS if row[2] == lang], 100
        )
        for lang in ALPHABETS
    }


def test_edge_case_documents(spark, profiles):
    mostly_bb_text = random_text(1, 20_000, ALPHABETS["aa"]) + random_text(
        2, 90_000, ALPHABETS["bb"]
    )
    texts = [
        None,
        "",
        "12 !? \0 ½",
        "ABÉ, cab!",
        "g",
        "語",
        mostly_bb_text,
        "ABÉ, cab!",
    ]
    docs_df = add_conflicting_columns(
        make_documents(spark, [(None, text) for text in texts])
    )
    results = collect_dicts(
        identify_language(
            docs_df.withColumn("score", F.lit("old")), profiles, document_grams=40
        )
    )
    assert [row["lang_pred"] for row in results] == [
        "und",
        "und",
        "und",
        "aa",
        "bb",
        "aa",
        "bb",
        "aa",
    ]
    expected = [
        reference_language_score(row["text"], profiles[row["lang_pred"]], 100)
        for row in results[3:]
    ]
    assert [row["score"] for row in results] == pytest.approx([0, 0, 0, *expected])
    assert preserves_conflicting_columns(results)


def test_filter_by_language(spark, profiles):
    docs_df = make_documents(
        spark,
        [(1, "abba cab"), (2, "ghef hgß"), (3, "привет мир"), (4, "42"), (5, None)],
    )
    assert collect_sorted_rows(filter_by_language(docs_df, profiles), "doc_id") == [
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(
        filter_by_language(docs_df, profiles, ["bb"]), "doc_id"
    ) == [(2,)]


def test_empty_tables(spark, profiles):
    assert learn_profiles(make_documents(spark, [])) == {}
    assert collect_dicts(identify_language(make_documents(spark, []), profiles)) == []
    no_profiles_df = identify_language(make_documents(spark, [(1, "abc")]), {})
    assert collect_sorted_rows(no_profiles_df, "lang_pred", "score") == [("und", 0.0)]


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions_df = document_languages(spark, data_dir).join(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    pairs = collect_sorted_rows(predictions_df.filter("held_out"), "lang", "lang_pred")
    assert len(pairs) > 100 and sum(
        lang == predicted for lang, predicted in pairs
    ) >= 0.97 * len(pairs)
