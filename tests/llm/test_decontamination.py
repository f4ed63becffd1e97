"""Test benchmark matching, match offsets in the original text, and contamination filtering."""

from operator import itemgetter

import pytest

from tallyhouse.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from tallyhouse.sources.literals import create_local_df
from tests.llm.corpora import (
    make_documents,
    preserves_conflicting_columns,
    random_text,
    collect_dicts,
    add_conflicting_columns,
)
from tests.support import get_physical_plan

QUESTION = random_text(1, 20, "abcdefé").split()
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION)),
    (9, "Short, ITEM!"),
    (9, "Short, ITEM!"),
    (3, "?!"),
    (4, None),
    (None, "no id"),
]
OBFUSCATED_QUESTION = " -- ".join(word.replace("a", "A") for word in QUESTION[2:17])
DOCS = [
    (1, None),
    (2, ""),
    (3, f"ÉÈ 😀 {OBFUSCATED_QUESTION}; the end"),
    (4, " ".join(QUESTION[:12])),
    (5, f"{random_text(2, 38)} short item"),
    (6, f"{random_text(2, 39)} short item"),
    (7, f"short item {' '.join(QUESTION[:13])} and short items"),
    (8, f"{random_text(3, 200_000)} {' '.join(QUESTION)}"),
    (9, "short"),
    (10, "item"),
    (None, "no id"),
    (None, "no id"),
]


@pytest.fixture
def benchmark(spark):
    return create_local_df(spark, BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize(
    "rule", [ContaminationRule(), ContaminationRule(automaton_bytes=45)]
)
def test_matches_are_exact_with_single_or_multiple_automata(spark, benchmark, rule):
    results = collect_dicts(
        find_contamination(
            add_conflicting_columns(make_documents(spark, DOCS)), benchmark, rule
        )
    )
    assert len(results) == len(DOCS) and preserves_conflicting_columns(results)
    get_summary = itemgetter("n_words", "n_hit", "items", "contaminated")
    assert {row["doc_id"]: get_summary(row) for row in results} == {
        1: (0, 0, [], False),
        2: (0, 0, [], False),
        3: (19, 15, ["10"], True),
        4: (12, 0, [], False),
        5: (40, 2, ["9"], True),
        6: (41, 2, ["9"], False),
        7: (18, 15, ["10", "9"], True),
        8: (200_020, 20, ["10"], False),
        9: (1, 0, [], False),
        10: (1, 0, [], False),
        None: (2, 2, [], True),
    }
    matched_texts = {
        row["doc_id"]: [
            row["text"][span["start"] : span["end"]] for span in row["spans"]
        ]
        for row in results
    }
    assert matched_texts[3] == [OBFUSCATED_QUESTION] and matched_texts[7] == [
        f"short item {' '.join(QUESTION[:13])}"
    ]


def test_questions_and_answers_are_matched_separately(spark):
    benchmark_df = create_local_df(
        spark,
        [("q", "why so", "just because")],
        "item_id string, question string, answer string",
    )
    rule = ContaminationRule(item_columns=("question", "answer"))
    results = collect_dicts(
        find_contamination(
            make_documents(spark, [(1, "Just because."), (2, "so just")]),
            benchmark_df,
            rule,
        )
    )
    assert [row["n_hit"] for row in results] == [2, 0]


def test_drop_contaminated_preserves_clean_rows_without_shuffle(spark, benchmark):
    docs_df = add_conflicting_columns(make_documents(spark, DOCS))
    clean_df = drop_contaminated(docs_df, benchmark)
    assert sorted(row["doc_id"] for row in collect_dicts(clean_df)) == [
        1,
        2,
        4,
        6,
        8,
        9,
        10,
    ]
    assert clean_df.columns == docs_df.columns
    assert (
        "Exchange" not in get_physical_plan(clean_df)
        and get_physical_plan(clean_df).count(") ArrowEvalPython") == 1
    )


def test_empty_tables(spark, benchmark):
    assert collect_dicts(find_contamination(make_documents(spark, []), benchmark)) == []
    assert (
        drop_contaminated(make_documents(spark, DOCS[:5]), benchmark.limit(0)).count()
        == 5
    )
