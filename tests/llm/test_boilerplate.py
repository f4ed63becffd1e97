"""Test that boilerplate lines are removed by distinct site count, not total frequency."""

from tallyhouse.llm.boilerplate import (
    BoilerplateRule,
    clean_documents,
    remove_boilerplate,
)
from tests.llm.corpora import (
    make_documents,
    preserves_conflicting_columns,
    collect_dicts,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan, collect_sorted_rows

LONG_TEXT = "\n".join(f"line {index}" for index in range(20_000))
DOCS = [
    (1, "Menu\nfirst\n\nslogan", None, "a"),
    (2, " Menu\r\nslogan\n\nMenu", None, "b"),
    (3, "Menu\n", None, "c"),
    *[(4, "slogan\nmenu\nMenu", None, None)] * 2,
    (4, "Menu\nother", None, "a"),
    (None, "anonymous\nMenu", None, "a"),
    (5, None, None, "d"),
    (6, "", None, "d"),
    (7, LONG_TEXT.replace("\n", "\nMenu\n"), None, "a"),
]


def test_edge_case_documents(spark):
    cleaned_df = remove_boilerplate(
        add_conflicting_columns(make_documents(spark, DOCS)),
        BoilerplateRule(min_sites=3),
    )
    expected = [
        (1, "first\n\nslogan", 4, 1),
        (2, "slogan\n", 4, 2),
        (3, "", 2, 1),
        *[(4, "slogan\nmenu", 3, 1)] * 2,
        (4, "other", 2, 1),
        (None, "anonymous", 2, 1),
        (5, None, 0, 0),
        (6, "", 1, 0),
        (7, LONG_TEXT, 39_999, 19_999),
    ]
    assert_rows_equal(
        cleaned_df.select("doc_id", "text", "n_lines", "n_removed"), expected
    )
    assert preserves_conflicting_columns(
        collect_dicts(cleaned_df)
    ) and "Python" not in get_physical_plan(cleaned_df)


def test_spare_first_preserves_first_document_and_drops_emptied_documents(spark):
    cleaned_df = clean_documents(
        make_documents(spark, DOCS[:3] + DOCS[7:9]),
        BoilerplateRule(min_sites=3, spare_first=True),
    )
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == [
        (1, DOCS[0][1]),
        (2, "slogan\n"),
        (5, None),
        (6, ""),
    ]


def test_threshold_is_exact_despite_sketch_error(spark):
    site_counts = [5, 100, *range(290, 311), 600]
    rows = [
        (n, f"on {n} sites", None, f"{n}-{site}")
        for n in site_counts
        for site in range(n)
    ]
    cleaned_df = remove_boilerplate(
        make_documents(spark, rows), BoilerplateRule(min_sites=300, sketch_bits=7)
    )
    assert_rows_equal(
        cleaned_df.select("doc_id", "n_removed").distinct(),
        [(n, int(n >= 300)) for n in site_counts],
    )


def test_empty_table(spark):
    assert collect_dicts(remove_boilerplate(make_documents(spark, []))) == []
