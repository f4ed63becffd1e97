"""Test the pipeline end to end on a synthetic corpus with one case targeting each stage."""

from collections import Counter

import pytest

import corpus_pipeline
from tallyhouse.sources.literals import create_local_df
from tests.llm.corpora import (
    make_documents,
    preserves_conflicting_columns,
    random_text,
    collect_dicts,
    add_conflicting_columns,
)

NOTICE = random_text(100, 9)
QUESTION = random_text(101, 30)
ARTICLE = random_text(102, 150)


def write_tables(spark, data_dir, rows) -> None:
    add_conflicting_columns(make_documents(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = create_local_df(spark, [(1, QUESTION)], "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")


def test_applies_each_stage_and_keeps_clean_documents(spark, tmp_path, encode):
    clean = [
        (index, f"{NOTICE}\n{random_text(index, 100)}", "xx", f"site{index}")
        for index in range(12)
    ]
    syndicated = [(20 + index, ARTICLE, "xx", f"site{index}") for index in range(10)]
    unknown_language = [
        (40, None, "xx", "site0"),
        (41, "", None, None),
        (42, "привет мир", None, "site0"),
    ]
    duplicates = [(50, random_text(3, 99), "xx", "site0"), clean[5]]
    contaminated = [(60, f"{random_text(60, 100)} {QUESTION}", "xx", "site0")]
    edge_cases = [
        (70, random_text(70, 40_000), None, None),
        (None, random_text(71, 50), "xx", "site0"),
    ]
    write_tables(
        spark,
        tmp_path,
        [
            *clean,
            *syndicated,
            *unknown_language,
            *duplicates,
            *contaminated,
            *edge_cases,
        ],
    )

    pieces = collect_dicts(corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out"))
    stage_paths = [
        "documents.parquet",
        *(f"out/{name}" for name, _ in corpus_pipeline.STAGES[:-1]),
    ]
    results = [
        collect_dicts(spark.read.parquet(f"{tmp_path}/{path}")) for path in stage_paths
    ]
    id_counts = [Counter(row["doc_id"] for row in rows) for rows in results]
    dropped_ids = [
        sorted((before - after).elements())
        for before, after in zip(id_counts, id_counts[1:])
    ]
    assert dropped_ids == [[40, 41, 42], list(range(21, 30)), [5, 50], [60]]
    assert all(
        list(rows[0]) == list(results[0][0]) and preserves_conflicting_columns(rows)
        for rows in results
    )

    final_rows = results[-1]
    assert [row["doc_id"] for row in final_rows if NOTICE in row["text"]] == [0]
    assert all(row["n_chars"] == len(row["text"]) for row in final_rows)
    token_counts = Counter()
    for piece in pieces:
        token_counts[piece["doc_id"]] += piece["length"]
    assert token_counts == {
        row["doc_id"]: len(encode(row["text"])) + 1 for row in final_rows
    }


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [3, 3, 4, None]),
        ("line_dedup", [1, 2, 3, 3, 4, None]),
        ("near_dedup", [1, 2, 3, None]),
        ("decontamination", [1, 2, 3, 3, 4, None]),
        ("packing", [1, 2, 3, 3, 4, None]),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path, name, kept):
    rows = [
        (1, None),
        (2, ""),
        *[(3, NOTICE, "xx")] * 2,
        (4, NOTICE, None, "site"),
        (None, NOTICE),
    ]
    write_tables(spark, tmp_path, rows)
    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    result = collect_dicts(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(tmp_path))
    )
    assert Counter(row["doc_id"] for row in result) == Counter(kept)


def test_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert collect_dicts(corpus_pipeline.run(spark, str(tmp_path))) == []
