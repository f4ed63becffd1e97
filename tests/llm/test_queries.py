"""Test the CLI and the corpus queries that have SQL equivalents."""

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.__main__ import main
from tallyhouse.llm.statements import get_sql_statements
from tests.support import assert_matches_sql


@pytest.mark.parametrize("name", sorted(get_sql_statements()))
def test_query_matches_sql(spark, small_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, small_dir), small_dir, get_sql_statements()[name]
    )


def test_cli_writes_query_result(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyhouse.llm.__main__.build_session", lambda *_: spark)
    main(["archived_pages", "--data-dir", small_dir, "--output", f"{tmp_path}/result"])
    pages_df = queries.read_table(spark, small_dir, "pages")
    assert spark.read.parquet(f"{tmp_path}/result").count() == pages_df.count()
