"""Tests that run the scheduled jobs through the CLI against a single deployment."""

import pytest

from tallyhouse.cli import main
from tallyhouse.deployment import Deployment
from tallyhouse.features.catalog import FRESH_HOURLY_STATS
from tallyhouse.plans.statements import statement
from tallyhouse.sources.schemas import DRIVER_STATS, TRANSACTIONS
from tallyhouse.warehouse.fact import FACT
from tests.label_rules import HEADER
from tests.support import assert_matches_sql, assert_rows_equal


def test_scheduled_jobs_end_to_end(spark, small_dir, tmp_path):
    root, requests_path, features_path = (
        str(tmp_path / name) for name in ("root", "requests", "answers")
    )
    deployment = Deployment(spark, root)

    def run_cli(command: str, *options: str) -> int:
        return main([command, "--root", root, *options])

    run_cli(
        "extract",
        "--table",
        "ip_intelligence",
        "--data-dir",
        small_dir,
        "--run-date",
        "2025-07-31",
    )
    run_cli("load", "--table", "ip_intelligence", "--run-date", "2025-07-31")
    run_cli("ingest", "--data-dir", small_dir)
    run_cli("build", "--loaded-at", "2025-08-01", "--full-refresh")
    run_cli("repair")
    assert_matches_sql(deployment.warehouse().model(FACT), small_dir, statement(FACT))
    assert run_cli("check", "--strict") == 1
    assert deployment.quality_report.read().count() == 54

    assert run_cli("measures") == 0
    assert_matches_sql(
        deployment.measures.read(), small_dir, statement("fact_measures_backfill")
    )

    (tmp_path / "labels.csv").write_text(f"{HEADER}\n1,1,,,2025-06-30 12:00:00,,,,,\n")
    run_cli("labels", "--files", str(tmp_path / "labels.csv"))
    run_cli("materialize", "--views", "fraud_labels", "--end", "2025-07-01")
    spark.range(2).toDF("transaction_id").write.parquet(requests_path)
    feature_args = ("--features", "fraud_labels:is_fraud")
    run_cli(
        "features",
        "--online",
        *feature_args,
        "--requests",
        requests_path,
        "--output",
        features_path,
    )
    assert_rows_equal(spark.read.parquet(features_path), [(0, None), (1, 1)])

    run_cli("score")
    for _ in range(2):
        run_cli("history")
    unscored_query = "SELECT * FROM fact_transactions_measured WHERE fraud_score + anomaly_score IS NULL"
    run_cli("sql", unscored_query, "--output", str(tmp_path / "unscored"))
    assert_rows_equal(spark.read.parquet(str(tmp_path / "unscored")), [])
    assert_matches_sql(
        spark.table("dim_customer_history"), small_dir, statement("customer_history")
    )

    run_cli("delete", "--markers", f"{small_dir}/deletion_markers.parquet")
    run_cli(
        "reconcile",
        "--table",
        TRANSACTIONS.name,
        "--data-dir",
        small_dir,
        "--output",
        f"{tmp_path}/gaps",
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/gaps").select("status").distinct(),
        [("missing",)],
    )


def test_batch_and_streaming_pushes_update_feature_store(spark, small_dir, tmp_path):
    root = str(tmp_path)
    stats_path = f"{small_dir}/{DRIVER_STATS.name}.parquet"
    main(["push", "--root", root, "--rows", stats_path, "--to", "offline"])
    store = Deployment(spark, root).feature_store()
    assert (
        store.pushed(FRESH_HOURLY_STATS).count()
        == spark.read.parquet(stats_path).count()
    )
    assert not store.snapshot(FRESH_HOURLY_STATS).exists()
    main(
        [
            "stream",
            "pushes",
            "--root",
            root,
            "--input",
            f"{small_dir}/driver_pushes.parquet",
        ]
    )
    assert store.snapshot(FRESH_HOURLY_STATS).count() > 0


def test_named_query_writes_result(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(
            ["query", "ingestion_lag", "--data-dir", small_dir, "--output", output_path]
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(output_path), small_dir, statement("ingestion_lag")
    )


def test_argument_parser_rejects_unknown_table(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "extract",
                "--root",
                "unused",
                "--data-dir",
                "unused",
                "--table",
                "fraud_labels",
            ]
        )
    assert "invalid choice" in capsys.readouterr().err
