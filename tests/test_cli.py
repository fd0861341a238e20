"""End-to-end CLI tests, from raw tables to reports, models and streams."""

import pytest
from pyspark.sql import DataFrame

from callmart.cli import EXIT_PAUSED, main
from callmart.sources.store import Store
from callmart.warehouse.sql import BILL_ADJUSTMENTS
from tests import awkward
from tests.support import assert_matches_sql, write_export


@pytest.fixture(scope="module")
def warehouse(spark, awkward_folder, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("warehouse"))
    command = ["build-warehouse", awkward_folder, folder, "--as-of", "2022-10-31"]
    assert main([*command, "--max-steps", "3"]) == EXIT_PAUSED
    assert main(command) == 0
    return folder


def capture_cli_output(capsys, *args: str) -> str:
    capsys.readouterr()
    assert main(args) == 0
    return capsys.readouterr().out


def test_bills_are_restated_until_late_calls_are_applied(
    spark, capsys, awkward_folder, store, tmp_path
):
    warehouse = str(tmp_path / "warehouse")

    def run_restatement() -> DataFrame:
        assert main(["restate-bills", awkward_folder, warehouse, store.root]) == 0
        return Store(spark, store.root).read("bill_adjustments")

    assert (
        main(["build-warehouse", awkward_folder, warehouse, "--as-of", "2023-10-31"])
        == 0
    )
    assert_matches_sql(run_restatement(), BILL_ADJUSTMENTS, awkward_folder)
    assert "2021-06-01" in capture_cli_output(
        capsys, "apply-late-calls", awkward_folder, warehouse
    )
    assert run_restatement().isEmpty()
    assert "call_month=2020-11-01" in capture_cli_output(
        capsys, "list-superseded", warehouse
    )


@pytest.mark.parametrize(
    ("command", "published"),
    [
        ("study-models --correct=tenure", "naive_bayes_full"),
        ("tune-models --correct=label", "tuning_trials"),
    ],
)
def test_warehouse_jobs_publish_outputs(spark, warehouse, store, command, published):
    assert (
        main([*command.split(), warehouse, store.root, "--window", "2020-11..2021-02"])
        == 0
    )
    assert published in Store(spark, store.root)


@pytest.mark.parametrize(
    ("command", "published"),
    [
        ("import-call-files", "rejected_lines"),
        ("clean-contracts --exclude=0,1990-01-01", "unreadable_end_dates"),
        ("apply-contract-updates", "current_contracts"),
        ("score-churn-risk --as-of 2022-01-01 --algorithm naive_bayes", "churn_scores"),
        ("stream rating", "call_fact"),
        ("stream bills", "running_bills"),
        ("stream traffic", "hourly_traffic"),
        ("stream silence", "silence_alerts"),
        ("stream --max-files 1 history", "contract_history"),
    ],
)
def test_raw_table_jobs_publish_outputs(
    spark, awkward_folder, store, command, published
):
    assert main([*command.split(), awkward_folder, store.root]) == 0
    assert main(["compact", store.root, published]) == 0
    assert not Store(spark, store.root).read(published).isEmpty()


def test_saved_model_supports_batch_and_streaming_scoring(
    spark, capsys, warehouse, awkward_folder, store
):
    assert main(["train-retention-model", warehouse, store.root]) == 0
    assert main(["retention-list", warehouse, store.root]) == 0
    assert main(["risk-reasons", warehouse, store.root]) == 0
    assert main(["stream-scores", awkward_folder, store.root]) == 0
    assert {"retention_list", "risk_reasons", "running_scores"} <= set(
        Store(spark, store.root).outputs
    )
    assert "algorithm -> random_forest" in capture_cli_output(
        capsys, "list-models", store.root
    )


def test_named_query_runs_on_imported_csv(spark, capsys, tmp_path, store):
    write_export(tmp_path, "customers", awkward.CUSTOMERS)
    import_dir = str(tmp_path / "imported")
    assert "contract_end_date" in capture_cli_output(
        capsys, "import-csv", str(tmp_path), import_dir, "--tables", "customers"
    )
    assert "customer_count" in capture_cli_output(
        capsys, "query", "age_distribution", import_dir, "--save-in", store.root
    )
    assert "age_distribution" in Store(spark, store.root)


def test_rejects_malformed_window(capsys):
    with pytest.raises(SystemExit):
        main(["publish-reports", "in", "out", "--window", "2021-01"])
    assert "--window" in capsys.readouterr().err
