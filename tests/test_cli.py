"""End-to-end CLI tests on synthetic customers, from a CSV with a custom schema through to scoring."""

import inspect
import json
import random
import re

import pytest

from ebbwatch import cli
from ebbwatch.queries import catalogue


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(command_line, status=0):
        assert cli.main(command_line.split()) == status
        captured = capsys.readouterr()
        return captured.err if status else json.loads(captured.out or "null")

    return run_command


def test_trains_and_scores_csv_with_custom_schema(spark, run, tmp_path):
    rng = random.Random(12)
    standard_columns = "tenure,InternetService,Contract,PaymentMethod,MonthlyCharges,TotalCharges,Churn"
    lines = [f"customerID,Paperless.Billing,Loyalty Tier,{standard_columns}"]
    for i in range(400):
        contract = rng.choice(["monthly", "annual"])
        tenure = rng.randrange(40)
        churn = int(rng.random() < (0.7 if contract == "monthly" else 0.1))
        tier = rng.choice(["01", "02", "X9"])
        attributes = [
            rng.choice("YN"),
            tier,
            tenure,
            rng.choice(["dsl", "fibre"]),
            contract,
            "card",
            30.5,
        ]
        lines.append(
            ",".join(map(str, [f"c{i}", *attributes, 30.5 * tenure or " ", churn]))
        )
    (tmp_path / "customers.csv").write_text("\n".join(lines))
    source = f"{tmp_path}/customers.csv"
    options = f"--workspace {tmp_path}/w"

    train_result = run(
        f"daily {source} {tmp_path}/train {tmp_path}/test --infer-columns --labels 0 1 {options}"
    )
    assert (
        train_result["features"]["width"] == 7 and train_result["training"]["auc"] > 0.7
    )
    assert "no Production version" in run(
        f"score {source} {tmp_path}/out {options}", status=1
    )
    assert run(f"stage 1 Production {options}")["picks"]["churn_log_reg"] == {
        "version": 1,
        "n_production": 1,
        "loadable": True,
    }
    score_result = run(f"score {source} {tmp_path}/out {options}")
    assert score_result == {
        "n_rows": 400,
        "n_scored": train_result["features"]["n_train"]
        + train_result["features"]["n_test"],
    }

    (tmp_path / "digits.csv").write_text(
        "\n".join(line for line in lines if "X9" not in line)
    )
    run(f"score {tmp_path}/digits.csv {tmp_path}/part {options}")
    subset_df, full_df = (
        spark.read.parquet(f"{tmp_path}/{name}/scores") for name in ("part", "out")
    )
    assert (
        set()
        < set(subset_df["customer_id", "probability"].collect())
        < set(full_df["customer_id", "probability"].collect())
    )
    assert run(
        f"drift-exports {tmp_path}/digits.csv {tmp_path}/train {tmp_path}/drift {options}"
    ) == {"retrain": 1}

    assert (
        run(f"train {tmp_path}/train {tmp_path}/test --preprocessing 1 {options}")[
            "version"
        ]
        == 2
    )
    retrain_result = run(
        f"retrain {source} {tmp_path}/train {tmp_path}/test {tmp_path}/psi.json --threshold 5 {options}"
    )
    assert retrain_result["decision"] == "stop"


def test_commands_run_on_parquet_source_tables(run, awkward_dir, tmp_path):
    options = f"--workspace {tmp_path}/w"
    assert (
        run(f"adopt {awkward_dir}/model_versions.parquet {options}")["picks"][
            "churn_log_reg"
        ]["version"]
        == 10
    )
    statuses = run(
        f"predict {awkward_dir}/predict_requests.parquet {tmp_path}/answers {options}"
    )
    assert set(statuses) == {"ok", "rejected"}
    assert (
        run(f"encode {awkward_dir}/subscriber_feed.parquet {tmp_path}/new {options}")[
            "n_encoded"
        ]
        > 0
    )
    drift = run(
        f"drift {awkward_dir}/train_vectors.parquet {tmp_path}/new/features {tmp_path}/psi.json {options}"
    )
    assert run(f"decide {tmp_path}/psi.json") == {
        "status": "ok",
        "psi": drift["psi"],
        "decision": "retrain",
    }
    assert run(f"query best_runs {awkward_dir} --to {tmp_path}/best")["n_rows"] > 0
    run(f"history {tmp_path}/history {options}")
    assert (tmp_path / "history" / "metrics" / "experiment_folder=drift").is_dir()
    run(
        f"stream-hourly {awkward_dir}/predict_requests.parquet {tmp_path}/hourly {options}"
    )
    assert (tmp_path / "hourly" / "table").is_dir()
    scorer_status = run(f"status {options}")["scorers"][f"{tmp_path}/hourly"]
    assert (scorer_status["healthy"], scorer_status["model_version"]) == (
        True,
        10,
    ) and scorer_status["last_loaded"]


def test_invalid_input_exits_with_error_message(run, awkward_dir, tmp_path):
    options = f"--workspace {tmp_path}/w"
    vectors_path = f"{awkward_dir}/train_vectors.parquet"
    assert "two bins" in run(
        f"drift {vectors_path} {vectors_path} {tmp_path}/psi.json --bins 0 {options}",
        status=1,
    )
    assert "lacks request_id" in run(
        f"predict {vectors_path} {tmp_path}/out {options}", status=1
    )
    assert "lacks record_id" in run(
        f"stream-encoder {vectors_path} {tmp_path}/out", status=1
    )
    assert "does not exist" in run(
        f"train {tmp_path}/absent {vectors_path} {options}", status=1
    )


def test_queries_command_lists_every_query(capsys):
    assert cli.main(["queries"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(catalogue())


def test_every_command_declares_the_arguments_it_reads():
    for command, arguments in cli._COMMANDS.values():
        declared = {argument.lstrip("-").replace("-", "_") for argument in arguments}
        assert (
            set(re.findall(r"args\.(\w+)", inspect.getsource(command))) <= declared
        ), command.__name__
