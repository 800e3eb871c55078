"""Tests for the CLI and shared directory resolution."""

from types import SimpleNamespace

import pytest

from pitchframe import cli
from pitchframe.operators.dataset import generate_situations
from pitchframe.plans.tracking import decision_frames
from pitchframe.session import get_shared_dir
from pitchframe.sources.dataset_csv import read_dataset
from pitchframe.sources.tables import read_table


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)

    def run_cli(*args):
        cli.main(list(map(str, args)))
        return capsys.readouterr().out

    return run_cli


def test_generate_reports_written_row_count(spark, run, folder):
    assert "40 situations" in run("generate", "--rows", 40, "--dataset-dir", folder)
    assert read_dataset(spark, folder).count() == 40


def test_advise_and_scoring_job_use_trained_model(spark, run, odd_dir, folder):
    model_args = ("--model-dir", f"{folder}/model")
    report = run(
        "train",
        "--rows",
        200,
        "--epochs",
        2,
        "--dataset-dir",
        f"{folder}/data",
        *model_args,
    )
    assert "Epochs trained: 2" in report
    output = run("advise", 70, 25, 2, 75, 45, *model_args)
    assert "recommended_strategy" in output and "data 200 rows" in output
    run("run", "score_requests", odd_dir, "--out-dir", f"{folder}/answers", *model_args)
    assert read_table(spark, f"{folder}/answers").count() == 200


def test_jobs_are_listed_and_reject_unsupported_directory_options(run, odd_dir):
    assert "running_score" in run("jobs")
    with pytest.raises(SystemExit, match="takes no --out-dir"):
        run("run", "running_score", odd_dir, "--out-dir", "anywhere")


def test_missing_model_exits_with_clear_error(run, odd_dir, folder):
    with pytest.raises(SystemExit, match="no complete model"):
        run("run", "match_advice", odd_dir, "--model-dir", folder)


def test_advise_trains_model_if_missing(run, folder):
    options = ("--model-dir", folder, "--dataset-dir", f"{folder}/data", "--epochs", 1)
    assert "data 90 rows" in run("advise", 70, 25, 2, 75, 45, "--rows", 90, *options)


def make_fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_dir_must_be_configured_on_cluster():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert get_shared_dir(session) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_cluster_session({}))
