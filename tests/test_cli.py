"""Tests for the command-line interface."""

import datetime

import pytest

from scorelab import cli


def parse_cli_args(*arguments):
    return cli.build_parser().parse_args([*arguments, "--data-dir", "in"])


def test_every_job_is_listed_in_help_and_has_docstring():
    help_text = cli.build_parser().format_help()
    assert all(
        name in help_text and job.__doc__ for name, job in cli.discover_jobs().items()
    )


@pytest.mark.parametrize(
    "arguments",
    [["temporal_split"], ["decision_map", "--costs", "price=1"], ["no_such_job"]],
)
def test_invalid_arguments_exit_before_spark_starts(arguments):
    with pytest.raises(SystemExit):
        parse_cli_args(*arguments)


def test_job_prints_or_saves_result(spark, small_data, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    cli.main(["class_balance", "--data-dir", small_data])
    assert "non_responder" in capsys.readouterr().out
    cli.main(
        [
            "top_k_metrics",
            "--data-dir",
            small_data,
            "--shares",
            "0.5",
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert {
        row.top_pct for row in spark.read.parquet(str(tmp_path / "result")).collect()
    } == {50}
