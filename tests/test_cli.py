from __future__ import annotations

import inspect

import pyarrow.parquet as pq
import pytest

from carekin import cli
from carekin.sources.outputs import Output
from tests import odd_tables


def test_every_job_parameter_has_cli_option(capsys):
    parser = cli.build_parser()
    for name, job in cli.JOBS.items():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        help_text = capsys.readouterr().out
        for parameter in set(inspect.signature(job).parameters) - {"spark", "database"}:
            assert f"--{parameter.replace('_', '-')}" in help_text, name


def test_job_prints_and_writes_result(spark, odd, tmp_path, capsys):
    arguments = [
        "--source",
        odd,
        "--person-id",
        "5000",
        "--k",
        "2",
        "--output",
        str(tmp_path),
    ]
    assert cli.main(["similar-jaccard", *arguments]) == 0
    assert "5002" in capsys.readouterr().out
    assert Output(spark, tmp_path).current().read("result").count() == 2


def test_streaming_job_processes_available_files(spark, tmp_path, capsys):
    (tmp_path / "prediction_line").mkdir()
    lines = odd_tables.to_arrow_table(
        "prediction_line", odd_tables.build()["prediction_line"]
    )
    pq.write_table(lines, tmp_path / "prediction_line" / "first.parquet")
    assert (
        cli.main(
            [
                "track-auc",
                "--arrivals",
                str(tmp_path),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert "upside down" in capsys.readouterr().out


def test_invalid_input_prints_clear_error_message(spark, tmp_path, capsys):
    assert cli.main(["similarity-report-run", "--source", str(tmp_path)]) == 2
    assert "table person is missing" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        cli.main(
            ["similarity-report-run", "--source", str(tmp_path), "--person-id", "abc"]
        )
    assert "--person-id: invalid int value: 'abc'" in capsys.readouterr().err
