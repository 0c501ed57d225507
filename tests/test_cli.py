from datetime import date

import pandas as pd
import pytest

from feedgauge import cli
from feedgauge.jobs import comparisons


@pytest.fixture
def main(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return cli.main


def parse_command(command: str) -> dict:
    return vars(cli.build_parser().parse_args(command.split()))


def test_every_job_prints_help(capsys):
    for arguments in [[], *([name] for name in cli.discover_jobs())]:
        with pytest.raises(SystemExit, match="0"):
            cli.main([*arguments, "--help"])
        assert "usage: feedgauge" in capsys.readouterr().out


def test_arguments_are_parsed_by_type():
    options = parse_command(
        "bootstrap_difference tables --start 2023-02-01 --pairs 0:1 2:3 --seed 7"
    )
    assert options["job"] is comparisons.bootstrap_difference
    assert options["start"] == date(2023, 2, 1)
    assert (options["pairs"], options["seed"]) == ([(0, 1), (2, 3)], 7)


def test_run_date_defaults_to_today():
    assert parse_command("kpi_report tables")["run_date"] == date.today()


def test_jdbc_options_are_read_from_environment(monkeypatch):
    monkeypatch.setenv(cli.JDBC_OPTIONS_ENV_VAR, '{"fetchsize": "5"}')
    database = parse_command("database_extract jdbc:example")["database"]
    assert (database.url, database.options) == ("jdbc:example", {"fetchsize": "5"})


def test_result_is_printed_or_saved(main, small_tables, tmp_path, capsys):
    command = ["kpi_report_message", small_tables, "--run-date", "2023-01-10"]
    main(command)
    assert "Report for      2023-01-09" in capsys.readouterr().out
    main(["--save", str(tmp_path / "result"), *command])
    assert len(pd.read_parquet(tmp_path / "result")) == 8
