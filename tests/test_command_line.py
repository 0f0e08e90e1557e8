"""Parameters given on the command line reach the report with the right types, and rows are printed in order."""

import pytest

from shoplens import __main__ as command
from shoplens.plans import behaviour_reports, segment_reports


def test_settings_take_the_type_of_the_usual_value():
    assert command.parameters(segment_reports.run_users_in_country, ["country=DE"]) == {"country": "DE"}
    values = command.parameters(behaviour_reports.run_frequent_session_paths, ["min_share=0.2", "max_length=3", "gap_minutes=7.5"])
    assert values == {"min_share": 0.2, "max_length": 3, "gap_minutes": 7.5}
    with pytest.raises(ValueError):
        command.parameters(segment_reports.run_users_in_country, ["tables_dir=/elsewhere"])


def test_rows_are_printed_in_order(spark, data_root, capsys):
    command.main(["daily_gmv", f"{data_root}/sf0.001", "--rows", "50"])
    days = [line.split("|")[1] for line in capsys.readouterr().out.splitlines() if line.startswith("|2025")]
    assert len(days) == 50 and days == sorted(days)
