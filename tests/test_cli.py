"""Test running queries from the command line with parameters and rules."""

import pytest

from leadledger.cli import main
from leadledger.sources.tables import read_table
from tests.support import collect_sorted_rows, touch, write_tables


@pytest.fixture
def leads_of(spark, tmp_path):
    touches = [
        touch("a", "2025-01-10", affid="9_1", country="es"),
        touch("b", "2025-02-10", affid="9_2", country="vn", action="signup"),
        touch("c", "2025-05-10", affid="7_1"),
    ]
    data_dir = write_tables(tmp_path / "tables", touches=touches)

    def run_query(query_name, *options):
        main(["query", query_name, data_dir, "--output-dir", str(tmp_path), *options])
        return [
            partner
            for partner, in collect_sorted_rows(
                read_table(spark, str(tmp_path), query_name), "partner_id"
            )
        ]

    return run_query


def test_passes_list_and_date_parameters_to_query(leads_of):
    assert leads_of("mart_slice", "--set", "countries=es,vn", "networks=none") == [
        "9_1"
    ]
    assert leads_of(
        "date_window_mart", "--set", "start=2025-01-01", "--set", "end=2025-05-10"
    ) == ["9_1"]


def test_passes_rules_to_query(leads_of, tmp_path):
    (tmp_path / "rules.json").write_text('{"lead_actions": ["signup"]}')
    assert leads_of("staging_leads", "--rules", str(tmp_path / "rules.json")) == ["9_2"]


@pytest.mark.parametrize(
    ("setting", "complaint"),
    [
        ("begin=2025-01-01", "for start, end"),
        ("start", "NAME=VALUE"),
        ("start=May", "'May'"),
    ],
)
def test_invalid_parameter_exits_with_error_message(leads_of, setting, complaint):
    with pytest.raises(SystemExit, match=complaint):
        leads_of("date_window_mart", "--set", setting)


def test_list_command_shows_query_parameters(capsys):
    main(["list"])
    assert "--set countries=... networks=... partners=...\n" in capsys.readouterr().out
