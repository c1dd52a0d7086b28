"""Test the pipeline from export file ingestion to spreadsheet output. The malformed lines here are synthetic."""

import csv
from datetime import date
from pathlib import Path

import pytest

from leadledger.cli import main
from leadledger.functions.times import on_days
from leadledger.ingest import daily_feeds, queries
from leadledger.ingest.lines import parse_valid_rows, rejected_rows
from leadledger.ingest.raw_layer import ExportError, Exports, validate_time_formats
from leadledger.ingest.refresh import LAYERS, LayerError, RefreshPipeline
from leadledger.plans.queries import date_window_mart
from leadledger.sources.export_files import read_export_files, restore_export_files
from leadledger.sources.formats import FORMATS
from leadledger.sources.schemas import EVENT_FEEDS
from leadledger.sources.spreadsheet import write_spreadsheet
from leadledger.sources.tables import read_table, table_path
from tests.support import (
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    touch,
    write_tables,
)

EXPORTS = {
    "touches": [
        "1;c1;CPA;;;;;registration;7-03-2025 9:05:00;7_1.5;mx;",
        "2;c2;CPA;;;;;login;31-02-2025 00:00:00;7_2;mx;",
    ],
    "messages": ["1;c1;1;hello;success;email;delivrd;08-03-2025"],
    "conversions": [
        "1;2025-03-09 10:00:00;;sale;email;;c1;Broker MX;Finance MX;mx;12.5;USD;"
    ],
    "payouts": ["1;2025-03-07 10:00:00;;1;5;mx;USD;13;9;7;1.5;7_1.5"],
    "email_rates": ["2025-01-01;;0.0008"],
}


def write_exports(export_dir: Path, exports: dict[str, list[str]]) -> str:
    export_dir.mkdir()
    for feed, feed_format in FORMATS.items():
        (export_dir / f"{feed} export (1).csv").write_text(
            "\n".join([feed_format.header, *exports.get(feed, [])]) + "\n"
        )
    return str(export_dir)


def read_spreadsheet_rows(csv_path: Path) -> list[dict[str, str]]:
    with csv_path.open(encoding="utf-8-sig", newline="") as csv_file:
        return list(csv.DictReader(csv_file, delimiter=";"))


def read_exported_rows(output_dir: Path) -> list[dict[str, str]]:
    return read_spreadsheet_rows(output_dir / "export" / "partner_mart.csv")


def make_feed_lines_df(spark, feed, *lines):
    numbered_lines = enumerate(["header", *lines], start=1)
    rows = [
        dict(feed=feed, file_name="f.csv", line_no=line_no, line=line)
        for line_no, line in numbered_lines
    ]
    return make_df(spark, "feed_lines", rows)


def test_lines_are_skipped_accepted_or_rejected_with_leftmost_error(spark):
    malformed_lines = [
        "\t",
        "2025-01-01;mx;a;b;x;y;1",
        "1-1-2025;mx;a;b;x;0;1",
        "x;;;;;;;",
    ]
    lines_df = make_feed_lines_df(
        spark, "ad_events", '2025-01-01; mx;"NA;null;;;1.5', "", "   ", *malformed_lines
    )
    assert collect_sorted_rows(parse_valid_rows(lines_df, "ad_events")) == [
        (2, date(2025, 1, 1), " mx", '"NA', "null", None, None, 1.5)
    ]
    assert collect_sorted_rows(
        rejected_rows(lines_df), "line_no", "reason", "bad_column"
    ) == [
        (5, "field_count", None),
        (6, "bad_number", "transactions"),
        (7, "bad_time", "date"),
        (8, "field_count", None),
    ]


def test_null_markers_parse_as_null_for_all_field_types(spark):
    lines_df = make_feed_lines_df(spark, "ad_events", "NA;NA;NAN;null;null;;1")
    assert collect_sorted_rows(rejected_rows(lines_df), "bad_column") == [("date",)]
    assert collect_sorted_rows(rejected_rows(lines_df, null_words=["NA", "null"])) == []
    valid_df = parse_valid_rows(lines_df, "ad_events", null_words=["NA", "null"])
    assert collect_sorted_rows(valid_df) == [
        (2, None, None, "NAN", None, None, None, 1)
    ]


def test_strict_mode_fails_on_invalid_time_even_after_invalid_number(spark):
    validate_time_formats(
        make_feed_lines_df(spark, "messages", "x;c;1;;;;;01-01-2025", "cut;short")
    )
    with pytest.raises(ExportError, match="f.csv, line 2: unreadable time"):
        validate_time_formats(
            make_feed_lines_df(spark, "messages", "x;c;1;;;;;2025-01-01")
        )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    file_names = ["crm +50% (2).csv", "crm +50% (10).csv"]
    expected = [
        (name, line_no, f"{name} {line_no}" if line_no % 7 else "")
        for name in file_names
        for line_no in range(1, 301)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "readme.txt").write_text("not an export")
    for name, line_ending in zip(file_names, ["\r\n", "\n"]):
        text = line_ending.join(
            line for file_name, _, line in expected if file_name == name
        )
        (tmp_path / "in" / name).write_bytes(text.encode("utf-8-sig"))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines_df = read_export_files(
            spark, str(tmp_path / "in"), str(tmp_path / "scratch"), {"touches": "crm"}
        )
    assert collect_sorted_rows(lines_df) == [
        (seq, "touches", *row) for seq, row in enumerate(expected, start=1)
    ]


def test_archived_lines_round_trip_through_multipart_restore(
    spark, messy_dir, tmp_path
):
    archive_df = read_table(spark, messy_dir, "feed_lines").filter("feed != 'notes'")
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.files.maxRecordsPerFile": "200",
        },
    ):
        restore_export_files(archive_df, str(tmp_path / "files"))
    restored_df = read_export_files(
        spark, str(tmp_path / "files"), str(tmp_path / "scratch")
    )
    assert collect_sorted_rows(restored_df.drop("seq")) == collect_sorted_rows(
        archive_df.drop("seq")
    )


def test_refresh_can_stop_resume_and_overwrite_output(spark, tmp_path):
    output_dir = tmp_path / "out"
    previous_exports = {
        "touches": ["9;old;CPA;;;;;login;1-1-2024 0:0:0;99_;co;", "broken"]
    }
    main(
        [
            "refresh",
            write_exports(tmp_path / "earlier", previous_exports),
            str(output_dir),
        ]
    )
    assert [row["partner_id"] for row in read_exported_rows(output_dir)] == ["99_"]

    pipeline = RefreshPipeline(
        spark, Exports(write_exports(tmp_path / "in", EXPORTS)), str(output_dir)
    )
    pipeline.run(stop_after="raw")
    with pytest.raises(LayerError, match="staging layer is incomplete or out of date"):
        pipeline.run(start_at="mart")
    RefreshPipeline(
        spark, Exports(str(tmp_path / "no longer there")), str(output_dir)
    ).resume()

    assert pipeline.complete_layers() == LAYERS
    (row,) = read_exported_rows(output_dir)
    expected = dict(
        partner_id="7_1.5",
        network_id="7",
        all_leads="1",
        cost_email="0,0008",
        profit_tot="-0,5008",
    )
    assert len(row) == 26 and expected.items() <= row.items()
    quarantine_df = read_table(spark, pipeline.folder("raw"), "rejected_lines")
    assert collect_sorted_rows(quarantine_df, "file_name", "line_no", "reason") == [
        ("touches export (1).csv", 3, "bad_time")
    ]

    pipeline.run(start_at="staging")
    assert read_exported_rows(output_dir) == [row]


def test_raw_layer_preserves_seq_file_name_and_line_number_of_archived_lines(
    spark, messy_dir, tmp_path
):
    # Each messy feed interleaves lines from two files, so sorting by file name cannot recover their order.
    queries.raw_layer_load(spark, messy_dir, str(tmp_path / "alone"))
    RefreshPipeline(spark, Exports(messy_dir), str(tmp_path)).run(stop_after="raw")
    loaders = {feed: getattr(queries, f"load_{feed}") for feed in EVENT_FEEDS}
    for table_name, loader in (
        loaders | {"rejected_lines": queries.rejected_lines}
    ).items():
        stored_rows = [
            collect_sorted_rows(
                spark.read.parquet(table_path(str(tmp_path / layer), table_name))
            )
            for layer in ("alone", "raw")
        ]
        assert stored_rows == [collect_sorted_rows(loader(spark, messy_dir))] * 2


def test_warehouse_reports_date_range_using_daily_exchange_rates(spark, tmp_path):
    sms_lines = [
        f"1;c1;{day};hello;success;sms;delivrd;{day}-03-2025" for day in (8, 20, 31)
    ]
    login_template = "3;c3;google;;;;;login;25-03-2025 0:0:0;{};"
    exports = EXPORTS | {
        "ad_events": ["2025-03-09;mx;7_1.5;ad_impression;;;1"],
        "touches": [
            *EXPORTS["touches"],
            *map(login_template.format, ["7_1.5;mx", "7_1.5;co", "70_;mx"]),
        ],
        "messages": sms_lines,
        "sms_rates": ["mx;2025-01-01;;82"],
        "fx_rates": ["2025-03-10;20.5", "2025-03-15;0", "2025-03-31;10.25"],
    }
    export_dir = write_exports(tmp_path / "in", exports)
    warehouse_dir = tmp_path / "warehouse"
    csv_path = tmp_path / "my.csv"
    main(["load", export_dir, str(warehouse_dir)])
    files_before = set(warehouse_dir.rglob("*"))

    report_args = [
        "--start",
        "2025-03-08",
        "--end",
        "2025-03-31",
        "--countries",
        "mx",
        "--networks",
        "7",
    ]
    main(["report", str(warehouse_dir), str(csv_path), *report_args])
    assert [
        (row["partner_id"], row["all_leads"], row["cost_sms"])
        for row in read_spreadsheet_rows(csv_path)
    ] == [("7_1.5", "1", "6,0")]
    assert set(warehouse_dir.rglob("*")) == files_before
    assert collect_sorted_rows(
        read_table(spark, str(warehouse_dir), "rejected_lines"), "reason"
    ) == [("bad_time",)]

    plan_lines = get_physical_plan(
        date_window_mart(spark, str(warehouse_dir))
    ).splitlines()
    pruned_scans = [
        line for line in plan_lines if "PartitionFilters: [isnotnull(day" in line
    ]
    assert [
        sum(f"/{feed}.parquet" in scan for scan in pruned_scans) for feed in EVENT_FEEDS
    ] == [1, 1, 2, 1, 1]

    main(["refresh", export_dir, str(tmp_path / "out"), "--daily-fx"])
    assert [row["cost_sms"] for row in read_exported_rows(tmp_path / "out")] == [
        "0,0",
        "0,0",
        "14,0",
    ]


def test_refresh_fails_on_unexpected_header(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "email_rates.csv").write_text(
        "dt_to (<);dt_from (>=);cost_usd\n2025-02-01;2025-01-01;1\n"
    )
    with pytest.raises(SystemExit, match="email_rates.csv, line 1: unexpected header"):
        main(["refresh", str(tmp_path / "in"), str(tmp_path / "out")])
    assert not (tmp_path / "out" / "raw").exists()


def test_refresh_fails_on_missing_file_unless_feed_is_optional(spark, tmp_path):
    unmatched_prefix_args = [
        "--prefix",
        "touches=crm",
        "--prefix",
        "payouts=charges",
        "--optional",
        "payouts",
    ]
    with pytest.raises(SystemExit, match="no export file for touches$"):
        main(
            [
                "refresh",
                write_exports(tmp_path / "in", EXPORTS),
                str(tmp_path / "out"),
                *unmatched_prefix_args,
            ]
        )


def test_spreadsheet_strings_round_trip_with_minimal_quoting(spark, tmp_path):
    names = [
        " padded ",
        "#1",
        'a"b',
        "a;b",
        "a\\",
        "line\nbreak",
        "line\r\nbreak",
        "line\rbreak",
        "v1.5",
        "ü",
    ]
    df = spark.createDataFrame(
        [(name, None) for name in names], "name string, ratio double"
    )
    csv_path = tmp_path / "out.csv"
    written_df = write_spreadsheet(df, str(csv_path), ["name"])
    assert csv_path.read_bytes().startswith(b"\xef\xbb\xbfname;ratio\n padded ;\n")
    with csv_path.open(encoding="utf-8-sig", newline="") as csv_file:
        assert list(csv.reader(csv_file, delimiter=";"))[1:] == [
            [name, ""] for name in sorted(names)
        ]
    assert collect_sorted_rows(written_df) == collect_sorted_rows(df)


@pytest.mark.parametrize("rows", [0, 250])
def test_spreadsheet_parts_merge_into_one_file_with_single_bom_and_header(
    spark, tmp_path, rows
):
    csv_path = tmp_path / "out.csv"
    csv_path.write_text("the previous export")
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.files.maxRecordsPerFile": "20",
        },
    ):
        written_df = write_spreadsheet(
            spark.range(rows).repartition(3), str(csv_path), ["id"]
        )
    assert len(written_df.inputFiles()) > rows // 20
    assert csv_path.read_bytes() == b"\xef\xbb\xbfid\n" + b"".join(
        b"%d\n" % row for row in range(rows)
    )
    assert list(tmp_path.glob("[!.]*")) == [csv_path]


def test_reloading_one_day_leaves_other_partitions_unchanged(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    reload_day = date(2025, 1, 2)
    initial_touches = [
        touch("a", "2025-01-01"),
        touch("b", "2025-01-02 23:59"),
        touch("c", None),
    ]
    new_touches = [
        touch("x", "2025-01-01"),
        touch("y", "2025-01-02"),
        touch("z", "2025-01-02"),
    ]
    queries.date_partitioned_feeds(
        spark, write_tables(tmp_path / "before", touches=initial_touches), output_dir
    )
    first_day_files = set(tmp_path.glob("out/touches.parquet/day=2025-01-01/*"))

    report_df = queries.date_partitioned_feeds(
        spark,
        write_tables(tmp_path / "after", touches=new_touches),
        output_dir,
        [reload_day],
    )

    assert collect_sorted_rows(report_df, "day", "stored_rows") == [
        (None, 1),
        (date(2025, 1, 1), 1),
        (reload_day, 2),
    ]
    assert first_day_files and first_day_files == set(
        tmp_path.glob("out/touches.parquet/day=2025-01-01/*")
    )
    reloaded_df = daily_feeds.read_feed(
        spark, output_dir, "touches", (reload_day, date(2025, 1, 3))
    )
    assert collect_sorted_rows(reloaded_df, "crm_id") == [("y",), ("z",)]


def test_partition_overwrite_handles_empty_and_null_days(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    days = [date(2025, 1, 2), date(2025, 1, 3), None]
    initial_touches = [
        touch("a", "2025-01-01"),
        touch("b", "2025-01-02"),
        touch("c", None),
    ]
    daily_feeds.store_feed(
        make_df(spark, "touches", initial_touches), output_dir, "touches"
    )
    replacement_df = read_table(
        spark, write_tables(tmp_path / "after", touches=[touch("x", None)]), "touches"
    )

    daily_feeds.overwrite_day_partitions(replacement_df, output_dir, "touches", days)
    assert collect_sorted_rows(read_table(spark, output_dir, "touches"), "crm_id") == [
        ("a",),
        ("x",),
    ]
    daily_feeds.overwrite_day_partitions(
        replacement_df.limit(0), output_dir, "touches", [None]
    )
    assert collect_sorted_rows(read_table(spark, output_dir, "touches"), "crm_id") == [
        ("a",)
    ]

    pushed_filters = get_physical_plan(
        replacement_df.filter(on_days(replacement_df.created_at, days))
    ).partition("PushedFilters")[2]
    assert (
        "LessThan(created_at,2025-01-04" in pushed_filters
        and "IsNull(created_at)" in pushed_filters
    )
