"""End-to-end tests of the batch jobs against hand-computed results."""

import csv
import json
import logging
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from herdline import cli
from herdline.commodities import STANDARD_LABELS, build_label_lookup
from herdline.jobs import (
    boundary_updates,
    county_inventory,
    region_centroids,
    trade_quarantine,
    trade_repair,
    trade_series,
)
from herdline.operators.trade import labels, series
from herdline.settings import AnalysisWindow
from herdline.sources.sinks import write_csv
from tests.builders import (
    HEADER,
    LABELS,
    box,
    county,
    feature,
    figure,
    make_response,
    table,
    trade,
    write_table,
)
from tests.support import assert_same_rows, task_metrics

REPORT = f"""Any title
{HEADER}
2019-10-01,AA,Montana,1000,10
2019-10-01,AA,Montana,1000,10
2019-10-01,AB,Montana,500,
2024-09-30,B,Idaho,300,0
2024-09-01,B,Idaho,0,2
2019-09-30,B,Idaho,1,1
2024-10-01,B,Idaho,1,1
2024-10-01,B,Idaho,1,1
2024-10-01,B,Idaho,2,1
,B,Idaho,1,1
2020-01-01,B,,1,1
2020-01-01,B,Idaho,,1
2020-01-01,B,Idaho,-1,1
2020-01-01,B,Idaho,1,-1
2020-01-01,X,Idaho,7,1
2020-01-01,b,Idaho,7,1
"""
MONTANA = "Montana_Bovine_Export_alpha"
IDAHO = "Idaho_Bovine_Export_beta"


@pytest.fixture
def lookup(spark):
    return build_label_lookup(spark, LABELS)


@pytest.fixture
def reports_dir(tmp_path):
    directory = tmp_path / "reports"
    directory.mkdir()
    (directory / "bovine_exports.csv").write_text(REPORT)
    return directory


def read_stored_audits(output_dir: Path) -> dict[str, list[tuple]]:
    return {
        audit_dir.name: [
            tuple(json.loads(line).values())
            for part_file in sorted(audit_dir.glob("part-*"))
            for line in part_file.read_text().splitlines()
        ]
        for audit_dir in (output_dir / "audits").iterdir()
    }


def test_trade_job_builds_series_and_audits_every_stage(
    spark, lookup, reports_dir, tmp_path, caplog
):
    series_df = trade_series.run(spark, str(reports_dir), lookup, str(tmp_path))
    assert_same_rows(
        series_df.select(
            "series_id", "year_month", "period", *series.SERIES_TOTALS, "avg_unit_price"
        ),
        [
            (MONTANA, "2019-10", date(2019, 10, 1), 2500, 20, 3, 125.0),
            (IDAHO, "2024-09", date(2024, 9, 1), 0, 2, 1, 0.0),
            (IDAHO, "2024-09", date(2024, 9, 30), 300, 0, 1, 0.0),
        ],
    )
    audits = read_stored_audits(tmp_path)
    outside_window = [(row[1], row[4]) for row in audits.pop("rows_outside_window")]
    assert sorted(outside_window) == [
        ("2019-09-30", 1),
        ("2024-10-01", 1),
        ("2024-10-01", 1),
        ("2024-10-01", 2),
    ]
    assert audits == {
        "date_window": [(16, 1, 11, 5, "2019-10-01", "2024-09-30")],
        "null_counts": [("state", 1), ("value", 1), ("quantity", 1)],
        "rows_per_year": [(2019, 3), (2020, 2), (2024, 2)],
        "unmapped_commodities": [("b",)],
        "excluded_commodities": [("X",)],
        "labelling": [(7, 5, 2)],
        "rows_per_label": [("alpha", 3), ("beta", 2)],
        "series_count": [(3, 2)],
        "top_series": [(MONTANA, 2500), (IDAHO, 300)],
        "coverage": [(1.5, 2, 0, 2)],
        "labels_present": [("alpha",), ("beta",)],
    }
    warnings = [
        record.getMessage()
        for record in caplog.records
        if record.levelno == logging.WARNING
    ]
    expected_suffix = f"1 in all, listed in {tmp_path}/audits/unmapped_commodities"
    assert warnings == [
        'unmapped commodities:\n  {"commodity":"b"}\n  ' + expected_suffix
    ]


def test_all_unmapped_commodities_are_written_and_counted_in_warning(
    spark, lookup, tmp_path, caplog
):
    unmapped = [f"Unknown {i:02d}" for i in range(35)]
    trade_df = table(
        spark, "trade_records", [trade(commodity=commodity) for commodity in unmapped]
    )
    trade_series.build_series(trade_df, lookup, str(tmp_path))
    audits = read_stored_audits(tmp_path)
    assert audits.keys() == {
        "date_window",
        "null_counts",
        "unmapped_commodities",
        "labelling",
    }
    assert audits["unmapped_commodities"] == [(commodity,) for commodity in unmapped]
    assert f"35 in all, listed in {tmp_path}/audits/unmapped_commodities" in caplog.text


def test_dropped_rows_do_not_overflow_sums_or_inflate_pre_aggregation(
    spark, lookup, tmp_path
):
    invalid_overrides = [
        {"period": date(2001, 1, 1)},
        {"state": None},
        {"quantity": -(2**63)},
        {"commodity": "X"},
    ]
    dropped_rows = [
        trade(value=2**62 + i, **overrides)
        for overrides in invalid_overrides
        for i in range(50)
    ]
    trade_df = table(
        spark, "trade_records", [trade(), trade(quantity=None), *dropped_rows]
    )
    series_df = trade_series.build_series(trade_df, lookup, str(tmp_path))
    assert_same_rows(series_df.select(*series.SERIES_TOTALS), [(200, 1, 2)])
    assert labels.pre_aggregate(trade_df, lookup).count() == 6


def test_repair_applies_only_unambiguous_corrections(spark, tmp_path, caplog):
    lookup = build_label_lookup(
        spark, {"Steers": "steer", "Heifers": "heifer", "Bison": None, "Bisen": "other"}
    )
    cases = [
        ("Idaho", "Steers", "Idaho", "Steers", "steer"),
        ("Idaho", "STEERS", "Idaho", "Steers", "steer"),
        ("IDAHO ", "Héifer", "Idaho", "Heifers", "heifer"),
        ("Idaho", "Bisons", "Idaho", "Bison", None),
        ("Idaho", "Bisan", "Idaho", "Bisan", None),
        ("Idahoe", "Ste", "Idahoe", "Ste", None),
        (None, None, None, None, None),
    ]
    rows = [
        trade(state=case[0], commodity=case[1], record_id=i)
        for i, case in enumerate(cases)
    ]
    input_df = table(spark, "trade_records", rows + rows[:2])
    repaired_df = trade_repair.run(input_df, lookup, str(tmp_path))
    assert_same_rows(
        repaired_df.select("state", "commodity", "commodity_label"),
        [case[2:] for case in cases],
    )
    assert {
        name: sorted(audit_rows)
        for name, audit_rows in read_stored_audits(tmp_path).items()
    } == {
        "replaced_states": [("IDAHO ", "Idaho", 1)],
        "replaced_commodities": [
            ("Bisons", "Bison", 1),
            ("Héifer", "Heifers", 1),
            ("STEERS", "Steers", 1),
        ],
        "unmapped_commodities": [("Bisan", 1), ("Ste", 1)],
    }
    assert "2 in all" in caplog.text
    rerun_df = trade_repair.run(
        repaired_df.select(input_df.columns), lookup, f"{tmp_path}/again"
    )
    assert rerun_df.dropna(
        how="all", subset=["state_before", "commodity_before"]
    ).isEmpty()


def test_trade_job_logs_and_raises_errors(spark, lookup, reports_dir, tmp_path, caplog):
    with pytest.raises(AnalysisException):
        trade_series.run(spark, str(tmp_path / "missing"), lookup, str(tmp_path))
    assert "the trade series job failed" in caplog.text
    with pytest.raises(ValueError, match="more than once"):
        trade_series.run(spark, str(reports_dir), lookup.union(lookup), str(tmp_path))


def test_series_support_monthly_grain_and_custom_window(spark, lookup):
    window = AnalysisWindow(date(2010, 12, 15), date(2011, 1, 31))
    days = [date(2010, 12, 14), date(2010, 12, 15), date(2011, 1, 1), date(2011, 1, 31)]
    labelled_df = labels.clean_and_label(
        table(spark, "trade_records", map(trade, days)), lookup, window
    )
    assert_same_rows(
        series.coverage(series.build_series_table(labelled_df), window),
        [(IDAHO, 3, False)],
    )
    assert_same_rows(
        series.coverage(
            series.build_series_table(labelled_df, whole_months=True), window
        ),
        [(IDAHO, 2, True)],
    )
    with pytest.raises(ValueError, match="before its start"):
        AnalysisWindow(window.end, window.start)


def test_publish_overwrites_previous_and_partial_output(spark, lookup, tmp_path):
    def publish(*rows):
        labelled_df = labels.clean_and_label(
            table(spark, "trade_records", rows), lookup
        )
        return trade_series.publish_series(
            series.build_series_table(labelled_df), str(tmp_path / "new")
        )

    publish(trade(animal_type="Equine"), trade(date(2021, 1, 1)))
    (tmp_path / "new/series/_temporary/0").mkdir(parents=True)
    assert_same_rows(
        publish(trade(), trade()), [("Bovine", "Export", 2020, 1, 2, 200, 2)]
    )
    partition_dirs = [
        str(path.parent.relative_to(tmp_path)) for path in tmp_path.rglob("*.parquet")
    ]
    assert partition_dirs == [
        "new/series/animal_type=Bovine/flow_type=Export/year=2020"
    ]


def test_sink_does_not_overwrite_unrelated_files(spark, tmp_path):
    notes_file = tmp_path / "notes.txt"
    notes_file.write_text("keep")
    for target in (tmp_path, notes_file):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), str(target))
    assert notes_file.read_text() == "keep"


def test_quarantine_preserves_rows_and_rerun_overwrites_both_tables(
    spark, lookup, tmp_path
):
    trade_quarantine.run(
        table(spark, "trade_records", [trade(), trade(None)]), lookup, str(tmp_path)
    )
    trade_df = table(
        spark, "trade_records", [trade(quantity=None), trade(value=-1, quantity=None)]
    )
    trade_quarantine.run(trade_df, lookup, str(tmp_path))
    valid_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/trade_rows/table={name}")
        for name in ("kept", "quarantine")
    )
    valid_row, invalid_row = trade_df.collect()
    assert_same_rows(valid_df, [(*valid_row, "beta", "kept")])
    assert_same_rows(quarantined_df, [(*invalid_row, "beta", "negative")])


def test_quarantine_writes_without_buffering_and_restores_spark_conf(
    spark, lookup, tmp_path
):
    trade_df = table(spark, "trade_records", [trade(), trade(None)] * 50).coalesce(1)
    original_conf = spark.conf.getAll
    with task_metrics(spark, tmp_path / "log") as tasks:
        labels.with_cleaning_outcome(trade_df, lookup).write.parquet(
            f"{tmp_path}/one_table"
        )
        trade_quarantine.run(trade_df, lookup, str(tmp_path))
    baseline_peak, quarantine_peak = (
        task["Peak Execution Memory"]
        for task in tasks
        if task["Output Metrics"]["Records Written"]
    )
    assert quarantine_peak == baseline_peak
    assert spark.conf.getAll == original_conf


def test_quarantine_detects_join_fan_out(spark, lookup, tmp_path):
    with pytest.raises(RuntimeError, match="differ from the input"):
        trade_quarantine.run(
            table(spark, "trade_records", [trade()]),
            lookup.union(lookup),
            str(tmp_path),
        )


def test_county_job_preserves_geometry_and_quarantines_invalid_responses(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "herdline")
    polygon = [box(0, 0, 3, 3), box(1, 1, 2, 2)]
    counties_df = table(
        spark,
        "county_boundaries",
        [county(geoid, polygon) for geoid in ("30001", "30003", "02013")],
    )
    records = [
        figure("30", "1", "1,234"),
        figure("30", "003", "(D)"),
        figure("02", "013"),
        figure("30", "0011"),
    ]
    responses = [
        make_response(*records),
        make_response(*records, http_status=500),
        make_response(),
        make_response(body="{"),
    ]
    joined_df = county_inventory.run(
        counties_df, table(spark, "census_responses", responses), str(tmp_path)
    )
    assert_same_rows(
        joined_df, [("30001", "30", [polygon], "MONTANA", "30", "1", 1234.0)]
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_responses").select(
        "status", "body"
    )
    assert_same_rows(
        rejected_df,
        zip(
            ("http_error", "no_data", "malformed"),
            (row["body"] for row in responses[1:]),
        ),
    )
    assert all(
        message in caplog.text
        for message in ("responses set aside", "first rows", "null counts and shape")
    )


def test_load_inventory_raises_only_when_there_are_no_records(spark, tmp_path):
    def load(*responses):
        return county_inventory.load_inventory(
            table(spark, "census_responses", responses), str(tmp_path)
        )

    assert load(make_response(figure(year="2017"))).isEmpty()
    with pytest.raises(ValueError, match="no census response"):
        load(make_response(), make_response(figure(), http_status=404))


def test_boundary_upsert_is_order_independent_and_idempotent(spark, tmp_path_factory):
    def upsert(counties_df, *features):
        output_dir = str(tmp_path_factory.mktemp("merged"))
        return boundary_updates.run(
            counties_df, table(spark, "county_features", features), output_dir
        )

    base_df = table(
        spark,
        "county_boundaries",
        [county("30001", [box(0, 0, 1, 1)]), county("30003")],
    )
    older = feature("30001", [box(0, 0, 2, 2)], statefp="99", feature_id=2)
    newer = feature(
        "30001", [box(0, 0, 4, 2)], feature_id=1, issued_at=datetime(2024, 1, 1)
    )
    added = feature("30005", [box(0, 0, 6, 6)], feature_id=3)
    single_batch_df = upsert(base_df, older, newer, added)
    assert_same_rows(
        single_batch_df.select(
            "geoid", "statefp", "action", "centroid_lon", "geometry"
        ),
        [
            ("30001", "30", "updated", 2.0, [[box(0, 0, 4, 2)]]),
            ("30003", "30", "unchanged", None, []),
            ("30005", None, "inserted", 3.0, [[box(0, 0, 6, 6)]]),
        ],
    )
    assert_same_rows(upsert(upsert(base_df, older, added), newer), single_batch_df)
    assert_same_rows(upsert(single_batch_df, added, newer, older), single_batch_df)


def test_trade_command_defaults_to_standard_lookup(spark, reports_dir, tmp_path):
    lines = [f'2020-01-01,"{commodity}",Idaho,10,1' for commodity in STANDARD_LABELS]
    (reports_dir / "equine_imports.csv").write_text(
        "\n".join(["Title", HEADER, *lines])
    )
    cli.main(["trade-series", str(reports_dir), str(tmp_path)])
    assert read_stored_audits(tmp_path)["series_count"] == [(24, 24)]
    assert len(read_stored_audits(tmp_path)["excluded_commodities"]) == 4

    (tmp_path / "lookup.csv").write_text(
        "commodity,commodity_label\nAA,alpha\nB,beta\nX,\n"
    )
    cli.main(
        [
            "trade-series",
            str(reports_dir),
            str(tmp_path),
            f"--lookup={tmp_path}/lookup.csv",
            "--end=2019-12-31",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/series").select("series_id", "total_value"),
        [(MONTANA, 2000)],
    )


def write_regions(path: Path, records: list[tuple]) -> str:
    features = (
        {
            "properties": dict(zip(["CARUID", "PRUID", "CARENAME"], property_values)),
            "geometry": rings and {"type": "Polygon", "coordinates": rings},
        }
        for *property_values, rings in records
    )
    path.write_text("\n".join(map(json.dumps, features)))
    return str(path)


def test_region_job_rejects_coordinates_that_do_not_match_crs_units(spark, tmp_path):
    degrees_path = write_regions(
        tmp_path / "degrees.geojsonl",
        [("4810", "48", "A", [box(-113.01, 51.99, -112.99, 52.01)])],
    )
    metres_path = write_regions(
        tmp_path / "metres.geojsonl",
        [("4810", "48", "A", [box(46e5, 20e5, 48e5, 22e5)])],
    )
    with pytest.raises(ValueError, match="in degrees"):
        region_centroids.run(spark, degrees_path, str(tmp_path))
    with pytest.raises(ValueError, match="in map metres"):
        region_centroids.run(spark, metres_path, str(tmp_path), stored_in="EPSG:4326")
    centroids_df = region_centroids.run(
        spark, degrees_path, str(tmp_path), stored_in="EPSG:4326"
    )
    assert_same_rows(centroids_df, [("4810", "A", 52.0, -113.0)], tolerance=1e-6)


def test_region_command_writes_standard_csv(spark, tmp_path):
    square = [box(46e5, 20e5, 48e5, 22e5)[::-1]]
    records = [
        ("4810", "48", 'Lac "Écho", north', square),
        ("4820", "48", "Void", None),
        ("4710", "47", "Far", square),
    ]
    path = write_regions(tmp_path / "regions.geojsonl", records)
    for province in ("47", "48"):
        cli.main(["region-centroids", path, str(tmp_path), "--province", province])

    parts = [
        list(csv.reader(part.read_text().splitlines()))
        for part in tmp_path.glob("region_centroids/*.csv")
    ]
    assert all(
        part[0] == ["caruid", "carename", "centroid_lat", "centroid_lon"]
        for part in parts
    )
    centroid_row, null_geometry_row = sorted(row for part in parts for row in part[1:])
    assert centroid_row[:2] == ["4810", 'Lac "Écho", north'] and null_geometry_row == [
        "4820",
        "Void",
        "",
        "",
    ]
    assert list(map(float, centroid_row[2:])) == pytest.approx(
        [52.601207, -114.775013], abs=1e-6
    )
    assert read_stored_audits(tmp_path)["regions_found"] == [(2,)]


def test_county_command_reads_saved_response_files(spark, tmp_path):
    write_table(
        tmp_path / "counties.parquet",
        "county_boundaries",
        [county("30001", [box(0, 0, 1, 1)])],
    )
    (tmp_path / "answer.json").write_text(
        make_response(figure(value="5"), figure(value="7", year="2017"))["body"]
    )
    paths = [f"{tmp_path}/counties.parquet", f"{tmp_path}/answer.json", str(tmp_path)]
    cli.main(["county-inventory", *paths, "--year=2017"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/county_inventory").select("geoid", "value"),
        [("30001", 7.0)],
    )


def test_queries_can_be_listed_and_run_by_name(spark, tmp_path, capsys):
    cli.main(["list"])
    assert "count_by_year" in capsys.readouterr().out
    write_table(tmp_path / "trade_records.parquet", "trade_records", [trade()])
    cli.main(["query", "count_by_year", str(tmp_path), "--output", str(tmp_path)])
    assert_same_rows(spark.read.parquet(f"{tmp_path}/count_by_year"), [(2020, 1)])


def test_all_table_commands_can_share_an_output_directory(spark, awkward_dir, tmp_path):
    lookup_arg = f"--lookup={awkward_dir}/commodity_lookup.parquet"
    output_dirs_by_command = {
        ("quarantine-trade", lookup_arg): "trade_rows/table=kept",
        ("repair-trade", lookup_arg): "repaired_trade",
        ("merge-outlines",): "county_boundaries",
        ("deliver-trade", lookup_arg, "1"): "series_totals",
        ("deliver-reports", "1"): "reported_figures/current",
        ("deliver-census", "1"): "census_figures/current",
        ("watch-records",): "landed_trade/records",
        ("watch-quality",): "daily_quality/days",
        ("watch-unmapped", lookup_arg): "unmapped_commodities/alerts",
        ("watch-responses",): "state_herds/states",
    }
    for command, output_dir in output_dirs_by_command.items():
        cli.main([*command, awkward_dir, str(tmp_path)])
        assert spark.read.parquet(
            *map(str, (tmp_path / output_dir).rglob("*.parquet"))
        ).count()
