"""Tests for reading trade reports and CSV files with a title line from directories."""

import csv
import gzip
import re
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from herdline.plans.trade_reports import csv_scan_preamble
from herdline.sources import trade_reports
from herdline.sources.tables import read_table
from herdline.sources.titled_csv import parse_lines, read_lines, read_titled_csv
from tests.builders import HEADER, report, table
from tests.support import assert_same_rows, physical_plan, sample_dir, session_settings

SAMPLE_LINE = "2020-01-01,B,Idaho,100,2"
EXPECTED_ROW = (date(2020, 1, 1), "Idaho", "B", 100, 2)


@pytest.mark.parametrize(
    "whole_file_bytes", [10**7, 1000, 0], ids=["whole", "mixed", "split"]
)
def test_whole_file_and_split_reads_return_same_rows(spark, tmp_path, whole_file_bytes):
    long_lines = [f'{i},"é, ""{i}"""' if i % 50 else "  " for i in range(6000)]
    (tmp_path / "long.csv").write_bytes(
        "\r\n".join(["n,text", "", "n,text", *long_lines, "n,text"]).encode()
    )
    (tmp_path / "swapped.csv").write_text("\ntext,n\n" + "x,1\n" * 4000)
    (tmp_path / "short.csv").write_text("\ufeffTitle\nn\n7")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"Title\nn,text\n8,y\n"))
    (tmp_path / "title.csv").write_text("Title only\n")
    (tmp_path / "empty.csv").touch()
    (tmp_path / "stray.csv").write_bytes(b"Title\r\ntext,n\r\na,1\r\r\nb\r,2\r\nc,3\r")
    expected = [(i, f'é, "{i}"') for i in range(6000) if i % 50]
    expected += [
        (None, "text"),
        *[(1, "x")] * 4000,
        (7, None),
        (8, "y"),
        (None, "a"),
        (2, "b\r"),
        (3, "c"),
    ]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8192"}):
        lines_df = read_lines(
            spark, str(tmp_path), whole_file_bytes=whole_file_bytes
        ).drop("file_path")
        assert_same_rows(
            parse_lines(lines_df, {"n": "bigint", "text": "string"}), expected
        )


def test_small_files_are_read_without_shuffle(spark, tmp_path):
    (tmp_path / "bovine_imports.csv").write_text(f"Title\n{HEADER}\n{SAMPLE_LINE}")
    assert "Exchange" not in physical_plan(
        trade_reports.read_report_folder(spark, str(tmp_path))
    )


def test_schema_is_inferred_across_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "Title\nday,count,Price (1.5 $),note\n2020-01-01,1,2,\n"
    )
    (tmp_path / "b.csv").write_text(
        "Title\nday,count,Price (1.5 $),note,code\n,-2,.5,,2020-13-01\n"
    )
    result_df = read_titled_csv(spark, str(tmp_path))
    dtypes = {
        "day": "date",
        "count": "bigint",
        "Price (1.5 $)": "double",
        "note": "string",
        "code": "string",
    }
    assert result_df.dtypes == list(dtypes.items())
    assert_same_rows(
        result_df,
        [(date(2020, 1, 1), 1, 2.0, None, None), (None, -2, 0.5, None, "2020-13-01")],
    )
    with pytest.raises(ValueError, match="over 4 columns"):
        read_titled_csv(spark, str(tmp_path), max_columns=4)


def test_year_month_and_decimal_parsing_is_opt_in(spark, tmp_path):
    lines = [
        "Title",
        HEADER,
        SAMPLE_LINE,
        "2020-02,B,Idaho,-0.05,1",
        "2020-13,B,Idaho,.005,1",
    ]
    (tmp_path / "bovine_imports.csv").write_text("\n".join(lines))
    strict_df, widened_df = (
        trade_reports.read_report_folder(spark, str(tmp_path), widen)
        for widen in (False, True)
    )
    assert_same_rows(
        strict_df.select("period", "value"),
        [(date(2020, 1, 1), 100), (None, None), (None, None)],
    )
    expected = [
        (date(2020, 1, 1), Decimal("100.00")),
        (date(2020, 2, 1), Decimal("-0.05")),
        (None, None),
    ]
    assert_same_rows(widened_df.select("period", "value"), expected)


def test_sample_reports_match_python_csv_reader(spark):
    data_dir = sample_dir("sf0.01")
    result_df = csv_scan_preamble(spark, data_dir)
    converters = {
        "string": str,
        "bigint": int,
        "double": float,
        "date": date.fromisoformat,
    }
    expected = [
        [
            converters[dtype](record[name]) if record.get(name) else None
            for name, dtype in result_df.dtypes
        ]
        for row in read_table(spark, data_dir, "trade_reports").dropna().collect()
        for record in csv.DictReader(
            line for line in re.split("\r?\n", row.content)[1:] if line.strip(" ")
        )
    ]
    assert set(result_df.columns) >= set(HEADER.split(","))
    assert_same_rows(result_df, expected)


def test_tags_come_from_partition_dirs_with_file_name_fallback(spark, tmp_path):
    names = [
        "bovine_imports.csv",
        "2020 Export+Equine.csv",
        "animal_type=Yak/flow_type=Import/bovine_exports.csv",
    ]
    for name in names:
        path = tmp_path / "equine exports" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(f"Title\n{HEADER}\n{SAMPLE_LINE}")
    result_df = trade_reports.read_report_folder(spark, str(tmp_path))
    tags = [("Bovine", "Import"), ("Equine", "Export"), ("Yak", "Import")]
    assert_same_rows(
        result_df.drop("report_id"), [EXPECTED_ROW + pair for pair in tags]
    )
    assert result_df.select("report_id").distinct().count() == 3


def test_untagged_file_requires_explicit_tags(spark, tmp_path):
    path = tmp_path / "download.csv"
    path.write_text(f"Title\n{HEADER}\n{SAMPLE_LINE}")
    with pytest.raises(PySparkException, match="cannot tell the"):
        trade_reports.read_report_folder(spark, str(tmp_path)).collect()
    sources = [trade_reports.ReportSource(str(path), "Bovine", "Import")] * 2
    result_df = trade_reports.read_report_sources(spark, sources)
    assert_same_rows(
        result_df.drop("report_id"), [(*EXPECTED_ROW, "Bovine", "Import")] * 2
    )


def test_restore_reports_is_byte_exact_and_idempotent(spark, tmp_path):
    content = f"\ufeffTitle é\r\n{HEADER}\n{SAMPLE_LINE}"
    output_dir = tmp_path / "with space"
    archive_df = table(
        spark,
        "trade_reports",
        [report(content=content, report_id=-5), report(content=None)],
    )
    for _ in range(2):
        assert trade_reports.restore_reports(archive_df, str(output_dir)) == 1
    assert [(path.name, path.read_bytes()) for path in output_dir.glob("*/*/*")] == [
        ("-5.csv", content.encode())
    ]
    assert_same_rows(
        trade_reports.read_report_folder(spark, str(output_dir)),
        [(-5, *EXPECTED_ROW, "Bovine", "Export")],
    )


def test_restore_reports_uses_small_batches(spark, tmp_path, little_python_memory):
    long_report = report(*[SAMPLE_LINE] * 4000)
    original_conf = spark.conf.getAll
    archive_df = table(
        spark, "trade_reports", [*[long_report] * 60, report(content="")]
    ).coalesce(1)
    assert trade_reports.restore_reports(archive_df, str(tmp_path)) == 61
    assert sorted(path.read_text() for path in tmp_path.glob("*/*/*")) == [
        "",
        *[long_report["content"]] * 60,
    ]
    assert spark.conf.getAll == original_conf
