"""Run Herdline's jobs and named queries. Paths may be on any file system that Spark can reach."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from herdline import settings
from herdline.commodities import build_label_lookup
from herdline.jobs import (
    boundary_export,
    boundary_updates,
    county_inventory,
    region_centroids,
    trade_quarantine,
    trade_repair,
    trade_series,
)
from herdline.jobs.reporting import log, report
from herdline.jobs.stores import CensusStore, ReportStore, SeriesStore
from herdline.operators.trade.labels import clean_and_label, validate_unique_keys
from herdline.plans.catalogue import named_queries
from herdline.runtime.session import session
from herdline.sources.boundary_files import read_boundaries
from herdline.sources.census_responses import read_response_files
from herdline.sources.geojson import COUNTY_PROPERTIES
from herdline.sources.sinks import write_parquet
from herdline.sources.tables import SCHEMAS, read_table, stream_table
from herdline.sources.trade_reports import stream_report_folder
from herdline.streaming.census import StateInventoryJob
from herdline.streaming.job import StreamingJob
from herdline.streaming.trade import (
    TradeSeriesJob,
    QualityMonitor,
    TradeIngestionJob,
    UnmappedCommodityMonitor,
)

Options = argparse.Namespace

# argparse definitions for the arguments of all subcommands.
_ARGUMENTS = {
    "reports": {"help": "folder of CSV trade reports"},
    "boundaries": {"help": "GeoJSON or Parquet, as a file or a folder"},
    "responses": {"help": "saved JSON response, or a folder of them"},
    "tables": {"help": "folder of Parquet input tables"},
    "output": {"help": "folder for the results"},
    "delivery": {
        "help": "number of this delivery; a number that was applied before is skipped",
        "type": int,
    },
    "name": {
        "help": "one of those that the list command shows",
        "choices": named_queries(),
        "metavar": "name",
    },
    "--output": {
        "help": "write the result below this folder instead of showing its first rows"
    },
    "--lookup": {
        "help": "CSV or Parquet table of commodity and commodity_label, in place of the standard one"
    },
    "--start": {
        "help": "first day to keep",
        "type": date.fromisoformat,
        "default": settings.WINDOW.start,
    },
    "--end": {
        "help": "last day to keep",
        "type": date.fromisoformat,
        "default": settings.WINDOW.end,
    },
    "--every": {"help": "keep running and poll at this interval, such as '5 minutes'"},
    "--province": {"help": "code of the province", "default": settings.PROVINCE},
    "--stored-in": {
        "help": "coordinate system of the boundaries",
        "default": settings.NATIONAL_CRS,
    },
    "--measured-in": {
        "help": "coordinate system to take centroids in",
        "default": settings.PROVINCIAL_CRS,
    },
    "--year": {
        "help": "year of the census",
        "default": settings.COUNTY_CATTLE_TOTAL["year"],
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    options.run(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("herdline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Options], None], *arg_names: str
    ) -> None:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])

    cleaning_args = ("--lookup", "--start", "--end")
    crs_args = ("--stored-in", "--measured-in")
    add_command("trade-series", _trade_series, "reports", "output", *cleaning_args)
    add_command(
        "region-centroids",
        _region_centroids,
        "boundaries",
        "output",
        "--province",
        *crs_args,
    )
    add_command(
        "county-inventory",
        _county_inventory,
        "boundaries",
        "responses",
        "output",
        "--year",
    )
    add_command(
        "quarantine-trade", _quarantine_trade, "tables", "output", *cleaning_args
    )
    add_command("repair-trade", _repair_trade, "tables", "output", "--lookup")
    add_command(
        "export-boundaries", _export_boundaries, "tables", "output", "--stored-in"
    )
    add_command("merge-outlines", _merge_outlines, "tables", "output")
    add_command(
        "deliver-trade", _deliver_trade, "delivery", "tables", "output", *cleaning_args
    )
    add_command("deliver-reports", _deliver_reports, "delivery", "tables", "output")
    add_command("deliver-census", _deliver_census, "delivery", "tables", "output")
    add_command(
        "watch-reports", _watch_reports, "reports", "output", "--every", *cleaning_args
    )
    add_command("watch-records", _watch_records, "tables", "output", "--every")
    add_command(
        "watch-quality",
        _watch_quality,
        "tables",
        "output",
        "--every",
        "--start",
        "--end",
    )
    add_command(
        "watch-unmapped", _watch_unmapped, "tables", "output", "--every", "--lookup"
    )
    add_command("watch-responses", _watch_responses, "tables", "output", "--every")
    add_command("query", _query, "name", "tables", "--output")
    add_command("list", _list)
    return parser


def _trade_series(options: Options) -> None:
    """Build, audit and publish the monthly series from a folder of trade reports."""
    series = trade_series.run(
        session(), options.reports, _lookup(options), options.output, _window(options)
    )
    report(
        {
            "published": trade_series.publish_series(series, options.output).orderBy(
                *trade_series.OUTPUT_PARTITION_COLUMNS
            )
        }
    )


def _region_centroids(options: Options) -> None:
    """Write the latitude and longitude of a province's farm regions as CSV."""
    region_centroids.run(
        session(),
        options.boundaries,
        options.output,
        options.province,
        options.stored_in,
        options.measured_in,
    )


def _county_inventory(options: Options) -> None:
    """Join county boundaries to the cattle counts in saved census responses."""
    counties = read_boundaries(session(), options.boundaries, COUNTY_PROPERTIES)
    statistic = {**settings.COUNTY_CATTLE_TOTAL, "year": options.year}
    county_inventory.run(
        counties,
        read_response_files(session(), options.responses),
        options.output,
        statistic,
    )


def _quarantine_trade(options: Options) -> None:
    """Split trade_records into a table of valid rows and a table of quarantined rows."""
    result = trade_quarantine.run(
        _read_input_table(options, "trade_records"),
        _lookup(options),
        options.output,
        _window(options),
    )
    report(
        {"fates": trade_quarantine.summarize_dispositions(result)},
        f"{options.output}/audits",
    )


def _repair_trade(options: Options) -> None:
    """Deduplicate trade_records, normalize partner names, fix simple commodity typos and write the result."""
    trade_repair.run(
        _read_input_table(options, "trade_records"), _lookup(options), options.output
    )


def _export_boundaries(options: Options) -> None:
    """Export region_boundaries and county_boundaries as line-delimited GeoJSON in WGS 84."""
    regions = _read_input_table(options, "region_boundaries")
    counties = _read_input_table(options, "county_boundaries")
    boundary_export.run(
        boundary_export.build_standard_layers(regions, counties, options.stored_in),
        options.output,
    )


def _merge_outlines(options: Options) -> None:
    """Merge county_features into county_boundaries and refresh the centroids."""
    boundary_updates.run(
        _read_input_table(options, "county_boundaries"),
        _read_input_table(options, "county_features"),
        options.output,
    )


def _deliver_trade(options: Options) -> None:
    """Add one batch of trade_records to a stored series table."""
    cleaned_records = clean_and_label(
        _read_input_table(options, "trade_records"), _lookup(options), _window(options)
    )
    SeriesStore(session(), options.output).apply(options.delivery, cleaned_records)


def _deliver_reports(options: Options) -> None:
    """Upsert one batch of trade_reports into a stored table of the latest values."""
    ReportStore(session(), options.output).apply(
        options.delivery, _read_input_table(options, "trade_reports")
    )


def _deliver_census(options: Options) -> None:
    """Upsert one batch of census_records into a stored table of the current values."""
    CensusStore(session(), options.output).apply(
        options.delivery, _read_input_table(options, "census_records")
    )


def _watch_reports(options: Options) -> None:
    """Stream new trade reports from a folder into a stored series table."""
    job = TradeSeriesJob(session(), options.output, _lookup(options), _window(options))
    _run_streaming_job(job, stream_report_folder(session(), options.reports), options)


def _watch_records(options: Options) -> None:
    """Ingest new trade_records files into a stored table, deduplicating records."""
    _run_streaming_job(
        TradeIngestionJob(session(), options.output),
        _read_input_stream(options, "trade_records"),
        options,
    )


def _watch_quality(options: Options) -> None:
    """Count data quality issues in new trade_records files, by date received."""
    _run_streaming_job(
        QualityMonitor(session(), options.output, _window(options)),
        _read_input_stream(options, "trade_records"),
        options,
    )


def _watch_unmapped(options: Options) -> None:
    """Raise an alert for each unmapped commodity in new trade_records files."""
    _run_streaming_job(
        UnmappedCommodityMonitor(session(), options.output, _lookup(options)),
        _read_input_stream(options, "trade_records"),
        options,
    )


def _watch_responses(options: Options) -> None:
    """Update per-state cattle totals from new census_responses files."""
    _run_streaming_job(
        StateInventoryJob(session(), options.output),
        _read_input_stream(options, "census_responses"),
        options,
    )


def _query(options: Options) -> None:
    """Run a named query."""
    result = named_queries()[options.name](session(), options.tables)
    if options.output:
        write_parquet(result, f"{options.output}/{options.name}")
    else:
        result.show(truncate=False)


def _list(_: Options) -> None:
    """List the named queries."""
    for name, query in named_queries().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _run_streaming_job(job: StreamingJob, stream: DataFrame, options: Options) -> None:
    if options.every:
        job.start(stream, options.every).awaitTermination()
    else:
        report({"result": job.catch_up(stream)})


def _read_input_table(options: Options, name: str) -> DataFrame:
    return read_table(session(), options.tables, name)


def _read_input_stream(options: Options, name: str) -> DataFrame:
    return stream_table(session(), options.tables, name)


def _window(options: Options) -> settings.AnalysisWindow:
    return settings.AnalysisWindow(options.start, options.end)


def _lookup(options: Options) -> DataFrame:
    if not options.lookup:
        return build_label_lookup(session())
    reader = session().read.schema(SCHEMAS["commodity_lookup"])
    if options.lookup.endswith(".csv"):
        lookup = reader.csv(
            options.lookup, header=True, escape='"', enforceSchema=False
        )
    else:
        lookup = reader.parquet(options.lookup)
    validate_unique_keys(lookup)
    return lookup
