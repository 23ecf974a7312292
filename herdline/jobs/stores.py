"""Tables that are updated incrementally, one batch at a time, instead of being rebuilt.

Every store has ``apply(batch_id, df)`` and ``read()``. ``apply`` is idempotent per batch ID: reapplying a batch
is a no-op, so it can simply be retried after a crash.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, make_date, pmod, to_date, trunc

from herdline.operators.census import figures
from herdline.operators.profiles import SOURCE_ROW_COUNT_COLUMN, row_count
from herdline.operators.rows import sums, tag
from herdline.operators.trade import reports, series
from herdline.runtime.workspace import checkpoint_table
from herdline.sources.stored_table import StoredTable
from herdline.sources.tables import SCHEMAS

# Hash buckets per year, so a revision rewrites only its own bucket. Existing tables depend on this value.
_NUM_BUCKETS = 8


def split_batches_by_year(
    df: DataFrame, arrival_col: str, years_per_batch: int = 1
) -> Iterator[tuple[int, DataFrame]]:
    """Split a backlog on ``arrival_col`` into batches of ``years_per_batch`` calendar years, oldest first.

    Each batch's ID is its first year. Batches are selected with a range predicate, so scans skip other years' files.
    """

    def year_start(year: int) -> Column:
        return make_date(lit(year), lit(1), lit(1)).cast(
            df.schema[arrival_col].dataType
        )

    first_year = F.year(arrival_col) - F.year(arrival_col) % years_per_batch
    for (year,) in sorted(df.select(first_year).distinct().collect()):
        yield year, df.filter(
            (col(arrival_col) >= year_start(year))
            & (col(arrival_col) < year_start(year + years_per_batch))
        )


class SeriesStore:
    """Series totals accumulated from numbered batches of valid trade rows. Late-arriving rows update past periods."""

    def __init__(self, spark: SparkSession, base_dir: str):
        schema = (
            "period date, state string, animal_type string, flow_type string, commodity_label string, "
            "total_value bigint, total_quantity bigint, num_transactions bigint, avg_unit_price double, "
            "first_batch int, last_batch int"
        )
        self.table = StoredTable(
            spark, f"{base_dir}/series_totals", schema, partition=F.year("period")
        )

    def apply(self, batch_id: int, valid_df: DataFrame) -> None:
        """Merge a batch into the totals, rewriting only the year partitions that it affects."""
        updates_df = tag(
            series.aggregate_series(valid_df), first_batch=batch_id, last_batch=batch_id
        )
        self.table.merge(str(batch_id), updates_df, self._add_up)

    def backfill(self, valid_df: DataFrame) -> None:
        """Apply a backlog as one batch per calendar year of ``received_at``, scanning the input only once."""
        by_year = valid_df.groupBy(
            trunc(to_date("received_at"), "year").alias("received"), *series.SERIES_KEY
        )
        aggregated_df = checkpoint_table(
            by_year.agg(
                *sums("value", "quantity"),
                row_count(valid_df).alias(SOURCE_ROW_COUNT_COLUMN),
            )
        )
        for year, batch_df in split_batches_by_year(aggregated_df, "received"):
            self.apply(year, batch_df)

    def read(self) -> DataFrame:
        """Return one row per series and period, with the first and last batch that contributed to it."""
        return self.table.read()

    @staticmethod
    def _add_up(totals_df: DataFrame) -> DataFrame:
        batch_bounds = F.min("first_batch").alias("first_batch"), F.max(
            "last_batch"
        ).alias("last_batch")
        return series.with_unit_price(
            totals_df.groupBy(*series.SERIES_KEY).agg(
                *sums(*series.SERIES_TOTALS), *batch_bounds
            )
        )


class ReportStore:
    """The latest reported trade figures. A resent report upserts its figures instead of double-counting them."""

    def __init__(self, spark: SparkSession, base_dir: str):
        schema = (
            "animal_type string, flow_type string, period date, state string, commodity string, "
            "report_id bigint, received_at timestamp_ntz, total_value bigint, total_quantity bigint, "
            "num_reports bigint"
        )
        path = f"{base_dir}/reported_figures"
        partition = _bucket_id(F.year("period"), "state")
        self._figures = _VersionedStore(
            spark, path, schema, partition, "report_id", reports.latest_figures
        )

    def apply(self, batch_id: int | str, archive_df: DataFrame) -> None:
        """Ingest archived reports in any order. Reports already ingested by an earlier batch are ignored."""
        self._figures.apply(
            str(batch_id), checkpoint_table(reports.reported_figures(archive_df))
        )

    def read(self) -> DataFrame:
        """Return one row per figure, taken from the latest report that contains it."""
        return self._figures.current.read().drop("received_at")


class CensusStore:
    """The current version of every county and district figure of the census."""

    def __init__(self, spark: SparkSession, base_dir: str):
        schema = (
            ", ".join(f"{name} string" for name in figures.FIGURE_KEY)
            + ", row_id bigint, load_time timestamp_ntz, district string, figure double, withheld boolean"
            + ", num_versions bigint"
        )
        # Revisions mostly affect the latest census. Hashing bounds the partition count for arbitrary year strings.
        partition = _bucket_id(pmod(F.hash("year"), lit(64)), "area_code")
        self._figures = _VersionedStore(
            spark,
            f"{base_dir}/census_figures",
            schema,
            partition,
            "row_id",
            self._newest,
        )
        self.quarantine = StoredTable(
            spark, f"{base_dir}/census_quarantine", SCHEMAS["census_records"]
        )

    def apply(self, batch_id: int | str, records_df: DataFrame) -> None:
        """Ingest census records in any order, ignoring redelivered rows and quarantining rows with incomplete keys."""
        records_df = records_df.filter(
            isnull("agg_level_desc") | col("agg_level_desc").isin("COUNTY", "DISTRICT")
        )
        self.quarantine.append_unseen(
            str(batch_id), records_df.filter(~figures.has_full_key()), "row_id"
        )
        self._figures.apply(
            str(batch_id),
            figures.build_figure_versions(records_df).withColumn(
                "num_versions", lit(1)
            ),
        )

    def read(self) -> DataFrame:
        """Return the latest version of each figure, with its version count."""
        return self._figures.current.read().drop("load_time")

    @staticmethod
    def _newest(versions_df: DataFrame) -> DataFrame:
        return figures.get_latest_figures(
            versions_df, num_versions=F.sum("num_versions")
        )


def _bucket_id(year: Column, location_col: str) -> Column:
    return year * _NUM_BUCKETS + pmod(F.hash(location_col), lit(_NUM_BUCKETS))


class _VersionedStore:
    """An append-only history of all ingested versions, and a current-state table derived from it.

    The history is used to deduplicate versions that are redelivered under a different batch ID.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        schema: str,
        partition: Column,
        version_id_col: str,
        merge_fn: Callable[[DataFrame], DataFrame],
    ):
        self.history = StoredTable(
            spark, f"{base_dir}/history", schema, partition, rebalance=True
        )
        self.current = StoredTable(
            spark, f"{base_dir}/current", schema, partition, rebalance=True
        )
        self._version_id = version_id_col
        self._fold = merge_fn

    def apply(self, batch_id: str, versions_df: DataFrame) -> None:
        self.history.append_unseen(batch_id, versions_df, self._version_id)
        self.current.follow(self.history, self._fold)
