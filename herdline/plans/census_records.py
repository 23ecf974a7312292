"""Queries on the census bulk extract, which contains revised and withheld figures."""

from pyspark.sql import DataFrame, SparkSession

from herdline.jobs.stores import CensusStore, split_batches_by_year
from herdline.operators.census import counties, figures, withheld
from herdline.plans import inputs
from herdline.runtime.workspace import new_scratch_path
from herdline.settings import CATTLE_INVENTORY


def census_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the extract in batches by publication year and return the latest version of each figure."""
    store = CensusStore(spark, new_scratch_path(spark, "census-store"))
    for year, batch_df in split_batches_by_year(
        inputs.census(spark, data_dir), "load_time"
    ):
        store.apply(year, batch_df)
    return store.read()


def county_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which counties and cattle totals an inner join on the county key would drop or duplicate."""
    return counties.audit_inventory_join(
        inputs.census(spark, data_dir), inputs.counties(spark, data_dir)
    )


def inventory_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's cattle count in the 2017 and 2022 censuses, and the change between them."""
    return figures.compute_herd_changes(inputs.census(spark, data_dir))


def district_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each district's cattle figures against the sum of its counties and report the difference."""
    return withheld.reconcile_districts(_load_cattle_figures(spark, data_dir))


def withheld_inventory_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each withheld county cattle count from its district total, so the county need not be dropped."""
    return withheld.estimate_totals(
        _load_cattle_figures(spark, data_dir), inputs.counties(spark, data_dir)
    )


def withheld_class_fitting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each withheld herd-size class by fitting it to both the county and district totals."""
    return withheld.estimate_classes(_load_cattle_figures(spark, data_dir))


def _load_cattle_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    cattle_df = figures.filter_by_statistic(
        inputs.census(spark, data_dir), CATTLE_INVENTORY
    )
    return figures.get_latest_figures(figures.build_figure_versions(cattle_df))
