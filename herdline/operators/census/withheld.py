"""Impute suppressed (withheld) county figures from the published totals that include them.

The operators take the latest county-level and district-level figures for a single item and year.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from herdline.operators.components import connected_components
from herdline.operators.joins import salted_join, with_group_aggregates
from herdline.operators.rows import has_values, total
from herdline.operators.spatial.boundaries import with_centroid
from herdline.runtime.tasks import runs_in_tasks
from herdline.runtime.workspace import checkpoint_table, materialize_as_parquet

# Marginal constraints for the size class estimates, in fitting order, as (grouping keys, target column).
_MARGINS = (
    (["district", "size_class"], "class_remainder"),
    (["geoid"], "county_remainder"),
)


def reconcile_districts(figures: DataFrame) -> DataFrame:
    """Reconcile each published district figure with the sum of its counties, since the estimates depend on both.

    ``status`` is ``balanced`` if they agree within 0.5 head and ``excess`` if the county sum is larger. Otherwise
    it is ``withheld`` if suppressed counties can account for the ``remainder``, or ``shortfall`` if there are none.
    """
    remainder = col("district_head") - col("county_head")
    status = (
        when(F.abs(remainder) <= 0.5, "balanced")
        .when(remainder < 0, "excess")
        .when(col("num_withheld") > 0, "withheld")
        .otherwise("shortfall")
    )
    return (
        figures.groupBy("district", "domain_desc", "domaincat_desc")
        .agg(
            F.max(when(~_is_county(), col("figure"))).alias("district_head"),
            total(when(_is_county(), col("figure"))).alias("county_head"),
            count_if(_is_county() & col("withheld")).alias("num_withheld"),
        )
        .where(isnotnull("district_head"))
        .withColumns({"remainder": remainder, "status": status})
    )


def estimate_totals(figures: DataFrame, counties: DataFrame) -> DataFrame:
    """Allocate each district's total, less its published counties, to its suppressed counties in proportion to area.

    Returns one row per suppressed county with a positive area. The estimate is null if the district total is missing.
    """
    totals = figures.where(_is_total())
    remainders = _compute_remainders(
        totals, ["district"], whole=~_is_county(), part=_is_county()
    )
    suppressed = totals.where(_is_county() & col("withheld")).select(
        col("area_code").alias("geoid"), "district"
    )
    areas = with_centroid(counties).where(col("area") > 0).select("geoid", "area")
    suppressed_areas = checkpoint_table(suppressed.join(areas, "geoid"))
    districts = (
        suppressed_areas.groupBy("district")
        .agg(F.sum("area").alias("hidden_area"))
        .join(remainders, "district")
    )
    estimate = (col("area") / col("hidden_area") * col("remainder")).alias(
        "estimated_head"
    )
    return salted_join(suppressed_areas, districts, ["district"], "left").select(
        "geoid", "district", estimate
    )


def estimate_classes(
    figures: DataFrame, sweeps: int = 20, max_block_cells: int = 50_000
) -> DataFrame:
    """Estimate suppressed herd size classes by iterative proportional fitting.

    Estimates start at 1. Each sweep scales them to the remainder of their district's class total, then to the
    remainder of their county's total. Groups with no published total or with all-zero estimates are not scaled.

    Cells interact only within a *block*: one district, or several connected by a county with inconsistent district
    codes. Blocks of up to ``max_block_cells`` cells need one shuffle and are fitted in memory within tasks. Larger
    blocks run the same sweeps as distributed aggregations and joins.
    """
    cells = _with_block_ids(
        checkpoint_table(_get_suppressed_cells(checkpoint_table(figures)))
    )
    block_sizes = cells.groupBy("block").count()
    large_blocks = checkpoint_table(block_sizes.where(col("count") > max_block_cells))
    if large_blocks.isEmpty():
        return _fit_in_tasks(cells, sweeps)
    flagged = salted_join(cells, large_blocks, ["block"], "left")
    small, large = (
        flagged.where(predicate("count")).drop("count")
        for predicate in (isnull, isnotnull)
    )
    return _fit_in_tasks(small, sweeps).unionByName(_fit_with_joins(large, sweeps))


def _is_county() -> Column:
    return col("agg_level_desc") == "COUNTY"


def _is_total() -> Column:
    return has_values({"domain_desc": "TOTAL", "domaincat_desc": "ALL"})


def _compute_remainders(
    figures: DataFrame, keys: Sequence[str], whole: Column, part: Column
) -> DataFrame:
    """Subtract each group's published ``part`` figures from its single ``whole`` figure, clamping at 0.

    Groups with no ``whole`` figure are dropped.
    """
    figure = col("figure")
    remainder = F.max(when(whole, figure)) - total(when(part, figure))
    return (
        figures.groupBy(*keys)
        .agg(remainder.alias("rest"))
        .where(isnotnull("rest"))
        .select(*keys, greatest("rest", lit(0.0)).alias("remainder"))
    )


def _get_suppressed_cells(figures: DataFrame) -> DataFrame:
    """Return suppressed county size classes with both marginal remainders and the county's ``home`` district."""
    is_class = col("domain_desc") == "HERD SIZE"
    figures = figures.withColumns(
        {"geoid": col("area_code"), "size_class": col("domaincat_desc")}
    )
    by_class = _compute_remainders(
        figures.where(is_class), ["district", "size_class"], ~_is_county(), _is_county()
    )
    by_county = _compute_remainders(
        figures.where(_is_county()), ["geoid"], _is_total(), is_class
    )
    suppressed = figures.where(_is_county() & is_class & col("withheld")).select(
        "geoid", "size_class", "district"
    )
    return (
        salted_join(suppressed, by_class, ["district", "size_class"], "left")
        .withColumnRenamed("remainder", "class_remainder")
        .join(
            by_county.withColumnRenamed("remainder", "county_remainder"),
            "geoid",
            "left",
        )
        .join(suppressed.groupBy("geoid").agg(F.min("district").alias("home")), "geoid")
    )


def _with_block_ids(cells: DataFrame) -> DataFrame:
    """Add ``block``, the connected component id of cells linked through shared counties and districts."""
    edges = (
        cells.where(col("district") != col("home"))
        .select("home", "district")
        .toDF("a", "b")
    )
    if not edges.isEmpty():
        labelled = salted_join(
            cells,
            connected_components(edges.distinct()).toDF("home", "tied"),
            ["home"],
            "left",
        )
        cells = checkpoint_table(
            labelled.withColumn("home", coalesce("tied", "home")).drop("tied")
        )
    return cells.withColumn("block", coalesce("home", "geoid")).drop("home")


def _fit_in_tasks(cells: DataFrame, sweeps: int) -> DataFrame:
    blocks = cells.groupBy("block").agg(
        collect_list(struct(*cells.drop("block").columns)).alias("cells")
    )
    schema = "geoid string, size_class string, estimated_head double"
    return blocks.select("cells").mapInArrow(partial(_fit_blocks, sweeps), schema)


@runs_in_tasks
def _fit_blocks(
    sweeps: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fit all blocks in a batch together, which is safe because no group spans multiple blocks."""
    for batch in batches:
        cells = pa.RecordBatch.from_struct_array(batch["cells"].flatten())
        cells_pdf = cells.to_pandas()
        margins = [
            (
                cells_pdf.groupby(keys, dropna=False, sort=False).ngroup().to_numpy(),
                cells_pdf[target].to_numpy(float),
            )
            for keys, target in _MARGINS
        ]
        estimates = np.ones(len(cells_pdf))
        for group_ids, target in margins * sweeps:
            group_sums = np.bincount(group_ids, estimates)[group_ids]
            scalable = ~np.isnan(target) & (group_sums > 0)
            estimates[scalable] = (
                estimates[scalable] / group_sums[scalable] * target[scalable]
            )
        yield cells.select(["geoid", "size_class"]).append_column(
            "estimated_head", pa.array(estimates)
        )


def _fit_with_joins(cells: DataFrame, sweeps: int) -> DataFrame:
    cells = cells.withColumn("estimated_head", lit(1.0))
    for keys, target in _MARGINS * sweeps:
        summed = with_group_aggregates(
            cells, keys, F.sum("estimated_head").alias("current")
        )
        scaled = coalesce(
            try_divide("estimated_head", "current") * col(target), "estimated_head"
        )
        cells = materialize_as_parquet(
            summed.withColumn("estimated_head", scaled).drop("current")
        )
    return cells.select("geoid", "size_class", "estimated_head")
