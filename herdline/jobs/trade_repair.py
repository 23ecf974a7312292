"""Repair the trade table: deduplicate records, standardize partner names and fix unambiguous commodity typos."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, isnotnull, when

from herdline.jobs.reporting import report, reported_failure
from herdline.operators.trade import labels
from herdline.operators.trade.quality import find_partner_name_variants
from herdline.operators.trade.suggestions import find_unambiguous_corrections
from herdline.runtime.hints import bounded_distinct, materialize_for_join
from herdline.sources.sinks import write_parquet


@reported_failure("trade repair")
def run(
    trade: DataFrame, lookup: DataFrame, output_dir: str, max_edits: int = 2
) -> DataFrame:
    """Write the deduplicated, repaired records to ``<output_dir>/repaired_trade`` and return the written table.

    States are standardized to their canonical spelling. An unmapped commodity is replaced by the closest lookup
    entry within edit distance ``max_edits``, unless there is a tie. ``state_before`` and ``commodity_before`` hold
    the replaced values, and ``commodity_label`` is added. The replacements and the remaining unmapped commodities
    are written to ``<output_dir>/audits``.
    """
    labels.validate_unique_keys(lookup)
    unmapped_df = labels.count_unmapped(trade, lookup).select("commodity")
    replacements = {
        "state": find_partner_name_variants(trade).select("state", "usual_spelling"),
        "commodity": find_unambiguous_corrections(unmapped_df, lookup, max_edits),
    }
    repaired_df = bounded_distinct(trade)
    for col_name, mapping_df in replacements.items():
        updates = {
            col_name: coalesce("better", col_name),
            f"{col_name}_before": when(isnotnull("better"), col(col_name)),
        }
        repaired_df = repaired_df.join(
            materialize_for_join(mapping_df.toDF(col_name, "better")), col_name, "left"
        )
        repaired_df = repaired_df.withColumns(updates).drop("better")
    repaired_df = repaired_df.select(*trade.columns, "state_before", "commodity_before")
    output_df = write_parquet(
        labels.with_labels(repaired_df, lookup), f"{output_dir}/repaired_trade"
    )

    def count_replacements(col_name: str) -> DataFrame:
        changed_df = output_df.dropna(subset=f"{col_name}_before")
        return changed_df.groupBy(f"{col_name}_before", col_name).agg(
            count("*").alias("num_records")
        )

    audits = {
        "replaced_states": count_replacements("state"),
        "replaced_commodities": count_replacements("commodity"),
        "unmapped_commodities": labels.count_unmapped(output_df, lookup),
    }
    report(audits, f"{output_dir}/audits", warn_of=["unmapped_commodities"])
    return output_df
