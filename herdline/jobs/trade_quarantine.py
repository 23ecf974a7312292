"""Split trade rows into kept and quarantined tables, recording the first rule that each quarantined row fails."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, xxhash64, year

from herdline.jobs.reporting import log, reported_failure
from herdline.operators.rows import total
from herdline.operators.trade.labels import with_cleaning_outcome
from herdline.settings import WINDOW, AnalysisWindow
from herdline.sources.sinks import write_parquet


@reported_failure("trade quarantine")
def run(
    trade: DataFrame,
    lookup: DataFrame,
    output_dir: str,
    window: AnalysisWindow = WINDOW,
) -> DataFrame:
    """Write the unmodified rows and their disposition (``fate``) to two partitions, and return the written data.

    The partitions are ``table=kept`` and ``table=quarantine`` in ``<output_dir>/trade_rows``. A single write
    overwrites both, so they always come from the same run. The job fails unless their combined row count and
    checksum match the input.
    """
    target_table = when(col("fate") == "kept", "kept").otherwise("quarantine")
    classified_df = with_cleaning_outcome(trade, lookup, window).withColumn(
        "table", target_table
    )
    output_df = write_parquet(
        classified_df, f"{output_dir}/trade_rows", partition_by=["table"]
    )

    expected = _compute_checksum(trade)
    actual = _compute_checksum(output_df.select(trade.columns))
    if expected != actual:
        raise RuntimeError(
            f"the stored rows differ from the input: read {expected}, stored {actual}"
        )
    log.info("all %d trade rows are accounted for", expected.num_rows)
    return output_df


def summarize_dispositions(df: DataFrame) -> DataFrame:
    """Return the row count and total value by year received and disposition."""
    return df.groupBy(year("received_at").alias("received_year"), "fate").agg(
        count("*").alias("num_rows"), total("value").alias("total_value")
    )


def _compute_checksum(df: DataFrame) -> Row:
    """Return the row count and a checksum that covers all values and duplicates but ignores row order."""
    checksum = F.sum(xxhash64(*df.columns).cast("decimal(28,0)"))
    return df.agg(count("*").alias("num_rows"), checksum.alias("checksum")).first()
