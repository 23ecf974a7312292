"""Streaming jobs for census responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, substring

from herdline.operators.census.figures import (
    extract_head_counts,
    filter_array_by_statistic,
)
from herdline.operators.rows import exclude_codes, latest_per_key
from herdline.runtime.workspace import checkpoint_table
from herdline.settings import NON_CONTIGUOUS_STATE_FIPS
from herdline.sources import census_responses
from herdline.sources.stored_table import StoredTable
from herdline.sources.tables import SCHEMAS
from herdline.streaming.job import StreamingJob


class StateInventoryJob(StreamingJob):
    """Maintains cattle totals for the contiguous states as responses revise county head counts.

    The latest count per county is upserted into the ``counties`` table, so revisions are not double-counted.
    Failed, malformed and empty responses are appended to the ``rejected`` table.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(output_dir, "state_herds")
        county_schema = "geoid string, state_code string, fetched_at timestamp_ntz, response_id bigint, head double"
        # A response covers one or a few states, so most batches touch only a few of these partitions.
        state_bucket = pmod(F.hash(substring("geoid", 1, 2)), lit(8))
        self.counties = StoredTable(
            spark, f"{self.folder}/counties", county_schema, partition=state_bucket
        )
        self.rejected = StoredTable(
            spark,
            f"{self.folder}/rejected",
            SCHEMAS["census_responses"] + ", status string",
        )
        self._states = StoredTable(
            spark,
            f"{self.folder}/states",
            "state_code string, num_counties bigint, total_head double",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        parsed = census_responses.clear_parsed_bodies(
            census_responses.parse_responses(stream)
        )
        return parsed.withColumn("records", filter_array_by_statistic("records"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        delivery_id = str(batch_id)
        parsed = checkpoint_table(batch)
        self.rejected.append(delivery_id, census_responses.rejected_responses(parsed))
        self.counties.merge(
            delivery_id,
            extract_head_counts(census_responses.explode_response_records(parsed)),
            self._newest,
        )
        by_state = exclude_codes(
            self.counties.read(), "state_code", NON_CONTIGUOUS_STATE_FIPS
        ).groupBy("state_code")
        totals = by_state.agg(
            count("*").alias("num_counties"), F.sum("head").alias("total_head")
        )
        self._states.replace(delivery_id, totals)

    def read(self) -> DataFrame:
        return self._states.read()

    @staticmethod
    def _newest(head_counts: DataFrame) -> DataFrame:
        return latest_per_key(
            head_counts, ["geoid"], ("fetched_at", "response_id", "head")
        )
