"""Synthetic test corpora and helpers for reading the sample tables."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from herdline.sources.tables import table_path

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "row id key size count token tokens set lot lane rank slot parts pieces spans secrets score rejected n_words start "
    "length host rule kept_0 input_0 fingerprint prefix_tokens held_out chosen a.b c`d"
).split()

# Syllables for each synthetic language.
SYLLABLES = {
    "aa": "ka ki ku ta ti to na ni mo ra".split(),
    "bb": "sch ung ber ein tz ach ver ö ge lich".split(),
    "cc": "ou eau ment que é lle oi an ç ier".split(),
    "dd": "да не ов ски пр жи то ль ы ще".split(),
}

# Tokenizer edge cases: whitespace variants, contractions, special tokens, and unusual Unicode casing or composition.
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x85\xa0\u1680\u2003\u2028\u205f\u3000.,'!<-1aé😀語。Σİ\u0301",
    *[
        "  ",
        " ",
        "'re",
        "'ll",
        "'ve",
        "'s",
        "'RE",
        "the",
        " understanding",
        "<|endoftext|>",
        "<|startoftext|>",
    ],
]
edge_case_texts = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
).map("".join)


def prose(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate random text of ``num_words`` words in a synthetic language."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with up to ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = prose(rng, 1)
    return " ".join(words)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a small DataFrame with at most three partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table, schema).coalesce(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows."""
    return table(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def read_sample_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples, without using Spark."""
    return list(
        zip(
            *pq.read_table(Path(table_path(data_dir, name)), columns=list(columns))
            .to_pydict()
            .values()
        )
    )
