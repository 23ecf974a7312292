"""Column helpers shared by the corpus operators."""

import string
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, translate


def column(name: str) -> Column:
    """Return the column with exactly this name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], *col_names: str
) -> DataFrame:
    """Build a small DataFrame from literals in the plan. Unlike ``createDataFrame``, this starts no Python workers."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in zip(col_names, row)))
        for row in rows
    )
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))


class PassthroughColumns:
    """Input columns passed through an operator under temporary aliases that avoid collisions with its own columns.

    Includes the columns in ``keep`` (all if it is ``None``), except those replaced by an output column.
    """

    def __init__(
        self, df: DataFrame, keep: Sequence[str] | None, output_cols: Iterable[str]
    ) -> None:
        replaced_cols = {name.lower() for name in output_cols}
        self.names = [
            name
            for name in (df.columns if keep is None else keep)
            if name.lower() not in replaced_cols
        ]
        self.aliases = [f"kept_{i}" for i in range(len(self.names))]
        self.hidden = [
            column(name).alias(alias) for name, alias in zip(self.names, self.aliases)
        ]
        self.restored = [
            col(alias).alias(name) for name, alias in zip(self.names, self.aliases)
        ]

    def alias_of(self, name: str, default: str | None = None) -> str:
        """Return a column's temporary alias. Without a ``default``, it must be one of the passthrough columns."""
        return (
            default
            if default and name not in self.names
            else self.aliases[self.names.index(name)]
        )
