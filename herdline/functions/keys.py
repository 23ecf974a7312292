"""Codes and keys that identify series, geographic areas and commodities."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    greatest,
    length,
    lit,
    lpad,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_replace,
    when,
)

SERIES_DIMENSIONS = ("state", "animal_type", "flow_type", "commodity_label")

_TARIFF_CODE = r"^([0-9]++(?:\.[0-9]++){2,3}) - "


def series_id() -> Column:
    """Build a human-readable series id. Labels contain the separator, so the id cannot be split back into parts."""
    return concat_ws("_", *SERIES_DIMENSIONS)


def zero_fill(code: Column | str, width: int) -> Column:
    """Pad a code with leading zeros. Unlike plain ``lpad``, this never truncates."""
    return lpad(code, greatest(length(code), lit(width)), "0")


def state_code() -> Column:
    """Return the zero-padded state code of a census record."""
    return zero_fill("state_ansi", 2)


def county_key() -> Column:
    """Return the ``geoid`` of a census record, or null if the state or county code is null."""
    return concat(state_code(), zero_fill("county_ansi", 3))


def district_key() -> Column:
    """Return the district key of a census record, or null if the state or district code is null."""
    return concat(state_code(), "district_code")


def tariff_code(commodity: Column | str) -> Column:
    """Extract the code from ``<code> - <description>``; null unless it is three or four dot-separated digit groups."""
    return nullif(regexp_extract(commodity, _TARIFF_CODE, 1), lit(""))


def flow_type_from_code(code: Column | str) -> Column:
    """Infer the flow type from a tariff code: export codes have three digit groups, import codes have four."""
    return when(regexp_count(code, lit(r"\.")) == 2, "Export").otherwise("Import")


def commodity_description(commodity: Column | str) -> Column:
    """Return the text after the first ``' - '`` in a commodity, or the whole string if there is no separator."""
    return regexp_replace(commodity, r"(?s)\A.*? - ", "")
