"""Strict parsing of JSON documents in a string column."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    left,
    lit,
    raise_error,
    try_parse_json,
    try_variant_get,
    when,
)

from herdline.functions.arrays import let
from herdline.runtime.hints import with_columns_evaluated_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
}


def with_json_object(
    df: DataFrame, output_col: str, json_col: Column | str, schema: str
) -> DataFrame:
    """Parse ``json_col`` into the struct ``output_col``, or null if it is not exactly one well-formed JSON object.

    Fields whose type does not match ``schema`` are null, and the last value of a duplicate key is used. An object
    too large for Spark's variant type (about 128 MB) raises an error rather than being treated as malformed.

    ``from_json`` returns partial results for malformed input and ignores anything after the first value, so it
    cannot detect a truncated download. The variant parser is strict, and trailing content is detected by wrapping
    the input in an array with a sentinel, which is the second element only if nothing else follows the object.
    """
    # Spark reads this at execution time, so it must stay set. It only affects queries that would otherwise fail.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Use a random sentinel so that it cannot collide with the input.
    sentinel = uuid.uuid4().hex
    wrapped_json = concat(lit("["), json_col, lit(f',"{sentinel}"]'))
    is_well_formed = (
        get(from_json(wrapped_json, "array<string>", _STRICT_JSON_OPTIONS), 1)
        == sentinel
    )
    error = raise_error(
        concat(
            lit("this JSON is too large or deep to parse: "), left(json_col, lit(80))
        )
    )

    def cast_to_schema(parsed: Column) -> Column:
        is_complete = try_variant_get(parsed, "$[1]", "string") == sentinel
        fields = try_variant_get(parsed, "$[0]", schema)
        return when(is_complete, fields).when(parsed.isNull() & is_well_formed, error)

    return with_columns_evaluated_once(
        df, **{output_col: let(try_parse_json(wrapped_json), cast_to_schema)}
    )
