"""Detect credentials in text, including multi-part credentials that are only recognisable by proximity.

Strong parts, such as long keys, are always reported. A username, short password or server address is common and
harmless on its own, so these weak parts are reported only if a complementary part occurs nearby in the same scope.
Parts are extracted with regular expressions inside tasks, then paired with an interval join.
"""

import re
from bisect import bisect
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    create_map,
    explode,
    floor,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from herdline.llm.batches import map_texts
from herdline.llm.columns import PassthroughColumns, column
from herdline.llm.spans import replace_spans
from herdline.runtime.tasks import runs_in_tasks
from herdline.runtime.workspace import materialize_with_row_ids

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialPattern:
    """A regex for one kind of credential part, taken from group 1 of each leftmost non-overlapping match.

    Parts shorter than ``min_length`` are ignored. The pattern must be valid in both Python and RE2. Parts without
    a role are never paired.
    """

    name: str
    role: str | None
    pattern: str
    min_length: int = 1
    weak: bool = False


_SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""

# This order breaks ties between spans with the same start. Bare hex has no role because it is usually a checksum.
CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        rf"(?i)(?:{_SECRET_NAME_PATTERN}){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        12,
    ),
    CredentialPattern("access", IDENTIFIER, r"(AKIA[A-Z0-9]{14,})"),
    CredentialPattern("hex", None, r"([0-9a-f]{16,})"),
    CredentialPattern(
        "password",
        SECRET,
        rf"""(?i)(?:{_SECRET_NAME_PATTERN}|pwd){_ASSIGNMENT_PATTERN}([^\s"',;]+)""",
        4,
        weak=True,
    ),
    CredentialPattern("key", SECRET, r"([A-Za-z0-9+/]{40,}={0,2})", weak=True),
    CredentialPattern("url_password", SECRET, r"://[^\s:/@]*:([^\s/@]+)@", weak=True),
    CredentialPattern("url_login", IDENTIFIER, r"://([^\s:/@]+):[^\s/@]+@", weak=True),
    CredentialPattern(
        "login",
        IDENTIFIER,
        rf"(?i)(?:user(?:_?name|_?id)?|login|client_?id){_ASSIGNMENT_PATTERN}([\w@.+-]+)",
        weak=True,
    ),
    CredentialPattern(
        "url", ENDPOINT, r"://(?:[^\s/@]+@)?([\w-]+(?:\.[\w-]+)*(?::\d+)?)", weak=True
    ),
    CredentialPattern(
        "host",
        ENDPOINT,
        rf"(?i)(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}([\w-]+(?:\.[\w-]+)+)",
        weak=True,
    ),
    CredentialPattern(
        "address", ENDPOINT, r"\b(\d{1,3}(?:\.\d{1,3}){3}(?::\d+)?)\b", weak=True
    ),
)

# A scope ends at a blank line or at a config file section header.
_SCOPE_END = re.compile(r"\n(?=[ \t\r]*+\n|\[[\w .-]++\][ \t\r]*+\n)")
_PARTS_SCHEMA = (
    "parts array<struct<start:bigint,kind:int,end:bigint,scope:int,match_start:bigint>>"
)


def find_credentials(
    docs_df: DataFrame,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
    reach: int = 256,
    kinds: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
) -> DataFrame:
    """Return the ``keep`` columns (default: all) and a ``secrets`` array of the credential parts in each text.

    Each part has a ``kind``, a ``role``, and ``start`` and exclusive ``end`` offsets in code points. Parts are sorted
    by start, then in the order of ``kinds``, and may overlap. A weak part is included only if it is within ``reach``
    characters of a complementary part in the same scope: secrets pair with identifiers or endpoints, and vice versa.
    Overlapping parts are not paired with each other. A weak part that duplicates an already matched span is dropped.
    ``match_start`` is the offset of the full regex match: in ``token = value`` it points at the name, not the value.

    ``secrets`` replaces any existing column of that name, and is empty for null or empty text. Texts are scanned in
    full and rows are processed independently: parts are never paired across rows, even with duplicate or null IDs.
    """
    passthrough = PassthroughColumns(docs_df, keep, ["secrets"])
    text_alias = passthrough.alias_of(text_col, default="text")
    texts_df = docs_df.select(*passthrough.hidden, column(text_col).alias("text"))
    scanned_df = map_texts(
        texts_df,
        text_alias,
        partial(_scan_credential_parts, tuple(kinds)),
        _PARTS_SCHEMA,
        passthrough.aliases,
    )
    return _resolve_secrets(scanned_df, reach, kinds).select(
        *passthrough.restored, "secrets"
    )


def redact_credentials(
    docs_df: DataFrame,
    text_col: str = "text",
    mask: str = "[REDACTED]",
    reach: int = 256,
) -> DataFrame:
    """Replace every span reported by ``find_credentials`` with ``mask``, preserving all rows, columns and nulls.

    Texts are scanned twice, so that only the few rows with candidate parts need to be materialized for pairing.
    """
    passthrough = PassthroughColumns(docs_df, None, ())
    text_alias = passthrough.alias_of(text_col)
    has_parts = size("parts") > 0
    scanned_df = map_texts(
        docs_df.select(*passthrough.hidden),
        text_alias,
        partial(_scan_credential_parts, CREDENTIAL_PATTERNS),
        _PARTS_SCHEMA,
    )
    redacted_df = replace_spans(
        _resolve_secrets(scanned_df.filter(has_parts), reach, CREDENTIAL_PATTERNS),
        col("secrets"),
        mask,
        text_alias,
    )
    return (
        scanned_df.filter(~has_parts)
        .select(*passthrough.restored)
        .union(redacted_df.select(*passthrough.restored))
    )


def _resolve_secrets(
    scanned_df: DataFrame, reach: int, kinds: Sequence[CredentialPattern]
) -> DataFrame:
    """Materialize the scanned rows and replace ``parts`` with ``secrets``: the strong parts and paired weak parts."""
    indexed_df = materialize_with_row_ids(scanned_df)
    other_cols = scanned_df.drop("parts").columns

    def format_secrets(parts: Column) -> Column:
        def format_part(part: Column) -> Column:
            name, role = (
                _get_kind_attribute(kinds, part.kind, field)
                for field in ("name", "role")
            )
            offsets = (
                part[field].alias(field) for field in ("start", "end", "match_start")
            )
            return struct(name.alias("kind"), role.alias("role"), *offsets)

        return transform(sort_array(parts), format_part).alias("secrets")

    strong_parts = F.filter(
        "parts", lambda part: ~_get_kind_attribute(kinds, part.kind, "weak")
    )
    # Only the few rows with a weak part and at least one other part go through the joins.
    needs_pairing = (size("parts") > 1) & (size(strong_parts) < size("parts"))
    paired_df = _find_paired_weak_parts(
        indexed_df.filter(needs_pairing).select("row", inline("parts")), reach, kinds
    )
    confirmed_parts = coalesce(concat(strong_parts, "linked"), strong_parts)
    resolved_df = (
        indexed_df.filter(needs_pairing)
        .join(paired_df, "row", "left")
        .select(*other_cols, format_secrets(confirmed_parts))
    )
    return (
        indexed_df.filter(~needs_pairing)
        .select(*other_cols, format_secrets(strong_parts))
        .union(resolved_df)
    )


def _find_paired_weak_parts(
    parts_df: DataFrame, reach: int, kinds: Sequence[CredentialPattern]
) -> DataFrame:
    """Return, per ``row``, the weak parts that have a complementary part within ``reach`` characters.

    A complementary part ends in the interval before the weak part or starts in the interval after it. Offsets are
    bucketed into cells as wide as those intervals, which turns the interval join into an equi-join. An interval that
    overlaps a cell always covers one of its boundaries, so only each cell's minimum and maximum starts and ends are
    needed, regardless of how many parts it contains.
    """
    start, end = col("start"), col("end")
    parts_df = parts_df.withColumn(
        "is_secret", _get_kind_attribute(kinds, col("kind"), "role") == SECRET
    ).dropna(subset="is_secret")

    def explode_sides(before: Column, after: Column, value_name: str) -> Column:
        return explode(create_map(lit("before"), before, lit("after"), after)).alias(
            "side", value_name
        )

    def cell_id(offset: Column) -> Column:
        return floor(offset / (reach + 1))

    complement_bounds_df = (
        parts_df.select(
            "row",
            "scope",
            (~col("is_secret")).alias("is_secret"),
            explode_sides(end, start, "edge"),
        )
        .groupBy(
            "row", "scope", "is_secret", "side", cell_id(col("edge")).alias("cell")
        )
        .agg(F.min("edge").alias("first_edge"), F.max("edge").alias("last_edge"))
    )
    low, high = col("low"), col("low") + reach
    return (
        parts_df.filter(_get_kind_attribute(kinds, col("kind"), "weak"))
        .select("*", explode_sides(start - reach, end, "low"))
        .withColumn("cell", explode(sequence(cell_id(low), cell_id(high))))
        .join(complement_bounds_df, ["row", "scope", "is_secret", "side", "cell"])
        .filter((col("last_edge") >= low) & (col("first_edge") <= high))
        .groupBy("row")
        .agg(
            collect_set(struct("start", "kind", "end", "scope", "match_start")).alias(
                "linked"
            )
        )
    )


def _get_kind_attribute(
    kinds: Sequence[CredentialPattern], kind_index: Column, attribute: str
) -> Column:
    values = array(*(lit(getattr(kind, attribute)) for kind in kinds))
    return get(values, kind_index).cast("boolean" if attribute == "weak" else "string")


@runs_in_tasks
def _scan_credential_parts(
    kinds: Sequence[CredentialPattern], texts: pa.Array
) -> list[list]:
    """Extract all candidate parts from each text. A vectorized prefilter selects which patterns to run on each."""
    has_match = np.column_stack(
        [pc.match_substring_regex(texts, kind.pattern) for kind in kinds]
    )
    parts_by_row = [[] for _ in range(len(texts))]
    for row_index in np.flatnonzero(has_match.any(axis=1)):
        text, seen_spans = texts[row_index].as_py(), set()
        scope_ends = [match.start() for match in _SCOPE_END.finditer(text)]
        for kind_index in np.flatnonzero(has_match[row_index]):
            kind = kinds[kind_index]
            for match in re.finditer(kind.pattern, text, re.ASCII):
                start, end = span = match.span(1)
                if end - start >= kind.min_length and not (
                    kind.weak and span in seen_spans
                ):
                    seen_spans.add(span)
                    parts_by_row[row_index].append(
                        (
                            start,
                            kind_index,
                            end,
                            bisect(scope_ends, start),
                            match.start(),
                        )
                    )
    return [parts_by_row]
