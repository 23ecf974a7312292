"""Allow or block URLs against a large rule set using an inverted token index, in native Spark SQL.

A rule consists of a regular expression and the complete alphanumeric tokens that any matching URL must contain.
Each rule is indexed by whichever of its tokens is least frequent in the URLs. URLs are joined to the index on their
own tokens, so only a few candidate expressions are evaluated per URL.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    format_string,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    when,
    zeroifnull,
)

from herdline.llm.columns import PassthroughColumns, column, lower_ascii
from herdline.runtime.hints import materialize_for_join
from herdline.runtime.workspace import materialize_with_row_ids

# URL patterns for pages with no useful training text, in the syntax of ``compile_pattern_rules``.
NON_CONTENT_PATTERNS = (
    "||ads.",
    "||adserver.",
    "/login^",
    "/logout^",
    "/signup^",
    "/cart^",
    "/checkout^",
    "/wp-admin/",
    "/search?*q=",
    "^sessionid=",
    ".exe|",
    ".zip|",
)

# Sentinel token added to every URL so that rules with no tokens are still evaluated.
_ANY_URL = ""
_HOST_OR_SUBDOMAIN = r"^(?:[^/?]*\.)?"


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile rows ``(host, path, verdict)``. A rule is named by its host and path, like ``example.org/news/``.

    It fits its host and all subdomains, in any case, if the URL's path starts with its own. A null path is empty,
    and a rule without a host or verdict fits nothing. Site rules outrank pattern rules.
    """
    host = lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    name = concat(host, path)
    # The lookaheads require the URL's host to end here and stop the path from matching into the query string.
    lookaheads = format_string(r"(?![^/?])(?=[^?]{%d})", length(path))
    regex = concat(
        lit(_HOST_OR_SUBDOMAIN), _escape_regex(host), lookaheads, _escape_regex(path)
    )
    return _compile_rules(rules, "site", name, regex, concat(name, lit("*")))


def compile_pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile ``(pattern, verdict)`` rows in filter-list syntax. Rules with a null pattern or verdict are dropped.

    A pattern can match anywhere in the host, path and query, ignoring ASCII case. ``*`` is a wildcard, and ``^``
    matches the end or any character other than a letter, digit or ``_.%-``. A leading ``||`` anchors to the start
    of the host or one of its labels, a leading ``|`` to the start of the host, and a trailing ``|`` to the end.
    """
    pattern = col("pattern")
    prefix, body, suffix = (
        regexp_extract(pattern, r"(?s)^(\|{0,2})(.*?)(\|?)\z", group)
        for group in (1, 2, 3)
    )
    body = regexp_replace(_escape_regex(body), r"(\\\*)+", ".*")
    body = replace(body, lit(r"\^"), lit(r"(?:[^\w.%-]|\z)"))
    start_anchor = (
        when(prefix == "||", _HOST_OR_SUBDOMAIN).when(prefix == "|", "^").otherwise("")
    )
    regex = concat(
        lit("(?is)"), start_anchor, body, when(suffix == "|", r"\z").otherwise("")
    )
    return _compile_rules(
        rules, "pattern", pattern, regex, concat(lit("*"), pattern, lit("*"))
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url_column: str = "url",
    keep: Sequence[str] = ("page_id",),
    default: str = "allow",
) -> DataFrame:
    """Return each row's ``keep`` columns with ``host``, ``path``, ``rule``, ``verdict`` and ``rule_kind``.

    ``rules`` is a union of compiled rules. If several match, precedence goes to site rules over pattern rules, then
    the longest rule, then ``block`` over ``allow``, then the last name in sort order. If none match, the rule is
    null and the verdict is ``default``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path
    continues to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Output columns replace
    input columns of the same name. All rows are preserved, including duplicates, and either input may be empty.

    The rule index is broadcast if it is small enough. Otherwise adaptive query execution handles join skew from
    frequent tokens.
    """
    passthrough = PassthroughColumns(
        pages, keep, ["host", "path", "rule", "verdict", "rule_kind"]
    )
    url = coalesce(column(url_column), lit(""))
    host, path, query = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)([^#]*)", group) for group in (1, 2, 3)
    )
    url_parts = [
        lower_ascii(host).alias("host"),
        path.alias("path"),
        query.alias("query"),
    ]
    urls = materialize_with_row_ids(pages.select(*passthrough.hidden, *url_parts))

    token_array = regexp_extract_all(lower_ascii(col("subject")), lit("[a-z0-9]+"), 0)
    subjects = urls.select("row", concat("host", "path", "query").alias("subject"))
    url_tokens = subjects.withColumn(
        "token", explode(array_union(token_array, array(lit(_ANY_URL))))
    )
    precedence = struct(
        col("rule_kind") == "site", length("rule"), "verdict", "rule", "rule_kind"
    )
    best_matches = (
        url_tokens.join(
            materialize_for_join(index_by_rarest_token(rules, url_tokens)), "token"
        )
        .filter(regexp_like("subject", "regex"))
        .groupBy("row")
        .agg(F.max(precedence).alias("best"))
    )
    rule_columns = (
        "best.rule",
        coalesce("best.verdict", lit(default)).alias("verdict"),
        "best.rule_kind",
    )
    return urls.join(best_matches, "row", "left").select(
        *passthrough.restored, "host", "path", *rule_columns
    )


def index_by_rarest_token(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each distinct compiled rule with whichever of its tokens is least frequent in ``url_tokens``."""
    rule_tokens = rules.withColumn("token", explode_outer("tokens")).fillna(
        _ANY_URL, "token"
    )
    distinct_tokens = materialize_for_join(rule_tokens.select("token").distinct())
    token_counts = (
        url_tokens.select("token")
        .join(distinct_tokens, "token", "left_semi")
        .groupBy("token")
        .count()
    )
    return (
        rule_tokens.join(token_counts, "token", "left")
        .groupBy("rule", "rule_kind", "verdict", "regex")
        .agg(min_by("token", struct(zeroifnull("count"), "token")).alias("token"))
    )


def _compile_rules(
    rules: DataFrame, kind: str, name: Column, regex: Column, wildcard_pattern: Column
) -> DataFrame:
    """Build the compiled rule columns, extracting the index tokens from ``wildcard_pattern``.

    ``wildcard_pattern`` is the rule text with ``*`` wherever a URL may have more characters. Tokens adjacent to a
    ``*`` may be partial and are skipped.
    """
    tokens = regexp_extract_all(
        lower_ascii(wildcard_pattern), lit(r"(?<![a-z0-9*])[a-z0-9]++(?!\*)"), 0
    )
    columns = {
        "rule": name,
        "rule_kind": lit(kind),
        "verdict": col("verdict"),
        "regex": regex,
        "tokens": tokens,
    }
    return rules.select(*(value.alias(key) for key, value in columns.items())).dropna(
        subset=["rule", "verdict"]
    )


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")
