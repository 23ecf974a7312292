"""Run a corpus query over a folder of tables. Paths may be on any file system that Spark can reach."""

import argparse
from collections.abc import Sequence

from herdline.llm import queries
from herdline.runtime.session import session
from herdline.sources.sinks import write_parquet

QUERIES = (
    queries.url_verdicts,
    queries.page_texts,
    queries.document_languages,
    queries.near_copy_classes,
    queries.benchmark_contamination,
    queries.leaked_credentials,
    queries.token_budgets,
    queries.packed_sequences,
    queries.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, run the selected query, and show or write its result."""
    args = _build_parser().parse_args(argv)
    result_df = args.query(session(), args.tables)
    if args.output:
        write_parquet(result_df, f"{args.output}/{args.query.__name__}")
    else:
        result_df.show(truncate=80)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("herdline.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("tables", help="folder of Parquet input tables")
        subparser.add_argument(
            "--output",
            help="write the result below this folder instead of showing its first rows",
        )
    return parser
