"""The command line of the corpus queries: `python -m spokeline.llm QUERY WAREHOUSE TARGET`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from spokeline.catalog import discover_queries
from spokeline.session import build_session, scratch_scope
from spokeline.sources.files import write_parquet
from spokeline.sources.filesystem import require_path_absent


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query, write its result to a new Parquet table and clean up its intermediate tables."""
    queries = discover_queries(["spokeline.llm"])
    parser = argparse.ArgumentParser(
        prog="python -m spokeline.llm", description="Run a query over a text corpus."
    )
    parser.add_argument("query", choices=queries)
    parser.add_argument(
        "warehouse",
        help="folder that holds documents.parquet and, for quality, labels.parquet",
    )
    parser.add_argument("target", help="folder for the result, which must not exist")
    args = parser.parse_args(argv)
    spark = build_session()
    require_path_absent(spark, args.target)
    with scratch_scope(spark):
        write_parquet(queries[args.query](spark, args.warehouse), args.target)


if __name__ == "__main__":
    main()
