"""Runs one corpus query on a folder of tables, and writes its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from salesmart.llm.queries import QUERIES
from salesmart.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested query."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m salesmart.llm", description=__doc__
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "folder", help="holds documents, pages, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    queries_by_name[options.query](spark, options.folder).write.parquet(options.output)


if __name__ == "__main__":
    main()
