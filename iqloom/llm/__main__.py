"""CLI entry point: `python -m iqloom.llm QUERY INPUT OUTPUT` runs a predefined query and writes its result."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from iqloom.llm import queries
from iqloom.session import build_session
from iqloom.sources.table import Table

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = ArgumentParser(prog="iqloom.llm")
    parser.add_argument("--master", help="the Spark master, if it isn't set otherwise")
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("input", help="the folder of text tables")
    parser.add_argument("output", help="the table to write")
    args = parser.parse_args(argv)
    spark = spark or build_session(args.master)
    Table(spark, args.output).replace(QUERIES[args.query](spark, args.input)).show()


if __name__ == "__main__":
    main()
