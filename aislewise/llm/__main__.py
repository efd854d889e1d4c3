"""Run a corpus query over a folder of tables, and write its result as Parquet."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from aislewise.llm import queries
from aislewise.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser(
        prog="python -m aislewise.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(query).replace("%", "%%")
        )
        subparser.add_argument(
            "folder", help="holds documents, labels and embeddings as .parquet"
        )
        subparser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("aislewise").setLevel(logging.INFO)
    spark = build_session(f"aislewise {args.query}")
    QUERIES[args.query](spark, args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
