"""Run one corpus query over a folder of Parquet tables: ``python -m airledger.llm --help``."""

import argparse
from collections.abc import Sequence

from airledger.llm.queries import QUERIES
from airledger.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="airledger.llm",
        description="Prepare a text corpus for language-model training.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--source", required=True, help="a folder with <table>.parquet files"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
