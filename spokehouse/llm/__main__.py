"""CLI entry point: run one corpus query on a directory of tables and write the result."""

import argparse

from spokehouse.llm.queries import ALL_QUERIES
from spokehouse.session import create_session_builder
from spokehouse.sources.parquet import write_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "spokehouse.llm", description="Jobs on a corpus of documents."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in ALL_QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0]
        )
        subparser.add_argument(
            "--tables", required=True, help="folder of the corpus tables"
        )
        subparser.add_argument(
            "--target", required=True, help="folder in which to put the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)

    query_name = args.query.__name__
    spark = create_session_builder(f"spokehouse {query_name}").getOrCreate()
    write_table(args.query(spark, args.tables), f"{args.target}/{query_name}").show()


if __name__ == "__main__":
    main()
