"""Run one corpus operator on a folder of tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from grandstand.llm.queries import QUERIES
from grandstand.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the operator named in ``argv``, creating a session if ``spark`` is not provided."""
    parser = argparse.ArgumentParser(
        prog="python -m grandstand.llm",
        description=__doc__,
        epilog="\n".join(f"{name}: {query.__doc__}" for name, query in QUERIES.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=tuple(QUERIES), metavar="NAME", help="one of those listed below"
    )
    parser.add_argument("tables", help="the folder that holds the tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    QUERIES[args.name](spark or build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
