"""Apply one corpus operator to a folder of tables: ``python -m runlake.llm NAME CORPUS_FOLDER OUTPUT_FOLDER``."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from runlake.llm import queries
from runlake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="runlake.llm",
        description="Apply one corpus operator to a folder of tables.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__.splitlines()[0], description=query.__doc__
            )
            subparser.add_argument("corpus", help="folder of <table>.parquet files")
            subparser.add_argument(
                "output", help="new folder for the result, as Parquet"
            )
            subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    options.query(build_session(), options.corpus).write.parquet(options.output)


if __name__ == "__main__":
    main()
