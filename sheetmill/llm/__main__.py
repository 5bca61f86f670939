"""CLI entry point. Run `python -m sheetmill.llm <query> --data <folder> --output <folder>`, or use `spark-submit`."""

import argparse
import inspect

from sheetmill.llm import queries
from sheetmill.session import build_session


def main() -> None:
    functions = inspect.getmembers(queries, inspect.isfunction)
    query_names = [
        name
        for name, func in functions
        if func.__module__ == queries.__name__ and not name.startswith("_")
    ]
    parser = argparse.ArgumentParser(
        prog="sheetmill.llm", description="Run one corpus query."
    )
    parser.add_argument("name", choices=query_names)
    parser.add_argument("--data", required=True, help="folder of input tables")
    parser.add_argument(
        "--output", required=True, help="new folder for the result, as Parquet"
    )
    args = parser.parse_args()
    getattr(queries, args.name)(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
