"""Command-line entry point: ``python -m hornwork.llm JOB DATA_DIR DESTINATION``."""

from __future__ import annotations

import argparse
import inspect

from hornwork.llm import queries
from hornwork.session import get_session


def main() -> None:
    """Run one of the ready-made corpus jobs, and write its result as Parquet."""
    jobs = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
    parser = argparse.ArgumentParser(prog="hornwork.llm", description=main.__doc__)
    parser.add_argument("job", choices=jobs)
    parser.add_argument("data_dir", help="a folder of Parquet tables")
    parser.add_argument("destination", help="a folder that does not exist yet")
    args = parser.parse_args()
    jobs[args.job](get_session(), args.data_dir).write.parquet(args.destination)


if __name__ == "__main__":
    main()
