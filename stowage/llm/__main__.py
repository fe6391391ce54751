"""Run a corpus job on a dataset directory: `python -m stowage.llm JOB --data-dir DATA`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from stowage.llm.queries import JOBS
from stowage.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and write or print its result."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser("stowage.llm", description=__doc__)
    parser.add_argument("job", choices=jobs)
    parser.add_argument("--data-dir", required=True, help="the dataset folder")
    parser.add_argument(
        "--result", help="a new folder for the result (default: print its head)"
    )
    arguments = parser.parse_args(argv)
    result_df = jobs[arguments.job](build_session(arguments.job), arguments.data_dir)
    if arguments.result:
        result_df.write.parquet(arguments.result)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
