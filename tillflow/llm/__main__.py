"""Run one corpus job over a data folder."""

import argparse
import inspect
from collections.abc import Sequence

from tillflow.llm import jobs
from tillflow.session import build_session

JOBS = {name: job for name, job in vars(jobs).items() if inspect.getmodule(job) is jobs}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillflow.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--data", required=True, help="folder of documents.parquet, pages.parquet"
    )
    parser.add_argument(
        "--work", help="folder in which to keep the archives or token shards"
    )
    parser.add_argument(
        "--output", help="new Parquet folder for the result, instead of a preview"
    )
    args = parser.parse_args(argv)

    job = JOBS[args.job]
    job_kwargs = {"work_dir": args.work} if args.work else {}
    if job_kwargs.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} writes no files of its own")
    result = job(build_session(args.job), args.data, **job_kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
