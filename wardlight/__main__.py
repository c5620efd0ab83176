"""Run a job from the command line: ``python -m wardlight JOB --folder TABLES [name=value ...]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from wardlight.jobs import all_jobs
from wardlight.session import build_session
from wardlight.sources.tables import Tables


def main(argv: Sequence[str] | None = None) -> None:
    jobs = all_jobs()
    job_help = "\n".join(
        f"  {name}: {inspect.getdoc(job).splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        "wardlight",
        epilog=f"jobs:\n{job_help.replace('%', '%%')}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument(
        "options",
        nargs="*",
        metavar="name=value",
        help="options of the job; lists are JSON",
    )
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--folder", help="read the tables <name>.parquet in this folder"
    )
    source_group.add_argument(
        "--from-schema", help="read the tables of this catalog schema"
    )
    parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its top",
    )
    args = parser.parse_intermixed_args(argv)
    try:
        options = parse_options(jobs[args.job], args.options)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("wardlight").setLevel(logging.INFO)
    spark = build_session()
    source = args.folder or Tables.in_schema(spark, args.from_schema)
    result_df = jobs[args.job](spark, source, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


def parse_options(job: Callable, raw_options: Sequence[str]) -> dict[str, object]:
    """Parse ``name=value`` pairs into keyword arguments. Values of non-string parameters are decoded as JSON."""
    parameters = dict(list(inspect.signature(job).parameters.items())[2:])
    options = {}
    for raw_option in raw_options:
        name, _, value = raw_option.partition("=")
        if name not in parameters:
            raise ValueError(
                f"{job.__name__} has no option {name!r}; it has {list(parameters)}"
            )
        accepts_str = "str" in parameters[name].annotation.split(" | ")
        options[name] = value if accepts_str else json.loads(value)
    return options


if __name__ == "__main__":
    main()
