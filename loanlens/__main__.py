"""Run a job from the command line or with spark-submit.

    python -m loanlens list
    python -m loanlens <job> <source_dir> [--as-of TIME] [--output DIR] [--show N] [--save PATH]
    python -m loanlens load_csv_exports <source_dir>
    python -m loanlens load_loans <source_dir> --format csv
    python -m loanlens run_sql_query <source_dir> --sql TEXT [--param NAME=VALUE ...]
    spark-submit --py-files loanlens.zip -m loanlens daily_health_checks /data/lending --output /data/out

``source_dir`` holds the tables as ``<name>.parquet``. ``--as-of`` (ISO format, or
``now`` for the current UTC time) sets the time a job reports on. Jobs that write keep
their output under ``--output`` (default: the session's warehouse folder);
``--format csv`` makes a load job read ``<name>.csv`` files instead.
``--save`` also writes the returned rows as Parquet to PATH (it must not exist).
"""

from __future__ import annotations

import argparse
import datetime as _dt
import inspect
import sys

from loanlens.config import build_session
from loanlens.plans import exports, jobs, streams


def available_jobs() -> dict:
    found = {}
    for module in (exports, jobs, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "source_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def _moment(text: str) -> _dt.datetime:
    """An ISO time, in UTC where it names an offset, or ``now``; without time zone, as the tables store it."""
    moment = _dt.datetime.now(_dt.timezone.utc) if text == "now" else _dt.datetime.fromisoformat(text)
    return moment.astimezone(_dt.timezone.utc).replace(tzinfo=None) if moment.tzinfo else moment


def _parameter(text: str) -> tuple[str, str]:
    name, sign, value = text.partition("=")
    if not name or not sign:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="loanlens", description="Run a loan-portfolio job.")
    parser.add_argument("job", help="job name, or 'list' to print the jobs")
    parser.add_argument("source_dir", nargs="?", help="folder with the tables as <name>.parquet")
    parser.add_argument("--output", help="folder for versioned tables, outboxes and stream state")
    parser.add_argument("--as-of", type=_moment, help="time to report on, such as 2024-01-25 or 'now'")
    parser.add_argument("--format", choices=["parquet", "csv"], help="how the exports of a load job are stored")
    parser.add_argument("--sql", help="SQL text for run_sql_query, with :name markers for parameters")
    parser.add_argument("--param", action="append", default=[], type=_parameter, metavar="NAME=VALUE",
                        help="value bound, as text, to a marker of --sql; may be repeated")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--save", help="write the result rows as Parquet to this new path")
    args = parser.parse_args(argv)

    found = available_jobs()
    if args.job == "list":
        for name, fn in found.items():
            summary = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name}: {summary}")
        return 0
    if args.job not in found or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing source_dir; try 'list'")
    fn = found[args.job]
    accepted = inspect.signature(fn).parameters
    if args.param and not args.sql:
        parser.error("--param needs --sql")
    options = {
        "--as-of": ("as_of", args.as_of),
        "--format": ("source_format", args.format),
        "--sql": ("text", args.sql),
        "--param": ("args", dict(args.param)),
    }
    kwargs = {}
    for option, (name, value) in options.items():
        if value:
            if name not in accepted:
                parser.error(f"{args.job} does not take {option}")
            kwargs[name] = value
    if args.output and "output_dir" in accepted:
        kwargs["output_dir"] = args.output
    spark = build_session(app_name=f"loanlens-{args.job}")
    result = fn(spark, args.source_dir, **kwargs)
    if args.save:
        result.write.mode("errorifexists").parquet(args.save)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.save and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
