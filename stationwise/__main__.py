"""Run one job from the command line (or through ``spark-submit``).

    python -m stationwise weekly_mean_temperature /data/weather as_of=2026-04-30
    python -m stationwise ingest_run_sequence /data/weather --output /data/out/appended

Parameters are ``name=value`` pairs passed to the job function of
:mod:`stationwise.jobs`; integers are converted.  Without ``--output`` the
first rows are shown; with it the whole result is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from stationwise import jobs
from stationwise.session import build_session


def _job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_")
                  and fn.__module__ == jobs.__name__)


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m stationwise")
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("tables_dir")
    parser.add_argument("params", nargs="*", help="name=value parameters of the job")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--master", default=None, help="Spark master (default: as configured)")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.params)
    spark = build_session(args.master or "local[*]", f"stationwise-{args.job}")
    result = getattr(jobs, args.job)(spark, args.tables_dir,
                                     **{k: _value(v) for k, v in params.items()})
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
