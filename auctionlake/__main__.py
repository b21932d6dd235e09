"""Run one job from the command line.

    python -m auctionlake <job> <data_dir> [--param name=value ...] [--out folder] [--show N]

The job's result is shown (first N rows) or, with --out, written as Parquet
to a folder that must not exist yet. Parameter values are read as JSON when
they parse (numbers, lists, true/false), else as text.
"""

from __future__ import annotations

import argparse
import json

from auctionlake.plans import classify, dashboard, geocoding, landing, refresh, website
from auctionlake.session import build_session
from auctionlake.sources.store import write_table
from auctionlake.streaming import ingest

MODULES = (dashboard, landing, geocoding, refresh, website, classify, ingest)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def _value(text: str):
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m auctionlake")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    params = {}
    for item in args.param:
        name, _, text = item.partition("=")
        params[name] = _value(text)
    spark = build_session(args.master)
    result = find_job(args.job)(spark, args.data_dir, **params)
    if args.out:
        write_table(result, args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
