"""Run one job from the command line.

    python -m lakeshore <module.job> <data_dir> [--out FOLDER] [--master URL] [--show N] [key=value ...]

``<module.job>`` names a function in ``lakeshore.plans`` (for example
``stations.pagerank`` or ``films.term_search``); ``key=value`` pairs become
keyword arguments (numbers are parsed). With ``--out`` the job writes its
result files; otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import ast
import importlib


def _value(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="python -m lakeshore", description="Run one lakeshore job.")
    ap.add_argument("job", help="module.function inside lakeshore.plans, e.g. stations.pagerank")
    ap.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    ap.add_argument("--out", help="output folder for jobs that write results")
    ap.add_argument("--master", default="local[*]")
    ap.add_argument("--show", type=int, default=20)
    ap.add_argument("params", nargs="*", help="key=value keyword arguments")
    args = ap.parse_intermixed_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"lakeshore.plans.{module_name}"), func_name)
    kwargs = dict(p.split("=", 1) for p in args.params)
    kwargs = {k: _value(v) for k, v in kwargs.items()}
    if args.out:
        kwargs["out"] = args.out

    from lakeshore.session import build_session

    spark = build_session(args.master)
    df = job(spark, args.data_dir, **kwargs)
    if not args.out:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
