"""Command line: run one job over a folder of tables and write its result.

    python -m tidemark.run JOB BASE_DIR OUT_DIR [--show N]

``BASE_DIR`` holds the tables as ``<name>.parquet``; the result is written as
Parquet to ``OUT_DIR``.  The session's ``spark.checkpoint.dir`` must name a
shared folder for jobs that write intermediate tables or run as streams.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tidemark.plans import jobs, site_jobs, stream_jobs


def available_jobs() -> dict:
    found = {}
    for module in (jobs, site_jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "base_dir"] and params[2:] in ([], ["run_dir"]):
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    all_jobs = available_jobs()
    parser = argparse.ArgumentParser(description="Run a tidemark job.")
    parser.add_argument("job", choices=sorted(all_jobs))
    parser.add_argument("base_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--run-dir", help="folder of a stream job's output and checkpoint; give it again to go on after a stop")
    args = parser.parse_args(argv)
    takes_folder = "run_dir" in inspect.signature(all_jobs[args.job]).parameters
    if args.run_dir and not takes_folder:
        parser.error(f"{args.job} is no stream job")
    spark = SparkSession.builder.appName(f"tidemark-{args.job}").getOrCreate()
    result = all_jobs[args.job](spark, args.base_dir, **({"run_dir": args.run_dir} if args.run_dir else {}))
    result.write.mode("errorifexists").parquet(args.out_dir)
    if args.show:
        spark.read.parquet(args.out_dir).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
