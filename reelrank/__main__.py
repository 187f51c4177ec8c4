"""Command line: run the whole recommendation or any named job.

    python -m reelrank recommend --data DIR --work DIR --out recs.csv [--k 10]
    python -m reelrank recommend-csv --csv DIR --tuning-csv DIR --uploads DIR --work DIR --out recs.csv
    python -m reelrank run JOB --data DIR --out TABLE_DIR [--model MODEL_DIR]
    python -m reelrank list

``--data`` is a folder holding the tables as ``<name>.parquet``.  ``recommend``
keeps its finished stages under ``--work`` and resumes from them when rerun
after a stop.  ``recommend-csv`` starts from CSV files and keeps the model under
``--work``.  ``run`` writes the job's result as a new Parquet table; jobs that
use a saved model take its folder as ``--model``.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from pyspark.sql import SparkSession

from reelrank.plans import catalog, csv_folders, history, model_lists, modeling, reports, saved_model, serving
from reelrank.streaming import jobs as streaming

_MODULES = {"history": history, "catalog": catalog, "reports": reports,
            "saved_model": saved_model, "model_lists": model_lists, "modeling": modeling,
            "serving": serving, "streaming": streaming}


def named_jobs() -> dict:
    """Every job function of ``(spark, data_dir)`` in the plan modules."""
    out = {}
    for module in _MODULES.values():
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters)
            if params[:2] == ["spark", "data_dir"] and sig.return_annotation == "DataFrame" \
                    and not name.endswith("_job") and not name.startswith("start_"):
                key = f"streaming_{name}" if module is streaming else name
                out[key] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelrank", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    rec = sub.add_parser("recommend", help="tune, train, evaluate and recommend for uploaders")
    rec.add_argument("--data", required=True)
    rec.add_argument("--work", required=True, help="folder for finished stages (resumable)")
    rec.add_argument("--out", required=True, help="recommendations CSV folder")
    rec.add_argument("--k", type=int, default=10)
    rec.add_argument("--min-score", type=float, default=3.5)
    rec.add_argument("--refit", action="store_true",
                     help="recommend from a fit on all rows after reporting holdout RMSE")
    rec.add_argument("--max-rmse", type=float, default=None,
                     help="fail when the best rank's search RMSE is not below this")
    rec.add_argument("--tuning-data", default=None, help="folder with a smaller ratings table to pick the rank on")
    from_csv = sub.add_parser("recommend-csv", help="tune, train and recommend from folders of CSV files")
    for name, text in (("--csv", "folder with movies.csv and ratings.csv"),
                       ("--tuning-csv", "folder with a smaller ratings.csv to pick the rank on"),
                       ("--uploads", "folder of uploaded rating files"),
                       ("--work", "folder for the model and its error"), ("--out", "recommendations CSV folder")):
        from_csv.add_argument(name, required=True, help=text)
    run = sub.add_parser("run", help="run one named job and write its result")
    run.add_argument("job")
    run.add_argument("--data", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--model", default=None, help="folder of a saved model, instead of the data folder's factor tables")
    sub.add_parser("list", help="list the named jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(named_jobs())))
        return 0
    spark = SparkSession.builder.appName("reelrank").getOrCreate()
    if args.command in ("recommend", "recommend-csv"):
        if args.command == "recommend-csv":
            result = csv_folders.recommend_from_csv(spark, args.csv, args.tuning_csv, args.uploads, args.work, args.out)
        else:
            result = modeling.run_recommendation(spark, args.data, args.work, out_csv=args.out,
                                                 k=args.k, min_score=args.min_score, refit=args.refit,
                                                 max_rmse=args.max_rmse, tuning_dir=args.tuning_data)
        metrics = result["metrics"].first().asDict()
        print(json.dumps({"rank": result["rank"], "holdout": metrics, "model": result["model_path"],
                          "out": args.out}))
        return 0
    jobs = named_jobs()
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'python -m reelrank list'")
    job, options = jobs[args.job], {}
    if args.model:
        if "model_dir" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} uses no saved model")
        options["model_dir"] = args.model
    job(spark, args.data, **options).write.parquet(args.out)
    print(json.dumps({"job": args.job, "out": args.out}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
