"""Run a job from the command line: ``python -m tarmac JOB FEEDS_DIR [options]`` (or through ``spark-submit``)."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tarmac.plans import anomalies, increments, modeling, quality, staging, warehouse


def arguments() -> argparse.ArgumentParser:
    """One subcommand per job."""
    parser = argparse.ArgumentParser(prog="tarmac", description=__doc__)
    jobs = parser.add_subparsers(dest="job", required=True)

    def job(name: str, text: str) -> argparse.ArgumentParser:
        found = jobs.add_parser(name, help=text)
        found.add_argument("feeds_dir")
        return found

    job("contents", "count the rows and values that the feeds hold")
    job("stage", "write all staged tables and marts").add_argument("staged_dir")
    job("add", "load the batches that the warehouse lacks").add_argument("warehouse_dir")
    job("score", "score all flights with the saved model").add_argument("scores_dir")
    job("load", "check and reload the warehouse").add_argument("warehouse_dir")
    spikes = job("spikes", "days on which an airport's delays stand out")
    spikes.add_argument("--airport", help="default: the busiest")
    spikes.add_argument("--start", help="first day, yyyy-mm-dd")
    spikes.add_argument("--end", help="last day, yyyy-mm-dd")
    spikes.add_argument("--threshold", type=float, default=3.0, help="standard deviations above the trailing mean")
    train = job("train", "train, evaluate and save the delay model")
    train.add_argument("--limit", type=int, help="train on the first so many flights")
    train.add_argument("--seed", type=int, default=42)
    train.add_argument("--model-dir", help="default: a folder under spark.checkpoint.dir")
    return parser


def main(argv: list[str] | None = None) -> None:
    """Run the job that the arguments name and print its report."""
    args = arguments().parse_args(argv)
    spark = SparkSession.builder.appName(f"tarmac {args.job}").getOrCreate()
    if args.job == "stage":
        for stage, counts in staging.run_staging(spark, args.feeds_dir, args.staged_dir).items():
            print(stage, *(f"{name}={value}" for name, value in counts.items()))
    elif args.job == "contents":
        quality.feed_contents(spark, args.feeds_dir).show(1000, truncate=False)
    elif args.job == "load":
        warehouse.load_warehouse(spark, args.feeds_dir, args.warehouse_dir).show(truncate=False)
    elif args.job == "add":
        increments.incremental_load(spark, args.feeds_dir, args.warehouse_dir).orderBy("batch_start").show(truncate=False)
    elif args.job == "score":
        print(modeling.write_scores(spark, args.feeds_dir, args.scores_dir).count(), "flights scored")
    elif args.job == "spikes":
        anomalies.anomaly_preview(spark, args.feeds_dir, airport=args.airport, start=args.start, end=args.end,
                                  threshold=args.threshold).show(truncate=False)
    else:
        modeling.train_model(spark, args.feeds_dir, seed=args.seed, limit=args.limit, path=args.model_dir).show()


if __name__ == "__main__":
    main()
