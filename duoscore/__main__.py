"""Command-line jobs: ``python -m duoscore <job> ...`` (or ``spark-submit`` with this module).

Jobs:
  study      LISTINGS OUT_ROOT [--format parquet|csv] [--min-genre-games N]
             [--min-developer-titles N] [--min-reviews N]
  convert    CSV_FOLDER DEST [--num-files N]
  charts     RESULTS_ROOT OUT_ROOT [--format parquet|csv]
  refresh    LISTINGS FEED OUT_ROOT
  csv-study  CSV_FOLDER OUT_ROOT

Each job prints its manifest of written outputs and row counts.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from duoscore.plans import jobs, study, workflows


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="duoscore", description="Critic-versus-user rating jobs on Spark")
    sub = p.add_subparsers(dest="job", required=True)

    s = sub.add_parser("study", help="write the nine study results")
    s.add_argument("listings")
    s.add_argument("out_root")
    s.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    s.add_argument("--min-genre-games", type=int, default=study.MIN_GENRE_GAMES)
    s.add_argument("--min-developer-titles", type=int, default=study.MIN_DEVELOPER_TITLES)
    s.add_argument("--min-reviews", type=int, default=study.MIN_REVIEWS)

    c = sub.add_parser("convert", help="type headed CSV listing files into one Parquet dataset")
    c.add_argument("src")
    c.add_argument("dst")
    c.add_argument("--num-files", type=int, default=None)

    ch = sub.add_parser("charts", help="write the eleven chart datasets from written results")
    ch.add_argument("results_root")
    ch.add_argument("out_root")
    ch.add_argument("--format", default="parquet", choices=["parquet", "csv"])

    r = sub.add_parser("refresh", help="merge the re-scrape feed, then rerun the study")
    r.add_argument("listings")
    r.add_argument("feed")
    r.add_argument("out_root")

    e = sub.add_parser("csv-study", help="convert CSV exports, run the study, build the charts")
    e.add_argument("src")
    e.add_argument("out_root")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"duoscore-{args.job}").getOrCreate()
    if args.job == "study":
        manifest = jobs.run_study_from_path(
            spark,
            args.listings,
            args.out_root,
            args.format,
            min_genre_games=args.min_genre_games,
            min_developer_titles=args.min_developer_titles,
            min_reviews=args.min_reviews,
        )
    elif args.job == "convert":
        n = workflows.convert_exports(spark, args.src, args.dst, args.num_files)
        manifest = spark.createDataFrame([("listings", n)], "output string, num_rows bigint")
    elif args.job == "charts":
        manifest = jobs.run_charts(spark, args.results_root, args.out_root, args.format)
    elif args.job == "refresh":
        manifest = workflows.refreshed_study(spark, args.listings, args.feed, args.out_root)
    else:
        manifest = workflows.study_from_csv_files(spark, args.src, args.out_root)
    manifest.show(truncate=False)


if __name__ == "__main__":
    main()
