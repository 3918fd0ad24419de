"""Command line for the jobs that write their results.

    python -m prlens.cli suite <dataset_root> <output_root>
    python -m prlens.cli ranking <name> <dataset_root> <output_path>
    python -m prlens.cli review-depth <dataset_root> <output_root>
    python -m prlens.cli summary <dataset_root> <output_path> [--format csv|parquet]
    python -m prlens.cli quarantine <dataset_root> <clean_path> <quarantine_path>
    python -m prlens.cli snapshot <dataset_root> <target_table>

``--master`` sets the Spark master (default: from the launcher).
"""

from __future__ import annotations

import argparse

from prlens import jobs
from prlens.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="prlens", description="Write prlens reports and tables.")
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="command", required=True)
    suite = sub.add_parser("suite", help="every language ranking and the cohort summary")
    suite.add_argument("dataset_root")
    suite.add_argument("output_root")
    ranking = sub.add_parser("ranking", help="one language ranking as a text report")
    ranking.add_argument("name", choices=sorted(jobs.RANKING_VALUES))
    ranking.add_argument("dataset_root")
    ranking.add_argument("output_path")
    depth = sub.add_parser("review-depth", help="both review-depth rankings")
    depth.add_argument("dataset_root")
    depth.add_argument("output_root")
    summary = sub.add_parser("summary", help="the agent cohort summary as a summary file")
    summary.add_argument("dataset_root")
    summary.add_argument("output_path")
    summary.add_argument("--format", choices=("csv", "parquet"), default="csv")
    quarantine = sub.add_parser("quarantine", help="clean and quarantined pull requests")
    quarantine.add_argument("dataset_root")
    quarantine.add_argument("clean_path")
    quarantine.add_argument("quarantine_path")
    snapshot = sub.add_parser("snapshot", help="merge the raw crawl into the latest-snapshot table")
    snapshot.add_argument("dataset_root")
    snapshot.add_argument("target")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "suite":
        jobs.report_suite_run(spark, args.dataset_root, args.output_root).show(truncate=False)
    elif args.command == "ranking":
        jobs.write_language_ranking(spark, args.dataset_root, args.name, args.output_path).show()
    elif args.command == "review-depth":
        for top in jobs.write_review_depth_reports(spark, args.dataset_root, args.output_root):
            top.show()
    elif args.command == "summary":
        jobs.write_sar_agent_summary(spark, args.dataset_root, args.output_path,
                                     args.format).show(truncate=False)
    elif args.command == "quarantine":
        jobs.write_pull_request_quarantine(spark, args.dataset_root, args.clean_path,
                                           args.quarantine_path)
    else:
        print(f"{jobs.merge_latest_snapshots(spark, args.dataset_root, args.target).count()} pull requests")


if __name__ == "__main__":
    main()
