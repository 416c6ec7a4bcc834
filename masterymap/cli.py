"""Command line: run the nightly refresh or a single job with spark-submit.

Example::

    spark-submit -m masterymap.cli refresh \\
        --catalog s3://bucket/question_catalog --docs s3://bucket/question_docs \\
        --finish .../finish --wrong .../wrong --collect .../collect \\
        --store s3://bucket/store --quarantine s3://bucket/quarantine \\
        --version 1800000000000 --mode overwrite
"""

from __future__ import annotations

import argparse

from masterymap.plans import jobs
from masterymap.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="masterymap")
    p.add_argument("job", choices=["refresh", "weak-points", "point-questions", "subject-points"])
    p.add_argument("--catalog", help="integer-form question catalog")
    p.add_argument("--docs", help="double-form question catalog")
    p.add_argument("--finish", help="finished-answers export")
    p.add_argument("--wrong", help="wrong-answers export")
    p.add_argument("--collect", help="bookmarks export")
    p.add_argument("--export-format", default="parquet", choices=["parquet", "text"])
    p.add_argument("--store", required=True, help="keyed store location")
    p.add_argument("--quarantine", help="where rejected lines are appended")
    p.add_argument("--version", type=int, required=True, help="cell version (ms since epoch)")
    p.add_argument("--mode", default="overwrite", choices=["append", "overwrite"])
    p.add_argument("--threshold", type=float, default=0.3)
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"masterymap-{args.job}")
    exports = {"finish": args.finish, "wrong": args.wrong, "collect": args.collect}
    if args.job == "refresh":
        report = jobs.nightly_refresh(
            spark, args.catalog, args.docs, exports, args.store, args.quarantine,
            args.version, args.mode, args.export_format,
        )
        report.tables.show(truncate=False)
        report.rejected.show(truncate=False)
    elif args.job == "weak-points":
        jobs.weak_points_job(
            spark, args.catalog, exports, args.store, args.quarantine, args.version,
            args.mode, args.threshold, args.export_format,
        )
    elif args.job == "point-questions":
        jobs.point_questions_job(spark, args.docs, args.store, args.version, args.mode)
    else:
        jobs.subject_points_job(spark, args.docs, args.store, args.version, args.mode)


if __name__ == "__main__":
    main()
