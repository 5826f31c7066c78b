"""Run a corpus job: ``python -m estate_analytics.llm JOB --data FOLDER --result FOLDER``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from estate_analytics.llm.jobs import JOBS
from estate_analytics.llm.warc import convert_arc_to_warc
from estate_analytics.session import build_session

CONVERT_COMMAND = "convert_archives"


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified by ``argv``, which defaults to the command-line arguments."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="estate_analytics.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument("job", choices=[*jobs, CONVERT_COMMAND])
    parser.add_argument(
        "--data",
        required=True,
        help=f"folder of corpus tables; for {CONVERT_COMMAND}, of ARC files",
    )
    parser.add_argument("--result", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if args.job == CONVERT_COMMAND:
        convert_arc_to_warc(spark, args.data, args.result).groupBy(
            "fault"
        ).count().show(truncate=False)
    else:
        jobs[args.job](spark, args.data).write.parquet(args.result)


if __name__ == "__main__":
    main()
