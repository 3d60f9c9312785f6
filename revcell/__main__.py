"""Run one job from the command line.

    python -m revcell <job> --root <tables> [--day yyyyMMdd] [--out <folder>]
    spark-submit --py-files revcell.zip -m revcell ...   (or a launcher script)

The job's result is written as Parquet to `--out` when given; otherwise its
row count is printed.  The session is the one `spark-submit` configures (set
`spark.checkpoint.dir` to a shared folder and the session time zone to UTC).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from revcell.plans import analytics, approx, index, linking, publish, reports, scoring, store, wide
from revcell.streaming import jobs as streams

JOBS = {
    "daily_reverse_index": index.daily_reverse_index,
    "range_reverse_index": index.range_reverse_index,
    "backfill_reverse_index": index.backfill_reverse_index,
    "daily_wide_column": wide.daily_wide_column,
    "backfill_profile_cells": wide.backfill_profile_cells,
    "backfill_account_cells": wide.backfill_account_cells,
    "write_cell_store": store.write_cell_store,
    "upsert_cell_store": store.upsert_cell_store,
    "catch_up_missed_days": store.catch_up_missed_days,
    "compact_cell_store": store.compact_cell_store,
    "daily_publish": publish.daily_publish,
    "backfill_publish": publish.backfill_publish,
    "post_index_batches": publish.post_index_batches,
    "key_quality_report": reports.key_quality_report,
    "late_row_report": reports.late_row_report,
    "quarantine_bad_daily_keys": reports.quarantine_bad_daily_keys,
    "daily_index_delta": analytics.daily_index_delta,
    "linked_entity_components": linking.linked_entity_components,
    "linked_entity_scoring": scoring.linked_entity_scoring,
    "approx_distinct_keys_per_day": approx.approx_distinct_keys_per_day,
    "stream_reverse_index": streams.stream_reverse_index,
    "stream_cell_load": streams.stream_cell_load,
}


def main(argv=None, spark=None) -> int:
    parser = argparse.ArgumentParser(prog="revcell", description="Run one revcell job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--root", required=True, help="folder of the source tables, or catalog:<database>")
    parser.add_argument("--day", help="day partition yyyyMMdd, for jobs that take one")
    parser.add_argument("--out", help="write the job's result here as Parquet")
    args = parser.parse_args(argv)

    if spark is None:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName(f"revcell-{args.job}").getOrCreate()
    job = JOBS[args.job]
    kwargs = {}
    if args.day is not None:
        if "day" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} takes no --day")
        kwargs["day"] = args.day
    result = job(spark, args.root, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
        print(f"{args.job}: written to {args.out}")
    else:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
