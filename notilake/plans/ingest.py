"""Jobs that bring delivered notification files into the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from notilake.plans.lake import LakeRun
from notilake.sources import lines as line_parser
from notilake.sources import storage
from notilake.sources.inputs import input_path, load_input


def ingest_notification_files(spark: SparkSession, root: str, sep: str = ",",
                              output_root: str | None = None) -> DataFrame:
    """Parse delivered lines by header name; malformed lines go to quarantine.

    The lake gets three tables, to be read with ``lake.read_lake_table``:
    ``delivered_notifications`` (the parsed rows, returned as written),
    ``quarantine`` (file name, line number, line, reason) and
    ``separator_failures`` (files whose header has fewer than three columns).
    """
    run = LakeRun(spark, output_root or storage.lake_root(spark, [input_path(root, "notification_lines")]))
    inputs = f"{storage.files_digest(spark, [input_path(root, 'notification_lines')])} {sep}"
    result = line_parser.ingest_lines(load_input(spark, root, "notification_lines"), sep)
    # Split once for the two tables taken from it; a lost block is computed again.
    result.parsed.persist()
    run.write("delivered_notifications", result.rows, inputs)
    run.write("quarantine", result.quarantine, inputs)
    result.parsed.unpersist()
    run.write("separator_failures", result.separator_failures, inputs)
    run.publish()
    return run.read("delivered_notifications")
