"""Streaming jobs over notifications and delivered notification lines.

``source`` is a folder (or glob) of Parquet files with the columns of
``notifications`` or ``notification_lines``; new files are picked up as
they land.  ``run_until_caught_up`` processes everything available and
stops, which is how a scheduled refresh runs; the same builders serve a
continuously running query.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from notilake.functions import clean_text, decode_yes_no, lenient_int, parse_day_first_date
from notilake.operators import facts
from notilake.operators.relational import row_digest
from notilake.plans.clinical import late_rows, typing_delays
from notilake.plans.lake import LakeRun
from notilake.plans.surveillance import episodes
from notilake.sources import storage
from notilake.sources import lines as line_parser
from notilake.sources.inputs import NOTIFICATION_COLUMNS

NOTIFICATION_SCHEMA = StructType([StructField(c, StringType()) for c in NOTIFICATION_COLUMNS])
SECONDS_PER_DAY = 86_400
# State that grows with the distinct rows seen belongs on disk; Spark's default store holds it in memory.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
LINE_SCHEMA = StructType([
    StructField("file_name", StringType()), StructField("line_no", LongType()), StructField("line", StringType()),
])


def read_stream(spark: SparkSession, source: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """New files of ``source`` as a stream: all there are in each batch, or at most ``files_per_batch``."""
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(source)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` to finish; re-raise its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(df_writer, checkpoint: str) -> StreamingQuery:
    return df_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def _keep_published(spark: SparkSession, result: DataFrame, out: str, name: str, checkpoint: str,
                    finish: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> DataFrame:
    """Publish the whole result of a streaming aggregate after each batch, as a new version of the table ``name``.

    Readers see the table before or after a batch, never between; a replayed batch publishes the same again.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        run = LakeRun(batch.sparkSession, out)
        run.write(name, finish(batch), f"batch {batch_id}")
        run.publish()

    with storage.setting(spark, STATE_STORE, DISK_STATE):
        query = _start(result.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    run_until_caught_up(query)
    return LakeRun(spark, out).read(name)


# --- running counts per state -------------------------------------------------

def state_counts(stream: DataFrame) -> DataFrame:
    """Rows, flagged and known-flag counts per upper-cased reporting state."""
    flag = decode_yes_no("SURTO_SG")
    rows = stream.select(F.upper(clean_text("SG_UF_NOT")).alias("state"), flag.alias("flag"))
    return rows.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.coalesce(F.col("flag"), F.lit(False))).alias("n_flagged"),
        F.count("flag").alias("n_known"),
    )


def stream_notifications_by_state(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    """Keep per-state counts up to date in the published table ``by_state``."""
    return _keep_published(spark, state_counts(read_stream(spark, source, NOTIFICATION_SCHEMA)), out, "by_state", checkpoint)


# --- units that fall silent -------------------------------------------------------

def silent_units(days: DataFrame, silent_days: int) -> DataFrame:
    """Dates on which a unit notified and then not for ``silent_days`` days, as far as any unit's notifications reach.

    ``days`` has one row per unit with all its notification dates, sorted.
    """
    latest = days.agg(F.max(F.element_at("dates", -1)).alias("latest"))
    quiet = F.expr(f"""filter(transform(dates, (d, i) -> struct(
        d AS dt_last, date_add(d, {silent_days}) AS dt_alert, get(dates, i + 1) AS next)),
        x -> x.dt_alert <= latest AND (x.next IS NULL OR x.next > x.dt_alert))""")
    return days.join(F.broadcast(latest)).select("id_health_unit", F.inline(quiet)).drop("next")


def stream_silent_units(spark: SparkSession, source: str, out: str, checkpoint: str, silent_days: int = 7) -> DataFrame:
    """Alert for each health unit that stops notifying, in the published table ``silent_units``.

    The query's state holds the dates of each unit.  Every batch judges all units anew, so
    a silent unit is reported without a row of its own, once, and a late row withdraws an alert.
    """
    rows = read_stream(spark, source, NOTIFICATION_SCHEMA).select(
        lenient_int("CO_UNI_NOT").alias("id_health_unit"), parse_day_first_date("DT_NOTIFIC").alias("day")
    ).where("id_health_unit IS NOT NULL AND day IS NOT NULL")
    days = rows.groupBy("id_health_unit").agg(F.array_sort(F.collect_set("day")).alias("dates"))
    return _keep_published(spark, days, out, "silent_units", checkpoint, lambda batch: silent_units(batch, silent_days))


# --- outbreak episodes --------------------------------------------------------------

def stream_outbreak_episodes(spark: SparkSession, source: str, out: str, checkpoint: str, city_lookup: DataFrame,
                             quiet_days: int = 14) -> DataFrame:
    """Outbreak episodes per city while notifications arrive, in the published table ``episodes``."""
    stream = read_stream(spark, source, NOTIFICATION_SCHEMA).withColumn("notification_id", F.lit(None).cast("long"))
    rows = facts.build_characteristics(stream, city_lookup).withColumns({
        "n": F.lit(1).cast("long"), "n_flagged": F.coalesce(F.col("fl_covid19").cast("long"), F.lit(0))})
    return _keep_published(spark, episodes(rows, quiet_days), out, "episodes", checkpoint)


# --- distinct rows --------------------------------------------------------------

def first_seen(stream: DataFrame) -> DataFrame:
    """Rows that no earlier micro-batch held, each once.

    The state keeps a digest of each row, not its values, and looks up only the
    rows that arrive.  Rows pass through one shuffle and are never sorted or
    gathered in memory.
    """
    return stream.withColumn("_row", row_digest(NOTIFICATION_COLUMNS)).dropDuplicates(["_row"]).select(*NOTIFICATION_COLUMNS)


def stream_distinct_notifications(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    """Emit each distinct notification row once, however often it arrives.

    Digests of the rows seen so far are kept in the query's state, on the executors'
    disks and in the checkpoint.  A batch writes its own ``batch_id=<n>``
    folder, so a replay after a restart rewrites the same rows.
    """
    fresh = first_seen(read_stream(spark, source, NOTIFICATION_SCHEMA))

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    with storage.setting(spark, STATE_STORE, DISK_STATE):
        query = _start(fresh.writeStream.outputMode("append").foreachBatch(emit), checkpoint)
    run_until_caught_up(query)
    return spark.read.schema(NOTIFICATION_SCHEMA).parquet(out).select(*NOTIFICATION_COLUMNS)


# --- late-typed rows ---------------------------------------------------------------

def stream_late_notifications(spark: SparkSession, source: str, out: str, checkpoint: str,
                              threshold_days: int = 30) -> DataFrame:
    """Append notifications typed more than ``threshold_days`` after their date."""
    late = late_rows(typing_delays(read_stream(spark, source, NOTIFICATION_SCHEMA)), threshold_days)
    run_until_caught_up(_start(late.writeStream.format("parquet").option("path", out), checkpoint))
    return spark.read.parquet(out)


# --- weekly counts with a watermark -------------------------------------------------

def stream_weekly_counts_watermark(spark: SparkSession, source: str, out: str, checkpoint: str,
                                   lateness_days: int = 14) -> DataFrame:
    """Count rows per state and Sunday-started week of typing date.

    A week is closed and emitted once the watermark (latest typing date
    seen minus ``lateness_days``) passes its end; rows for closed weeks
    are dropped.
    """
    from notilake.functions import parse_day_first_date

    rows = read_stream(spark, source, NOTIFICATION_SCHEMA).select(
        F.upper(clean_text("SG_UF_NOT")).alias("state"),
        F.timestamp_seconds(F.unix_date(parse_day_first_date("DT_DIGITA")) * F.lit(SECONDS_PER_DAY)).alias("typed_at"),
    ).where(F.col("typed_at").isNotNull())
    # Days count from the epoch (a Thursday) whatever the session's time zone; three days on is a Sunday.
    weekly = rows.withWatermark("typed_at", f"{lateness_days} days").groupBy(
        "state", F.window("typed_at", "7 days", "7 days", "3 days").alias("w")
    ).agg(F.count(F.lit(1)).alias("n_rows"))
    result = weekly.select("state", F.date_from_unix_date((F.unix_seconds("w.start") / SECONDS_PER_DAY).cast("int")).alias("week_start"), "n_rows")
    run_until_caught_up(_start(result.writeStream.outputMode("append").format("parquet").option("path", out),
                               checkpoint))
    return spark.read.parquet(out)


# --- illness appended continuously -------------------------------------------------------

def stream_illness_append(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    """Decode notifications as they arrive and append them to the illness table.

    Each micro-batch is written to its own ``batch_id=<n>`` folder with
    overwrite, so a batch replayed after a restart replaces its own output.
    Ids count on without gaps from the last batch, whose end is kept beside
    the table, so they stay unique over any number of batches and restarts.
    """
    stream = read_stream(spark, source, NOTIFICATION_SCHEMA)

    def append(batch: DataFrame, batch_id: int) -> None:
        ends = f"{checkpoint}-ids"
        start = spark.read.parquet(f"{ends}/{batch_id - 1}").first()["next_id"] if batch_id else 0
        placed = batch.withColumn("_at", F.monotonically_increasing_id()).withColumn("_part", F.spark_partition_id())
        parts = placed.groupBy("_part").agg(F.min("_at").alias("_low"), F.count("*").alias("_n")).persist()
        before = F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")
        numbered = placed.join(parts.withColumn("_before", before), "_part").withColumn(
            "notification_id", F.lit(start) + F.col("_before") + F.col("_at") - F.col("_low")
        )
        facts.build_illness(numbered).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        parts.agg((F.lit(start) + F.coalesce(F.sum("_n"), F.lit(0))).alias("next_id")).write.mode("overwrite").parquet(
            f"{ends}/{batch_id}")
        parts.unpersist()

    run_until_caught_up(_start(stream.writeStream.foreachBatch(append), checkpoint))
    return spark.read.parquet(out).select(*facts.ILLNESS_COLUMNS)


# --- delivered lines ------------------------------------------------------------------------

def stream_ingest_notification_files(spark: SparkSession, source: str, out: str, checkpoint: str,
                                     sep: str = ",") -> DataFrame:
    """Parse delivered lines as they arrive, in any order, by their file's header.

    Per micro-batch: header lines are added to a header table (one row per
    file); data lines of the batch, with the lines still waiting from
    earlier batches, are joined to the known headers; parsed rows go to
    ``out/rows``, malformed lines to ``out/quarantine``, and lines whose
    header has not arrived to a new ``out/pending`` snapshot.  Each batch
    writes its own ``batch_id=<n>`` folders and reads only earlier ones, so
    a replay after a restart rewrites the same output.
    """
    stream = read_stream(spark, source, LINE_SCHEMA)
    line_cols = "file_name string, line_no bigint, line string"

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        line_parser.headers_of(batch, sep).write.mode("overwrite").parquet(f"{out}/headers/batch_id={batch_id}")
        heads = spark.read.schema("file_name string, names array<string>, batch_id bigint").parquet(
            f"{out}/headers"
        ).where(F.col("batch_id") <= batch_id).groupBy("file_name").agg(F.first("names").alias("names"))
        pending = _latest_pending(spark, f"{out}/pending", line_cols, batch_id)
        body = line_parser.data_lines(batch).select("file_name", "line_no", "line").unionByName(pending)
        joined = body.join(heads, "file_name", "left")
        parsed = line_parser.parse_with_headers(joined.where(F.col("names").isNotNull()), sep)
        parsed.where("well_formed").select("file_name", "line_no", *line_parser.fields_by_name(parsed)).write.mode(
            "overwrite"
        ).parquet(f"{out}/rows/batch_id={batch_id}")
        parsed.where(~F.col("well_formed")).select("file_name", "line_no", "line").write.mode("overwrite").parquet(
            f"{out}/quarantine/batch_id={batch_id}"
        )
        joined.where(F.col("names").isNull()).select("file_name", "line_no", "line").write.mode(
            "overwrite"
        ).parquet(f"{out}/pending/batch_id={batch_id}")
        batch.unpersist()

    run_until_caught_up(_start(stream.writeStream.foreachBatch(process), checkpoint))
    cols = ["file_name", "line_no"] + NOTIFICATION_COLUMNS
    schema = "file_name string, line_no bigint, " + ", ".join(f"`{c}` string" for c in NOTIFICATION_COLUMNS)
    return spark.read.schema(schema).parquet(f"{out}/rows").select(*cols)


def _latest_pending(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """The waiting lines left by the latest earlier batch (each batch writes a full snapshot)."""
    if not storage.path_exists(spark, path):
        return spark.createDataFrame([], schema)
    snaps = spark.read.schema(f"{schema}, batch_id bigint").parquet(path).where(F.col("batch_id") < batch_id)
    last = snaps.agg(F.max("batch_id").alias("last"))
    return snaps.join(F.broadcast(last), snaps["batch_id"] == last["last"], "left_semi").drop("batch_id")


def scratch(spark: SparkSession, job: str) -> tuple[str, str]:
    """Fresh output and checkpoint folders for one run of a streaming job."""
    base = storage.scratch_dir(spark, f"stream-{job}")
    return f"{base}/out", f"{base}/checkpoint"
