"""UI event log: ingest with a fixed schema, redact inline images, speaking timings from events,
runs of event types, hourly ingest reconciliation and a constrained load with rejects.

One looping kiosk session can hold a tenth of all events, so nothing here sorts or collects a
whole session in one task: per-session results are grouped aggregates (partially aggregated on
the map side) and the run numbering uses the sliced window operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examflow import schemas
from examflow.functions import columns as C
from examflow.operators import clean as CL
from examflow.operators import windows as W
from examflow.operators.relational import materialize
from examflow.session import work_dir
from examflow.sinks import files as K
from examflow.sources import files
from examflow.sources.tables import Tables

# An inline image: data URI of an image type followed by its base64 payload.
INLINE_IMAGE = r"data:image/[A-Za-z0-9.+-]+;base64,[A-Za-z0-9+/=]*"
IMAGE_MARKER = "[image removed]"


def distinct_events(events: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """One row per _id (rows sharing an _id are copies), or one per _id and the columns `within`."""
    return events.dropDuplicates([*within, "_id"])


def meta_type(metadata="metadata") -> F.Column:
    """The 'type' member of the metadata JSON; null if absent or the text is not valid JSON."""
    return F.when(C.json_valid(metadata), F.try_variant_get(F.try_parse_json(metadata), "$.type", "string"))


def ingest_ui_events(events: DataFrame) -> DataFrame:
    return distinct_events(events).withColumns({
        "metadataRaw": F.regexp_replace("metadataRaw", INLINE_IMAGE, IMAGE_MARKER),
        "meta_type": meta_type(),
        "event_time": C.epoch_ms_to_timestamp("timestamp"),
        "event_date": C.epoch_ms_to_date("timestamp"),
    })


def load_event_pages(spark: SparkSession, path: str) -> DataFrame:
    """The events of all saved pages below `path`, each once, with the hour of its page.

    A page that states another number of records than it holds stops the load.
    """
    events = distinct_events(files.scan_json_envelope(spark, path, schemas.UI_EVENTS))
    return events.withColumn("page_hour", F.date_trunc("hour", F.timestamp_millis("timestamp")))


def listed_session_events(spark: SparkSession, lists: str, events: DataFrame, target: str) -> DataFrame:
    """Per listed session of each country the number of its events and the time of the first and last one.

    `lists` holds text files of session ids, one a line, in a folder for each country. The events found are written below
    `target`, a folder a country; an event of a session that several countries list is in each of them.
    """
    listed = materialize(files.scan_id_lists(spark, lists).withColumnRenamed("id", "deliveryExecutionId").distinct())
    # Copies have the same session and day, so one shuffle by both serves the join and the search for copies, and a session
    # with very many events is spread over its days.
    events = events.withColumn("_day", F.coalesce(F.floor(F.col("timestamp") / W.DAY_MS), F.lit(0)))
    days = events.select("deliveryExecutionId", "_day").distinct().join(listed, "deliveryExecutionId").hint("shuffle_hash")
    at = ["deliveryExecutionId", "_day"]
    found = distinct_events(events.join(days, at), ("country", *at)).drop("_day")
    written = spark.read.schema(found.schema).parquet(K.publish(found, target, ["country"]))
    counts = written.groupBy("country", "deliveryExecutionId").agg(
        F.count("*").alias("n_events"), F.min("timestamp").alias("first_event"), F.max("timestamp").alias("last_event"))
    return listed.join(counts, ["country", "deliveryExecutionId"], "left") \
        .select("country", "deliveryExecutionId", F.coalesce("n_events", F.lit(0)).alias("n_events"), "first_event", "last_event")


def event_durations(events: DataFrame) -> DataFrame:
    """Seconds from first play to first record, and from first record to first move, per session
    and speaking cluster. Minimums ignore repeated hits, so no dedupe shuffle is needed."""
    e = events.filter(F.col("itemId").startswith("cluster"))
    g = e.groupBy("deliveryExecutionId", "itemId").agg(
        F.min(F.when(F.col("domEventType") == "play", F.col("timestamp"))).alias("play"),
        F.min(F.when(F.col("domEventType") == "record", F.col("timestamp"))).alias("record"),
        F.min(F.when(meta_type() == "move", F.col("timestamp"))).alias("move"),
    )
    both = F.col("play").isNotNull() & F.col("record").isNotNull()
    return g.select(
        "deliveryExecutionId", "itemId",
        F.when(both, (F.col("record") - F.col("play")) / 1000.0).otherwise(F.lit(0.0)).alias("dur_ui_1"),
        F.when(both, (F.col("move") - F.col("record")) / 1000.0).otherwise(F.lit(0.0)).alias("dur_ui_2"),
    )


def event_runs(events: DataFrame) -> DataFrame:
    e = distinct_events(events.select("_id", "deliveryExecutionId", "timestamp", "domEventType"))
    return W.run_ids(e, "deliveryExecutionId", ["timestamp", "_id"], "domEventType", "run_id").select(
        "_id", "deliveryExecutionId", "run_id")


def item_visits(events: DataFrame) -> DataFrame:
    """How students move through a test: per session and item the place among the items opened, events, visits, time.

    A visit is an unbroken run of events on one item; events without an item don't end it.
    """
    e = distinct_events(events.select("_id", "deliveryExecutionId", "timestamp", "itemId")).filter(F.col("itemId").isNotNull())
    visits = W.run_ids(e, "deliveryExecutionId", ["timestamp", "_id"], "itemId", "visit") \
        .groupBy("deliveryExecutionId", "itemId", "visit").agg(
            F.count("*").alias("n"), (F.max("timestamp") - F.min("timestamp")).alias("ms"))
    items = visits.groupBy("deliveryExecutionId", "itemId").agg(
        F.min("visit").alias("first"), F.sum("n").alias("n_events"), F.count("*").alias("n_visits"), F.sum("ms").alias("visit_ms"))
    # By now a session has one row per item of its test.
    place = F.row_number().over(Window.partitionBy("deliveryExecutionId").orderBy("first"))
    return items.select("deliveryExecutionId", "itemId", place.cast("bigint").alias("first_position"), "n_events", "n_visits", "visit_ms")


def reconcile_ingest(events: DataFrame) -> DataFrame:
    """Events per UTC hour slice, the last id seen in it, and the running total over slices.

    The running total is a window over the slice table, which has one row per hour of the time
    span, not one per event.
    """
    e = events.select("_id", "timestamp").withColumn("slice_start", C.hour_start("timestamp"))
    slices = e.groupBy("slice_start").agg(
        F.count_distinct("_id").alias("n_rows"),
        F.max(F.struct("timestamp", "_id"))["_id"].alias("last_id"),
    )
    w = Window.orderBy("slice_start").rowsBetween(Window.unboundedPreceding, 0)
    return slices.withColumn("cumulative", F.sum("n_rows").over(w))


def event_constraints() -> list:
    """Constraints of the event table as (reject reason, failing condition), checked in this order."""
    return [
        ("null_itemId", F.col("itemId").isNull()),
        ("null_last_update_date", F.col("last_update_date").isNull()),
        ("null_messageId", F.col("messageId").isNull()),
        ("bad_metadata", F.col("metadata").isNotNull() & ~C.json_valid("metadata")),
    ]


def split_rejects(events: DataFrame):
    """(accepted, rejected): the first failing constraint names a reject; among rows passing all
    constraints the first copy of an _id is accepted and each further copy is a 'duplicate_key'.

    Copies are counted per (_id, reason) with a grouped aggregate and re-expanded, so no group is
    ever sorted or collected.
    """
    reason = F.lit(None).cast("string")
    for name, failed in reversed(event_constraints()):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    r = events.withColumn("reason", reason)
    passing = r.filter(F.col("reason").isNull()).drop("reason")
    accepted = passing.dropDuplicates(["_id"])
    counted = r.groupBy("_id", "reason").agg(F.count(F.lit(1)).alias("_n"))
    extra = F.when(F.col("reason").isNull(), F.col("_n") - 1).otherwise(F.col("_n"))
    rejected = counted.withColumn("_copies", extra).filter(F.col("_copies") > 0).select(
        "_id",
        F.coalesce(F.col("reason"), F.lit("duplicate_key")).alias("reason"),
        F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int"))).alias("_one"),
    ).drop("_one")
    return accepted, rejected


def load_with_rejects(spark: SparkSession, events: DataFrame, target: str) -> DataFrame:
    accepted, rejected = split_rejects(events)
    version = K.new_version_id()
    loaded_path = K.publish(accepted, f"{target}/events", version=version)
    rejects_path = K.publish(rejected, f"{target}/rejects", version=version)
    attempted = events.count()
    loaded = spark.read.parquet(loaded_path).count()
    n_rejected = spark.read.parquet(rejects_path).count()
    report = spark.createDataFrame([(attempted, loaded, n_rejected)], "attempted bigint, loaded bigint, rejected bigint")
    K.publish(report, f"{target}/report", version=version)
    return spark.read.schema(rejected.schema).parquet(rejects_path)


def run_ingest_ui_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the event table partitioned by event_date (replaced whole on every run) and return it."""
    table = ingest_ui_events(Tables(spark, base_dir).ui_events)
    out = K.publish(table, f"{work_dir(spark, 'ingest_ui_events', base_dir)}/events", ["event_date"])
    return spark.read.schema(table.schema).parquet(out).select(
        "_id", "itemId", "metadata", "tenantId", "batteryId", "messageId", "timestamp", "deliveryId", "responseId",
        "metadataRaw", "domEventType", "last_update_date", "deliveryExecutionId", "meta_type", "event_time",
        "event_date")


def run_event_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    return event_durations(Tables(spark, base_dir).ui_events)


def run_event_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return event_runs(Tables(spark, base_dir).ui_events)


def run_reconcile_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return reconcile_ingest(Tables(spark, base_dir).ui_events)


def run_load_with_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_with_rejects(spark, Tables(spark, base_dir).ui_events, work_dir(spark, "load_with_rejects", base_dir))


def run_item_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_visits(Tables(spark, base_dir).ui_events)


def run_snake_case_columns(spark: SparkSession, base_dir: str, pattern: str = ".*") -> DataFrame:
    return CL.snake_case_columns(spark, spark.read.parquet(f"{base_dir.rstrip('/')}/ui_events.parquet"), pattern)


def run_hourly_event_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    from examflow.streaming import hourly_counts

    work = work_dir(spark, "hourly_event_counts_stream", base_dir)
    return hourly_counts.run_stream(spark, f"{base_dir.rstrip('/')}/ui_events*.parquet", work)


# Statements of the expected results, in DuckDB SQL over the input tables, used by the tests.

ITEM_VISITS_SQL = """
WITH e AS (SELECT DISTINCT _id, deliveryExecutionId, timestamp, itemId FROM ui_events WHERE itemId IS NOT NULL),
p AS (SELECT *, lag(itemId) OVER w IS DISTINCT FROM itemId AS opens FROM e WINDOW w AS (PARTITION BY deliveryExecutionId ORDER BY timestamp, _id)),
r AS (SELECT *, sum(opens::INT) OVER (PARTITION BY deliveryExecutionId ORDER BY timestamp, _id) AS visit FROM p),
v AS (SELECT deliveryExecutionId, itemId, visit, count(*) AS n, max(timestamp) - min(timestamp) AS ms FROM r GROUP BY ALL)
SELECT deliveryExecutionId, itemId, row_number() OVER (PARTITION BY deliveryExecutionId ORDER BY min(visit)) AS first_position,
       CAST(sum(n) AS BIGINT) AS n_events, count(*) AS n_visits, CAST(sum(ms) AS BIGINT) AS visit_ms
FROM v GROUP BY deliveryExecutionId, itemId
"""

EVENT_DURATIONS_SQL = """
WITH e AS (SELECT *, CASE WHEN json_valid(metadata) THEN json_extract_string(metadata, '$.type') END AS mtype
           FROM ui_events WHERE starts_with(itemId, 'cluster')),
g AS (SELECT deliveryExecutionId, itemId,
             min(timestamp) FILTER (WHERE domEventType = 'play') AS play,
             min(timestamp) FILTER (WHERE domEventType = 'record') AS rec,
             min(timestamp) FILTER (WHERE mtype = 'move') AS mv
      FROM e GROUP BY deliveryExecutionId, itemId)
SELECT deliveryExecutionId, itemId,
       CASE WHEN play IS NOT NULL AND rec IS NOT NULL THEN (rec - play) / 1000.0 ELSE 0.0 END AS dur_ui_1,
       CASE WHEN play IS NOT NULL AND rec IS NOT NULL THEN (mv - rec) / 1000.0 ELSE 0.0 END AS dur_ui_2
FROM g
"""

EVENT_RUNS_SQL = """
WITH d AS (SELECT DISTINCT _id, deliveryExecutionId, timestamp, domEventType FROM ui_events),
l AS (SELECT *, lag(domEventType) OVER w AS prev, row_number() OVER w AS rn FROM d
      WINDOW w AS (PARTITION BY deliveryExecutionId ORDER BY timestamp, _id))
SELECT _id, deliveryExecutionId,
       1 + sum(CASE WHEN rn > 1 AND prev IS DISTINCT FROM domEventType THEN 1 ELSE 0 END)
             OVER (PARTITION BY deliveryExecutionId ORDER BY timestamp, _id ROWS UNBOUNDED PRECEDING) AS run_id
FROM l
"""

RECONCILE_INGEST_SQL = """
WITH d AS (SELECT DISTINCT _id, timestamp FROM ui_events),
s AS (SELECT make_timestamp(CAST(floor(timestamp / 3600000) AS BIGINT) * 3600000000) AS slice_start, count(*) AS n_rows,
             max(struct_pack(t := timestamp, i := _id)).i AS last_id
      FROM d GROUP BY 1)
SELECT slice_start, n_rows, last_id, sum(n_rows) OVER (ORDER BY slice_start ROWS UNBOUNDED PRECEDING) AS cumulative FROM s
"""

LOAD_WITH_REJECTS_SQL = """
WITH r AS (SELECT _id, CASE WHEN itemId IS NULL THEN 'null_itemId'
                            WHEN last_update_date IS NULL THEN 'null_last_update_date'
                            WHEN messageId IS NULL THEN 'null_messageId'
                            WHEN metadata IS NOT NULL AND NOT json_valid(metadata) THEN 'bad_metadata' END AS reason
           FROM ui_events),
n AS (SELECT *, row_number() OVER (PARTITION BY _id, reason) AS k FROM r)
SELECT _id, coalesce(reason, 'duplicate_key') AS reason FROM n WHERE reason IS NOT NULL OR k > 1
"""

INGEST_UI_EVENTS_SQL = """
SELECT DISTINCT _id, itemId, metadata, tenantId, batteryId, messageId, timestamp, deliveryId, responseId,
       regexp_replace(metadataRaw, 'data:image/[A-Za-z0-9.+-]+;base64,[A-Za-z0-9+/=]*', '[image removed]', 'g')
         AS metadataRaw,
       domEventType, last_update_date, deliveryExecutionId,
       CASE WHEN json_valid(metadata) THEN json_extract_string(metadata, '$.type') END AS meta_type,
       make_timestamp(timestamp * 1000) AS event_time, CAST(make_timestamp(timestamp * 1000) AS DATE) AS event_date
FROM ui_events
"""

HOURLY_EVENT_COUNTS_STREAM_SQL = """
SELECT make_timestamp(CAST(floor(timestamp / 3600000) AS BIGINT) * 3600000000) AS hour_start, domEventType,
       count(DISTINCT _id) AS n_events
FROM ui_events GROUP BY ALL
"""

SNAKE_CASE_COLUMNS_SQL = r"""
SELECT column_name AS original, lower(regexp_replace(column_name, '([a-z0-9])([A-Z])', '\1_\2', 'g')) AS renamed,
       CAST(row_number() OVER () AS INTEGER) AS position
FROM (DESCRIBE ui_events)
"""
