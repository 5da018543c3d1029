"""Sessions exchanged as JSON files: column-oriented extracts per country, and one document of UI events per session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.plans import events as EV
from examflow.plans import extracts as EX
from examflow.plans import sessions as S
from examflow.session import work_dir
from examflow.sinks import files as K
from examflow.sources import files as FS
from examflow.sources.tables import Tables

STAGED_COLUMNS = [*EX.EXTRACT_COLUMNS, "last_update_date", "raw_data"]
#: UI events read for each part in which sessions' documents are built.
EVENTS_PER_PART = 250_000


def column_documents(rows: DataFrame, group: str, key: str, rows_per_file: int = 500) -> DataFrame:
    """(group, value): JSON objects `{column: {row number: value}}` of about `rows_per_file` rows of one group each."""
    files = rows.groupBy(group).agg(F.ceil(F.count("*") / rows_per_file).alias("_files"))
    listed = rows.join(files, group).groupBy(group, F.pmod(F.xxhash64(key), F.col("_files")).alias("_file")) \
        .agg(F.collect_list(F.struct(*rows.columns)).alias("_rows"))

    def column(name):
        return F.map_from_entries(F.transform("_rows", lambda r, i: F.struct(i.cast("string"), r[name].cast("string")))).alias(name)

    return listed.select(group, F.to_json(F.struct(*[column(c) for c in rows.columns]), {"ignoreNullFields": "false"}).alias("value"))


def staged_json_extracts(spark: SparkSession, t: Tables, target: str) -> DataFrame:
    """Write each country's selected sessions as JSON extracts, read all of them back and keep the newest per student and test.

    Each run writes a new version, so a rerun repeats no session.
    """
    selected = EX.extract_sessions(t.deliveries, t.roster, t.countries, carry=("last_update_date", "raw_data"))
    path = f"{target}/version={K.new_version_id()}"
    column_documents(selected, "country", "delivery_execution_id").withColumnRenamed("country", "for_country") \
        .write.partitionBy("for_country").option("maxRecordsPerFile", 1).text(path)
    back = FS.scan_json_columns(spark, path, STAGED_COLUMNS).withColumn("last_update_date", F.col("last_update_date").cast("bigint"))
    return S.latest_sessions(back.select(*STAGED_COLUMNS))


def session_event_documents(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """One JSON document per session with all its UI events in order, inline images replaced.

    Events of other sessions go first, without a sort. The rest is grouped in parts whose number follows the number of
    events, so a task's memory depends on its longest session, not on the size of the table.
    """
    chosen = sessions.select(F.col("delivery_execution_id").alias("deliveryExecutionId"), "country").hint("shuffle_hash")
    rows = events.join(chosen, "deliveryExecutionId", "left_semi") \
        .repartition(events.count() // EVENTS_PER_PART + 1, "deliveryExecutionId").dropDuplicates(["deliveryExecutionId", "_id"]) \
        .withColumn("metadataRaw", F.regexp_replace("metadataRaw", EV.INLINE_IMAGE, EV.IMAGE_MARKER)).select(*events.columns)
    return K.json_documents(rows, "deliveryExecutionId", ["timestamp", "_id"]).join(chosen, "deliveryExecutionId").select(
        "deliveryExecutionId", "country", F.size("raw_data").cast("bigint").alias("n_events"),
        F.col("raw_data")[0]["timestamp"].alias("first_event"), F.element_at("raw_data", -1)["timestamp"].alias("last_event"),
        F.to_json(F.struct("raw_data"), {"ignoreNullFields": "false"}).alias("document"))


def run_staged_json_extracts(spark: SparkSession, base_dir: str) -> DataFrame:
    return staged_json_extracts(spark, Tables(spark, base_dir), work_dir(spark, "staged_json_extracts", base_dir))


def run_session_event_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the documents in one folder per country and return them."""
    t = Tables(spark, base_dir)
    docs = session_event_documents(t.ui_events, EX.extract_sessions(t.deliveries, t.roster, t.countries))
    path = K.publish(docs, work_dir(spark, "session_event_documents", base_dir), ["country"])
    return spark.read.schema(docs.schema).parquet(path).select(*docs.columns)


# Statement of the expected result, in DuckDB SQL over the input tables, used by the tests.

STAGED_JSON_EXTRACTS_SQL = f"""
SELECT x.*, d.last_update_date, d.raw_data
FROM ({EX.EXTRACT_SESSIONS_SQL}) x JOIN (SELECT DISTINCT delivery_execution_id, last_update_date, raw_data FROM deliveries) d USING (delivery_execution_id)
QUALIFY row_number() OVER (PARTITION BY login, test_qti_id ORDER BY last_update_date DESC, delivery_execution_id DESC) = 1
"""
