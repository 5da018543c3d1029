"""Speaking recordings: parse upload keys, read recording lengths, match rater flags to files with
file and UI-event durations, pick a review sample, export flagged audio, list file names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.functions.wav import wav_duration_udf
from examflow.plans import events as EV
from examflow.plans import sessions as S
from examflow.session import work_dir
from examflow.sinks import files as K
from examflow.sources.tables import Tables

AUDIT_COLUMNS = [
    "login", "isoname", "item_id", "item_code", "audio_filename", "flag", "deliveryExecutionId", "clusterid",
    "object_key", "dur_file", "dur_ui_1", "dur_ui_2",
]
EXPORT_COLUMNS = ["login", "isoname", "item_id", "item_code", "object_key", "size_bytes", "content"]
# A recording file name: characters other than '/', white space and ',' ending in '.wav'.
WAV_NAME = r"([^/\s,]+\.wav)"


def parse_recording_keys(objects: DataFrame, item_mapping: DataFrame) -> DataFrame:
    parts = F.split("object_key", "/", -1)
    keys = objects.select("object_key", parts.alias("p")).filter(F.size("p") == 5).select(
        "object_key", F.col("p")[1].alias("deliveryExecutionId"), F.col("p")[2].alias("clusterid"),
        F.col("p")[3].alias("response"), F.col("p")[4].alias("filename"),
    ).withColumn("StdID", F.reverse(F.substring_index("deliveryExecutionId", "#", 1)))
    return keys.join(item_mapping.distinct(), "clusterid", "left").select(
        "object_key", "deliveryExecutionId", "clusterid", "response", "filename", "StdID", "item_id")


def media_durations(objects: DataFrame) -> DataFrame:
    """Duration and status of every recording."""
    return objects.select("object_key", wav_duration_udf("content").alias("d")).select("object_key", "d.duration", "d.status")


def rated_recordings(ratings: DataFrame, keys: DataFrame) -> DataFrame:
    """The first rated recording of each (login, item_code, audio_filename); no recording is read.

    Files are first reduced to the smallest object_key per student and item, so retries add no rows.
    """
    files = keys.filter("object_key is not null").groupBy("StdID", F.col("item_id").alias("_item")).agg(
        F.min(F.struct("object_key", "deliveryExecutionId", "clusterid")).alias("file")).select("StdID", "_item", "file.*")
    j = ratings.join(files, (ratings["login"] == files["StdID"]) & (ratings["item_id"] == files["_item"]), "left")
    pick = F.min(F.struct(
        "rating_id", F.col("object_key").isNull().alias("_nokey"), "object_key", "isoname", "item_id", "flag",
        "deliveryExecutionId", "clusterid")).alias("r")
    return j.groupBy("login", "item_code", "audio_filename").agg(pick).select(
        "login", "item_code", "audio_filename", "r.*").filter(F.col("object_key").isNotNull())


def recording_audit(rated: DataFrame, objects: DataFrame, ui: DataFrame) -> DataFrame:
    """Rated recordings with their measured duration and UI timings; only these recordings are read."""
    durations = media_durations(objects.join(rated.select("object_key").distinct(), "object_key", "left_semi"))
    one = rated.join(durations.select("object_key", F.col("duration").alias("dur_file")), "object_key", "left")
    ui = ui.withColumnRenamed("itemId", "clusterid")
    return one.join(ui, ["deliveryExecutionId", "clusterid"], "left").select(*AUDIT_COLUMNS)


def review_candidates(ratings: DataFrame, keys: DataFrame) -> DataFrame:
    r = ratings.filter(~F.col("flag").eqNullSafe("black") & (F.col("criteria_1").try_cast("double") == 9))
    return r.join(keys, (r["login"] == keys["StdID"]) & (r["item_id"] == keys["item_id"]), "inner").select(
        r["rating_id"], r["login"], r["isoname"], r["item_id"], r["item_code"], r["flag"], r["criteria_1"],
        r["audio_filename"], keys["clusterid"], keys["filename"], keys["object_key"]).distinct()


def recording_review_sample(ratings: DataFrame, keys: DataFrame, size: int = 100) -> DataFrame:
    """Up to `size` candidates; the sample is the first `size` by (rating_id, object_key), run as a top-k."""
    return review_candidates(ratings, keys).orderBy("rating_id", "object_key").limit(size)


def speaking_audio_files(items: DataFrame) -> DataFrame:
    speaking = items.filter(F.col("itemId").contains("FLAS"))
    r = S.item_responses(speaking.select("login", "unit_id", "responses"))
    files = r.select("login", "unit_id", F.explode_outer(F.regexp_extract_all("db_resp", F.lit(WAV_NAME), 1)).alias("f"))
    return files.groupBy("login", "unit_id").agg(
        F.expr("listagg(f, ', ') WITHIN GROUP (ORDER BY f)").alias("files"),
        F.count("f").alias("n_files"),
    ).withColumn("files", F.when(F.col("n_files") > 0, F.col("files")))


def lost_recordings(items: DataFrame, objects: DataFrame, item_mapping: DataFrame, sessions: DataFrame) -> DataFrame:
    """Recordings that answers name against the stored files, per session and speaking item.

    `status` says which are missing, empty, of a session nobody knows, or named by no answer. Object bodies are not read
    where `objects` brings their size; the names of files in answers differ from those in the store and aren't compared.
    """
    key = ["delivery_execution_id", "item_id"]
    spoken = items.filter(F.col("itemId").contains("FLAS") & F.col("unit_id").isNotNull())
    answers = S.item_responses(spoken.select("delivery_execution_id", F.col("unit_id").alias("item_id"), "responses"))
    named = answers.groupBy(*key).agg(F.sum(F.coalesce(F.size(F.regexp_extract_all("db_resp", F.lit(WAV_NAME), 1)), F.lit(0))).alias("n_named"))
    stored = parse_recording_keys(objects.select("object_key"), item_mapping).filter("item_id is not null").join(objects, "object_key") \
        .groupBy(F.col("deliveryExecutionId").alias("delivery_execution_id"), "item_id").agg(F.count_distinct("object_key").alias("n_files"), F.max("size").alias("largest"))
    known = sessions.groupBy("delivery_execution_id").agg(F.max("login").alias("_login"))
    both = named.join(stored, key, "full").fillna(0, ["n_named", "n_files"]).filter("n_named > 0 or n_files > 0").join(known, "delivery_execution_id", "left")
    status = F.when(F.col("n_files") == 0, "missing").when(F.col("largest") == 0, "empty").when(F.col("_login").isNull(), "unknown session") \
        .when(F.col("n_named") == 0, "unnamed").otherwise("ok")
    login = F.coalesce("_login", F.reverse(F.substring_index("delivery_execution_id", "#", 1)))
    return both.select(*key, login.alias("login"), "n_named", "n_files", "largest", status.alias("status"))


class RecordingPlan:
    def __init__(self, t: Tables):
        self.t = t
        self.keys = parse_recording_keys(t.audio_objects.select("object_key"), t.item_mapping)

    def rated(self) -> DataFrame:
        return rated_recordings(self.t.speaking_ratings, self.keys)

    def audit(self) -> DataFrame:
        return recording_audit(self.rated(), self.t.audio_objects, EV.event_durations(self.t.ui_events))


def run_parse_recording_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return RecordingPlan(Tables(spark, base_dir)).keys


def run_media_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    return media_durations(Tables(spark, base_dir).audio_objects)


def run_recording_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append audits of sessions not audited yet to the table partitioned by isoname; return the table."""
    out = f"{work_dir(spark, 'recording_audit', base_dir)}/audit"
    table = K.append_new_keys(spark, RecordingPlan(Tables(spark, base_dir)).audit(), out, ["deliveryExecutionId"],
                              ["isoname"])
    return table.select(*AUDIT_COLUMNS)


def run_recording_review_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return recording_review_sample(t.speaking_ratings, RecordingPlan(t).keys)


def export_flagged_media(spark: SparkSession, rated: DataFrame, objects: DataFrame, target: str) -> DataFrame:
    """Export black-flagged recordings (partitioned by isoname, skipping objects already exported) and
    log those whose file is empty or missing to an error table."""
    flagged = rated.filter(F.col("flag") == "black").join(
        objects.select("object_key", "size_bytes", "content"), "object_key", "inner")
    ok = flagged.filter(F.length("content") > 0).select(*EXPORT_COLUMNS)
    errors = flagged.filter(F.coalesce(F.length("content"), F.lit(0)) == 0).select("deliveryExecutionId", "object_key")
    K.publish(errors, f"{target}/errors")
    return K.append_new_keys(spark, ok, f"{target}/media", ["object_key"], ["isoname"]).select(*EXPORT_COLUMNS)


def run_export_flagged_media(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return export_flagged_media(spark, RecordingPlan(t).rated(), t.audio_objects,
                                work_dir(spark, "export_flagged_media", base_dir))


def run_speaking_audio_files(spark: SparkSession, base_dir: str) -> DataFrame:
    items = S.session_items(S.with_document(S.distinct_sessions(Tables(spark, base_dir).deliveries)))
    return speaking_audio_files(items)


def run_lost_recordings(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    items = S.session_items(S.with_document(S.distinct_sessions(t.deliveries)))
    objects = t.audio_objects.select("object_key", F.octet_length("content").cast("bigint").alias("size"))
    return lost_recordings(items, objects, t.item_mapping, t.deliveries.select("delivery_execution_id", "login"))


# Statements of the expected results, in DuckDB SQL over the input tables, used by the tests.

PARSE_RECORDING_KEYS_SQL = """
WITH k AS (SELECT object_key, string_split(object_key, '/') AS p FROM audio_objects),
f AS (SELECT object_key, p[2] AS deliveryExecutionId, p[3] AS clusterid, p[4] AS response, p[5] AS filename,
             reverse(split_part(p[2], '#', 1)) AS StdID FROM k WHERE len(p) = 5),
m AS (SELECT DISTINCT clusterid, item_id FROM item_mapping)
SELECT f.object_key, f.deliveryExecutionId, f.clusterid, f.response, f.filename, f.StdID, m.item_id
FROM f LEFT JOIN m USING (clusterid)
"""


def _speaking_audio_files_sql() -> str:
    from examflow.plans.sessions import ITEM_RESPONSES_SQL, SESSION_ITEMS_SQL

    return rf"""
WITH r AS (SELECT s.login, s.unit_id, x.db_resp FROM ({ITEM_RESPONSES_SQL}) x
           JOIN ({SESSION_ITEMS_SQL}) s USING (delivery_execution_id, itemId) WHERE contains(x.itemId, 'FLAS')),
g AS (SELECT DISTINCT login, unit_id FROM r),
m AS (SELECT login, unit_id, unnest(regexp_extract_all(db_resp, '([^/\s,]+\.wav)', 1)) AS f FROM r)
SELECT g.login, g.unit_id, string_agg(m.f, ', ' ORDER BY m.f) AS files, count(m.f) AS n_files
FROM g LEFT JOIN m ON g.login IS NOT DISTINCT FROM m.login AND g.unit_id IS NOT DISTINCT FROM m.unit_id
GROUP BY g.login, g.unit_id
"""


SPEAKING_AUDIO_FILES_SQL = _speaking_audio_files_sql()

EXPORT_FLAGGED_MEDIA_SQL = f"""
WITH k AS ({PARSE_RECORDING_KEYS_SQL}),
j AS (SELECT r.rating_id, r.login, r.isoname, r.item_id, r.item_code, r.audio_filename, r.flag, k.object_key
      FROM speaking_ratings r LEFT JOIN k ON r.login = k.StdID AND r.item_id = k.item_id),
o AS (SELECT *, row_number() OVER (PARTITION BY login, item_code, audio_filename
                                   ORDER BY rating_id, object_key IS NULL, object_key) AS rn FROM j),
a AS (SELECT * FROM o WHERE rn = 1 AND object_key IS NOT NULL AND flag = 'black')
SELECT a.login, a.isoname, a.item_id, a.item_code, a.object_key, b.size_bytes, b.content
FROM a JOIN audio_objects b USING (object_key) WHERE octet_length(b.content) > 0
"""
