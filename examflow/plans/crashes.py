"""Traffic-crash ETL: read three extracts with configured columns, rename, clean, load each to its
own target, and the summaries built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow import schemas
from examflow.functions import columns as C
from examflow.operators import clean as CL
from examflow.operators import windows as W
from examflow.session import work_dir
from examflow.sinks import files as K
from examflow.sources.files import scan_csv_tree
from examflow.sources.tables import Tables

# Columns read from each extract and their renames in the target layout.
CRASH_COLUMNS = ["CRASH_RECORD_ID", "CRASH_DATE_EST_I", "CRASH_DATE", "CRASH_HOUR", "CRASH_DAY_OF_WEEK", "CRASH_MONTH",
                 "LATITUDE", "LONGITUDE", "NUM_UNITS", "INJURIES_TOTAL"]
VEHICLE_COLUMNS = ["CRASH_UNIT_ID", "CRASH_RECORD_ID", "CRASH_DATE", "VEHICLE_ID", "MAKE", "MODEL", "YEAR", "VEHICLE_TYPE"]
PEOPLE_COLUMNS = ["PERSON_ID", "CRASH_RECORD_ID", "CRASH_DATE", "PERSON_TYPE", "VEHICLE_ID", "SEX", "AGE"]
CRASH_RENAMES = {"CRASH_RECORD_ID": "CRASH_ID", "INJURIES_TOTAL": "TOTAL_INJURIES"}
VEHICLE_RENAMES = {"CRASH_RECORD_ID": "CRASH_ID", "MAKE": "VEHICLE_MAKE", "MODEL": "VEHICLE_MODEL", "YEAR": "VEHICLE_YEAR"}
PEOPLE_RENAMES = {"CRASH_RECORD_ID": "CRASH_ID", "SEX": "PERSON_SEX", "AGE": "PERSON_AGE"}
# Person types kept in the target.
PERSON_TYPES = ["DRIVER", "PASSENGER", "PEDESTRIAN", "BICYCLE", "OTHER"]
# Defaults for missing crash values.
CRASH_DEFAULTS = {"REPORT_TYPE": "ON SCENE", "NUM_UNITS": 0, "INJURIES_TOTAL": 0}


def read_crash_files(spark: SparkSession, path: str) -> DataFrame:
    """All crash files below `path` as one table, whichever columns each has and in whatever order."""
    return scan_csv_tree(spark, path, schemas.TABLES["crashes"])


def clean_crashes(crashes: DataFrame) -> DataFrame:
    c = crashes.select(*CRASH_COLUMNS).filter(
        ~F.col("CRASH_DATE_EST_I").eqNullSafe("Y") & F.col("LATITUDE").isNotNull() & F.col("LONGITUDE").isNotNull()
    )
    return c.withColumn("CRASH_DATE", C.parse_us_datetime("CRASH_DATE")).drop("CRASH_DATE_EST_I").withColumnsRenamed(
        CRASH_RENAMES)


def clean_vehicles(vehicles: DataFrame) -> DataFrame:
    v = vehicles.select(*VEHICLE_COLUMNS).filter(F.col("YEAR").isNotNull())
    return v.withColumns({
        "MAKE": F.upper("MAKE"), "MODEL": F.upper("MODEL"), "CRASH_DATE": C.parse_us_datetime("CRASH_DATE"),
    }).withColumnsRenamed(VEHICLE_RENAMES)


def clean_people(people: DataFrame) -> DataFrame:
    p = people.select(*PEOPLE_COLUMNS).filter(F.col("PERSON_TYPE").isin(*PERSON_TYPES) & F.col("AGE").isNotNull())
    return p.withColumn("CRASH_DATE", C.parse_us_datetime("CRASH_DATE")).withColumnsRenamed(PEOPLE_RENAMES)


def crashes_by_vehicle_type(crashes: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Joined (crash row, vehicle) pairs per vehicle type.

    Both sides are counted per key before the join, so a crash id repeated many times is one row
    on each side and the join never multiplies rows: pairs = crash copies x vehicles of the type.
    """
    c = crashes.fillna({"REPORT_TYPE": "ON SCENE"}).groupBy("CRASH_RECORD_ID").agg(F.count(F.lit(1)).alias("_c"))
    v = vehicles.filter(F.col("VEHICLE_TYPE").isNotNull()).groupBy("CRASH_RECORD_ID", "VEHICLE_TYPE").agg(
        F.count(F.lit(1)).alias("_v"))
    return (
        c.join(v, "CRASH_RECORD_ID", "inner")
        .groupBy(F.col("VEHICLE_TYPE").alias("vehicletypes"))
        .agg(F.sum(F.col("_c") * F.col("_v")).cast("bigint").alias("n"))
    )


def crash_unit_summary(crashes: DataFrame, vehicles: DataFrame, people: DataFrame) -> DataFrame:
    """Per vehicle unit: matched people ids, and crash unit and injury sums over the joined rows.

    People are aggregated per (crash, vehicle) before the join, so a unit with k people contributes
    one joined row carrying k, instead of k rows.
    """
    crash = crashes.dropDuplicates(["CRASH_RECORD_ID"]).select(
        "CRASH_RECORD_ID", F.coalesce("NUM_UNITS", F.lit(0)).alias("_units"),
        F.coalesce("INJURIES_TOTAL", F.lit(0)).alias("_injuries"), F.lit(True).alias("_crash"))
    ppl = people.groupBy("CRASH_RECORD_ID", "VEHICLE_ID").agg(
        F.expr("listagg(PERSON_ID, ',') WITHIN GROUP (ORDER BY PERSON_ID)").alias("_ids"),
        F.count(F.lit(1)).alias("_k"),
    ).withColumnRenamed("CRASH_RECORD_ID", "_p_crash").withColumnRenamed("VEHICLE_ID", "_p_vehicle")
    j = vehicles.select("CRASH_UNIT_ID", "CRASH_RECORD_ID", "VEHICLE_ID").join(crash, "CRASH_RECORD_ID", "left")
    j = j.join(ppl, (F.col("CRASH_RECORD_ID") == F.col("_p_crash")) & F.col("VEHICLE_ID").eqNullSafe(F.col("_p_vehicle")), "left")
    times = F.coalesce(F.col("_k"), F.lit(1))
    g = j.groupBy("CRASH_UNIT_ID", F.col("CRASH_RECORD_ID").alias("CRASH_ID")).agg(
        F.expr("listagg(_ids, ',') WITHIN GROUP (ORDER BY _ids)").alias("person_ids"),
        F.first("VEHICLE_ID").alias("VEHICLE_ID"),
        F.sum(F.when(F.col("_crash"), F.col("_units") * times)).cast("bigint").alias("NUM_UNITS"),
        F.sum(F.when(F.col("_crash"), F.col("_injuries") * times)).cast("bigint").alias("TOTAL_INJURIES"),
        F.coalesce(F.sum("_k"), F.lit(0)).cast("bigint").alias("n_people"),
    )
    return g


def crash_counts_by_group(crashes: DataFrame) -> DataFrame:
    return crashes.groupBy("CRASH_DAY_OF_WEEK").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("INJURIES_TOTAL").alias("n_injuries"),
        F.count_if(F.col("LATITUDE").isNotNull() & F.col("LONGITUDE").isNotNull()).alias("n_coords"),
    )


def parse_crash_dates(crashes: DataFrame) -> DataFrame:
    c = crashes.dropDuplicates(["CRASH_RECORD_ID"]).select(
        "CRASH_RECORD_ID", "CRASH_DATE", "CRASH_HOUR", "CRASH_DAY_OF_WEEK", "CRASH_MONTH")
    ts = F.coalesce(C.parse_us_datetime("CRASH_DATE"), C.parse_iso_datetime("CRASH_DATE"))
    c = c.withColumn("crash_ts", ts)
    consistent = (
        F.col("crash_ts").isNotNull()
        & (F.hour("crash_ts") == F.col("CRASH_HOUR"))
        & (F.dayofweek("crash_ts") == F.col("CRASH_DAY_OF_WEEK"))
        & (F.month("crash_ts") == F.col("CRASH_MONTH"))
    )
    return c.select("CRASH_RECORD_ID", "CRASH_DATE", "crash_ts", F.coalesce(consistent, F.lit(False)).alias("consistent"))


def fill_down_vehicle_make(vehicles: DataFrame) -> DataFrame:
    v = vehicles.select("CRASH_UNIT_ID", "MAKE")
    return W.fill_down(v, ["CRASH_UNIT_ID"], "MAKE", "make_filled")


def crash_load(spark: SparkSession, t: Tables, target_root: str) -> DataFrame:
    """Clean each extract and load it into its own target table; report rows read, loaded, dropped.

    Each target gets a new committed version per run, so a rerun leaves the same tables.
    """
    jobs = [
        ("crash", t.crashes, clean_crashes),
        ("vehicle", t.crash_vehicles, clean_vehicles),
        ("person", t.crash_people, clean_people),
    ]
    report = []
    for target, source, cleaner in jobs:
        path = K.publish(cleaner(source), f"{target_root}/{target}")
        report.append((target, source.count(), spark.read.parquet(path).count()))
    return spark.createDataFrame(report, "target string, rows_read bigint, rows_loaded bigint").withColumn(
        "rows_dropped", F.col("rows_read") - F.col("rows_loaded"))


def run_clean_crashes(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_crashes(Tables(spark, base_dir).crashes)


def run_clean_vehicles(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_vehicles(Tables(spark, base_dir).crash_vehicles)


def run_clean_people(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_people(Tables(spark, base_dir).crash_people)


def run_crashes_by_vehicle_type(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return crashes_by_vehicle_type(t.crashes, t.crash_vehicles)


def run_crash_unit_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return crash_unit_summary(t.crashes, t.crash_vehicles, t.crash_people)


def run_crash_counts_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    return crash_counts_by_group(Tables(spark, base_dir).crashes)


def run_parse_crash_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_crash_dates(Tables(spark, base_dir).crashes)


def run_fill_down_vehicle_make(spark: SparkSession, base_dir: str) -> DataFrame:
    return fill_down_vehicle_make(Tables(spark, base_dir).crash_vehicles)


def run_fill_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    return CL.fill_missing(Tables(spark, base_dir).crashes, CRASH_DEFAULTS)


def run_drop_sparse_rows(spark: SparkSession, base_dir: str, threshold: int = 2) -> DataFrame:
    """Kept rows are returned; rejected rows are written to their own table beside the job's output."""
    kept, rejected = CL.split_sparse_rows(Tables(spark, base_dir).crashes, threshold)
    K.publish(rejected, f"{work_dir(spark, 'drop_sparse_rows', base_dir)}/rejects")
    return kept


def run_drop_empty_columns(spark: SparkSession, base_dir: str, table: str = "crash_vehicles") -> DataFrame:
    return CL.non_empty_columns(getattr(Tables(spark, base_dir), table))


def run_profile_columns(spark: SparkSession, base_dir: str, table: str = "crashes") -> DataFrame:
    return CL.profile_columns(getattr(Tables(spark, base_dir), table))


def run_crash_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return crash_load(spark, Tables(spark, base_dir), work_dir(spark, "crash_load", base_dir))


# Statements of the expected results, in DuckDB SQL over the input tables, used by the tests.

_US_DATE = "try_strptime(CRASH_DATE, '%m/%d/%Y %I:%M:%S %p')"

CLEAN_CRASHES_SQL = f"""
SELECT CRASH_RECORD_ID AS CRASH_ID, {_US_DATE} AS CRASH_DATE, CRASH_HOUR, CRASH_DAY_OF_WEEK, CRASH_MONTH,
       LATITUDE, LONGITUDE, NUM_UNITS, INJURIES_TOTAL AS TOTAL_INJURIES
FROM crashes
WHERE CRASH_DATE_EST_I IS DISTINCT FROM 'Y' AND LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL
"""

CLEAN_VEHICLES_SQL = f"""
SELECT CRASH_UNIT_ID, CRASH_RECORD_ID AS CRASH_ID, {_US_DATE} AS CRASH_DATE, VEHICLE_ID, upper(MAKE) AS VEHICLE_MAKE,
       upper(MODEL) AS VEHICLE_MODEL, YEAR AS VEHICLE_YEAR, VEHICLE_TYPE
FROM crash_vehicles WHERE YEAR IS NOT NULL
"""

CLEAN_PEOPLE_SQL = f"""
SELECT PERSON_ID, CRASH_RECORD_ID AS CRASH_ID, {_US_DATE} AS CRASH_DATE, PERSON_TYPE, VEHICLE_ID, SEX AS PERSON_SEX,
       AGE AS PERSON_AGE
FROM crash_people
WHERE PERSON_TYPE IN ('DRIVER', 'PASSENGER', 'PEDESTRIAN', 'BICYCLE', 'OTHER') AND AGE IS NOT NULL
"""

CRASHES_BY_VEHICLE_TYPE_SQL = """
SELECT v.VEHICLE_TYPE AS vehicletypes, count(*) AS n
FROM crashes c LEFT JOIN crash_vehicles v ON c.CRASH_RECORD_ID = v.CRASH_RECORD_ID
WHERE v.VEHICLE_TYPE IS NOT NULL GROUP BY v.VEHICLE_TYPE
"""

CRASH_UNIT_SUMMARY_SQL = """
WITH c AS (SELECT DISTINCT CRASH_RECORD_ID, coalesce(NUM_UNITS, 0) AS NUM_UNITS,
                  coalesce(INJURIES_TOTAL, 0) AS INJURIES_TOTAL FROM crashes),
j AS (SELECT v.CRASH_UNIT_ID, v.CRASH_RECORD_ID, v.VEHICLE_ID, c.NUM_UNITS, c.INJURIES_TOTAL, p.PERSON_ID
      FROM crash_vehicles v LEFT JOIN c ON v.CRASH_RECORD_ID = c.CRASH_RECORD_ID
      LEFT JOIN crash_people p ON v.CRASH_RECORD_ID = p.CRASH_RECORD_ID AND v.VEHICLE_ID IS NOT DISTINCT FROM p.VEHICLE_ID)
SELECT CRASH_UNIT_ID, CRASH_RECORD_ID AS CRASH_ID, string_agg(PERSON_ID, ',' ORDER BY PERSON_ID) AS person_ids,
       any_value(VEHICLE_ID) AS VEHICLE_ID, sum(NUM_UNITS) AS NUM_UNITS, sum(INJURIES_TOTAL) AS TOTAL_INJURIES,
       count(PERSON_ID) AS n_people
FROM j GROUP BY CRASH_UNIT_ID, CRASH_RECORD_ID
"""

CRASH_COUNTS_BY_GROUP_SQL = """
SELECT CRASH_DAY_OF_WEEK, count(*) AS n_rows, count(INJURIES_TOTAL) AS n_injuries,
       count(*) FILTER (WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL) AS n_coords
FROM crashes GROUP BY CRASH_DAY_OF_WEEK
"""

FILL_MISSING_SQL = """
SELECT CRASH_RECORD_ID, CRASH_DATE_EST_I, CRASH_DATE, CRASH_HOUR, CRASH_DAY_OF_WEEK, CRASH_MONTH, LATITUDE, LONGITUDE,
       coalesce(NUM_UNITS, 0) AS NUM_UNITS, coalesce(INJURIES_TOTAL, 0) AS INJURIES_TOTAL,
       coalesce(REPORT_TYPE, 'ON SCENE') AS REPORT_TYPE
FROM crashes
"""

DROP_SPARSE_ROWS_SQL = """
WITH n AS (SELECT *, (CASE WHEN CRASH_RECORD_ID IS NULL THEN 0 ELSE 1 END + CASE WHEN CRASH_DATE_EST_I IS NULL THEN 0 ELSE 1 END
  + CASE WHEN CRASH_DATE IS NULL THEN 0 ELSE 1 END + CASE WHEN CRASH_HOUR IS NULL THEN 0 ELSE 1 END
  + CASE WHEN CRASH_DAY_OF_WEEK IS NULL THEN 0 ELSE 1 END + CASE WHEN CRASH_MONTH IS NULL THEN 0 ELSE 1 END
  + CASE WHEN LATITUDE IS NULL THEN 0 ELSE 1 END + CASE WHEN LONGITUDE IS NULL THEN 0 ELSE 1 END
  + CASE WHEN NUM_UNITS IS NULL THEN 0 ELSE 1 END + CASE WHEN INJURIES_TOTAL IS NULL THEN 0 ELSE 1 END
  + CASE WHEN REPORT_TYPE IS NULL THEN 0 ELSE 1 END)::INTEGER AS n_values FROM crashes)
SELECT * FROM n WHERE n_values >= 2
"""

PARSE_CRASH_DATES_SQL = """
WITH c AS (SELECT DISTINCT CRASH_RECORD_ID, CRASH_DATE, CRASH_HOUR, CRASH_DAY_OF_WEEK, CRASH_MONTH FROM crashes),
t AS (SELECT *, coalesce(try_strptime(CRASH_DATE, '%m/%d/%Y %I:%M:%S %p'), try_strptime(CRASH_DATE, '%Y-%m-%d %H:%M:%S'))
             AS crash_ts FROM c)
SELECT CRASH_RECORD_ID, CRASH_DATE, crash_ts,
       coalesce(crash_ts IS NOT NULL AND hour(crash_ts) = CRASH_HOUR AND dayofweek(crash_ts) + 1 = CRASH_DAY_OF_WEEK
                AND month(crash_ts) = CRASH_MONTH, false) AS consistent
FROM t
"""

FILL_DOWN_VEHICLE_MAKE_SQL = """
SELECT CRASH_UNIT_ID, MAKE,
       last_value(MAKE IGNORE NULLS) OVER (ORDER BY CRASH_UNIT_ID ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS make_filled
FROM crash_vehicles
"""

DROP_EMPTY_COLUMNS_SQL = """
SELECT * FROM (UNPIVOT (SELECT count(CRASH_UNIT_ID) AS CRASH_UNIT_ID, count(CRASH_RECORD_ID) AS CRASH_RECORD_ID,
    count(CRASH_DATE) AS CRASH_DATE, count(VEHICLE_ID) AS VEHICLE_ID, count(MAKE) AS MAKE, count(MODEL) AS MODEL,
    count(YEAR) AS YEAR, count(VEHICLE_TYPE) AS VEHICLE_TYPE FROM crash_vehicles)
  ON COLUMNS(*) INTO NAME column_name VALUE n_values) WHERE n_values > 0
"""


def _profile_columns_sql() -> str:
    from examflow import schemas

    parts = [
        f"SELECT '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
        f"count(*) - count({f.name}) AS null_count, count({f.name}) AS non_null_count FROM crashes"
        for f in schemas.CRASHES.fields
    ]
    return "\nUNION ALL\n".join(parts)


PROFILE_COLUMNS_SQL = _profile_columns_sql()

_CRASH_LOAD_COUNTS_SQL = f"""
SELECT 'crash' AS target, (SELECT count(*) FROM crashes) AS rows_read, (SELECT count(*) FROM ({CLEAN_CRASHES_SQL})) AS rows_loaded
UNION ALL SELECT 'vehicle', (SELECT count(*) FROM crash_vehicles), (SELECT count(*) FROM ({CLEAN_VEHICLES_SQL}))
UNION ALL SELECT 'person', (SELECT count(*) FROM crash_people), (SELECT count(*) FROM ({CLEAN_PEOPLE_SQL}))
"""

CRASH_LOAD_SQL = f"""
SELECT target, rows_read, rows_loaded, rows_read - rows_loaded AS rows_dropped FROM ({_CRASH_LOAD_COUNTS_SQL})
"""
