"""Participants and countries: alias recoding, the Belgian community split, one consolidated
roster, clean country codes and each country's roster status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.functions import columns as C
from examflow.sources.tables import Tables

# Country alias codes and the codes used in reporting.
COUNTRY_ALIASES = {"QBL": "BEL", "QBR": "BEL", "TWN": "TAP", "TJK": "QTJ"}
# Applied to provisional roster rows only.
PROVISIONAL_ALIASES = {"GBR": "QUK"}
# Country-list recodes used when matching countries to roster rows.
COUNTRY_LIST_ALIASES = {"QBR": "BEL", "QBL": "BEL", "TWN": "TAP"}

# Belgian schools up to this number belong to the Flemish community, later ones to the French.
FLEMISH_LAST_SCHOOL = 118
FLEMISH = ("QBL", "Belgium (Flemish)")
FRENCH = ("QBR", "Belgium (French)")


def recode(c, mapping: dict) -> F.Column:
    """Replace listed values, pass everything else (null included) through."""
    c = F.col(c) if isinstance(c, str) else c
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(m, c), c)


def recode_country_aliases(roster: DataFrame) -> DataFrame:
    iso = recode("isoalpha3", COUNTRY_ALIASES)
    provisional = F.col("source") == "provisional"
    iso = F.when(provisional, recode(iso, PROVISIONAL_ALIASES)).otherwise(iso)
    return roster.withColumn("isoalpha3", iso)


def split_subregion(roster: DataFrame) -> DataFrame:
    schid = C.digits_or_null("username", 5, 4).cast("int")
    bel = F.col("isoalpha3") == "BEL"
    flemish = bel & (F.col("schid") <= FLEMISH_LAST_SCHOOL)
    french = bel & (F.col("schid") >= FLEMISH_LAST_SCHOOL + 1)
    return roster.withColumn("schid", schid).withColumns({
        "isoalpha3": F.when(flemish, F.lit(FLEMISH[0])).when(french, F.lit(FRENCH[0])).otherwise(F.col("isoalpha3")),
        "isoname": F.when(flemish, F.lit(FLEMISH[1])).when(french, F.lit(FRENCH[1])).otherwise(F.col("isoname")),
    })


def consolidate_roster(roster: DataFrame) -> DataFrame:
    """Validated rows everywhere; the newest provisional row per username only in countries
    without a validated roster, with login set to username."""
    r = recode_country_aliases(roster)
    validated = r.filter(F.col("source") == "validated")
    validated_countries = validated.select("isoalpha3").distinct()
    provisional = (
        r.filter(F.col("source") == "provisional")
        .groupBy("username")
        .agg(F.max_by(F.struct(*r.columns), F.col("row_no")).alias("top"))
        .select("top.*")
        .join(validated_countries, "isoalpha3", "left_anti")
        .withColumn("login", F.col("username"))
        .select(*r.columns)
    )
    both = validated.unionByName(provisional)
    return split_subregion(both.withColumn("isocntcd", C.chars("username", 2, 3)))


def country_codes(countries: DataFrame) -> DataFrame:
    padded = countries.withColumn("isocntcd", C.pad_left_keep_long("isocntcd", 3))
    return (
        padded.groupBy("isocntcd")
        .agg(F.max_by(F.struct("isoalpha3", "isoname"), F.col("row_no")).alias("top"))
        .select("isocntcd", "top.isoalpha3", "top.isoname")
    )


def country_status(countries: DataFrame, roster: DataFrame, batch: str = "3") -> DataFrame:
    """'now' when validated in batch `batch`, 'post' when validated earlier, 'pre' when provisional only."""
    r = recode_country_aliases(roster)
    validated = F.col("source") == "validated"
    per_country = r.groupBy("isoalpha3").agg(
        F.bool_or(validated & (F.col("batch") == batch)).alias("now"),
        F.bool_or(validated).alias("post"),
        F.bool_or(F.col("source") == "provisional").alias("pre"),
    )
    c = country_codes(countries).withColumn("isoalpha3", recode("isoalpha3", COUNTRY_LIST_ALIASES))
    status = F.when(F.col("now"), "now").when(F.col("post"), "post").when(F.col("pre"), "pre")
    return (
        c.join(per_country, "isoalpha3", "inner")
        .select("isocntcd", "isoalpha3", "isoname", status.alias("status"))
        .filter(F.col("status").isNotNull())
    )


def run_recode_country_aliases(spark: SparkSession, base_dir: str) -> DataFrame:
    return recode_country_aliases(Tables(spark, base_dir).roster).select("row_no", "source", "username", "isoalpha3")


def run_split_subregion(spark: SparkSession, base_dir: str) -> DataFrame:
    r = recode_country_aliases(Tables(spark, base_dir).roster)
    return split_subregion(r).select("row_no", "username", "schid", "isoalpha3", "isoname")


def run_consolidate_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    return consolidate_roster(Tables(spark, base_dir).roster).select(
        "row_no", "source", "login", "username", "isocntcd", "schid", "isoalpha3", "isoname", "batch", "mpop1", "ppart1"
    )


def run_country_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return country_codes(Tables(spark, base_dir).countries)


def run_country_status(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return country_status(t.countries, t.roster)


# Statements of the expected results, in DuckDB SQL over the input tables, used by the tests.

RECODE_COUNTRY_ALIASES_SQL = """
SELECT row_no, source, username,
  CASE WHEN isoalpha3 IN ('QBL', 'QBR') THEN 'BEL' WHEN isoalpha3 = 'TWN' THEN 'TAP' WHEN isoalpha3 = 'TJK' THEN 'QTJ'
       WHEN isoalpha3 = 'GBR' AND source = 'provisional' THEN 'QUK' ELSE isoalpha3 END AS isoalpha3
FROM roster
"""

SPLIT_SUBREGION_SQL = f"""
WITH r AS (SELECT row_no, username, isoalpha3, isoname,
             CASE WHEN regexp_matches(substring(username, 5, 4), '^[0-9]{{4}}$')
                  THEN CAST(substring(username, 5, 4) AS INTEGER) END AS schid
           FROM (SELECT roster.* REPLACE (a.isoalpha3 AS isoalpha3) FROM roster
                 JOIN ({RECODE_COUNTRY_ALIASES_SQL}) a USING (row_no)))
SELECT row_no, username, schid,
  CASE WHEN isoalpha3 = 'BEL' AND schid <= 118 THEN 'QBL' WHEN isoalpha3 = 'BEL' AND schid >= 119 THEN 'QBR'
       ELSE isoalpha3 END AS isoalpha3,
  CASE WHEN isoalpha3 = 'BEL' AND schid <= 118 THEN 'Belgium (Flemish)'
       WHEN isoalpha3 = 'BEL' AND schid >= 119 THEN 'Belgium (French)' ELSE isoname END AS isoname
FROM r
"""

COUNTRY_CODES_SQL = """
WITH p AS (SELECT CASE WHEN length(isocntcd) >= 3 THEN isocntcd ELSE lpad(isocntcd, 3, '0') END AS isocntcd,
                  isoalpha3, isoname, row_no FROM countries),
r AS (SELECT *, row_number() OVER (PARTITION BY isocntcd ORDER BY row_no DESC) AS rn FROM p)
SELECT isocntcd, isoalpha3, isoname FROM r WHERE rn = 1
"""

COUNTRY_STATUS_SQL = f"""
WITH r AS (SELECT roster.* REPLACE (a.isoalpha3 AS isoalpha3) FROM roster
           JOIN ({RECODE_COUNTRY_ALIASES_SQL}) a USING (row_no)),
s AS (SELECT isoalpha3, bool_or(source = 'validated' AND batch = '3') AS now_, bool_or(source = 'validated') AS post_,
             bool_or(source = 'provisional') AS pre_ FROM r GROUP BY isoalpha3),
c AS (SELECT isocntcd, isoname, CASE WHEN isoalpha3 IN ('QBR', 'QBL') THEN 'BEL' WHEN isoalpha3 = 'TWN' THEN 'TAP'
             ELSE isoalpha3 END AS match_iso FROM ({COUNTRY_CODES_SQL}))
SELECT isocntcd, c.match_iso AS isoalpha3, isoname,
       CASE WHEN now_ THEN 'now' WHEN post_ THEN 'post' WHEN pre_ THEN 'pre' END AS status
FROM c JOIN s ON s.isoalpha3 = c.match_iso
WHERE coalesce(now_ OR post_ OR pre_, false)
"""

_RECODED_ROSTER = f"""
SELECT roster.* REPLACE (a.isoalpha3 AS isoalpha3) FROM roster JOIN ({RECODE_COUNTRY_ALIASES_SQL}) a USING (row_no)
"""

CONSOLIDATED_ROSTER_ALL_SQL = f"""
WITH r AS ({_RECODED_ROSTER}),
v AS (SELECT * FROM r WHERE source = 'validated'),
p AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY username ORDER BY row_no DESC) AS rn
                                  FROM r WHERE source = 'provisional') q
      WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM v WHERE v.isoalpha3 = q.isoalpha3)),
u AS (SELECT * FROM v UNION ALL SELECT * REPLACE (username AS login) FROM p),
s AS (SELECT * REPLACE (substring(username, 2, 3) AS isocntcd),
             CASE WHEN regexp_matches(substring(username, 5, 4), '^[0-9]{{4}}$')
                  THEN CAST(substring(username, 5, 4) AS INTEGER) END AS schid FROM u)
SELECT * REPLACE (
  CASE WHEN isoalpha3 = 'BEL' AND schid <= 118 THEN 'QBL' WHEN isoalpha3 = 'BEL' AND schid >= 119 THEN 'QBR'
       ELSE isoalpha3 END AS isoalpha3,
  CASE WHEN isoalpha3 = 'BEL' AND schid <= 118 THEN 'Belgium (Flemish)'
       WHEN isoalpha3 = 'BEL' AND schid >= 119 THEN 'Belgium (French)' ELSE isoname END AS isoname)
FROM s
"""

CONSOLIDATE_ROSTER_SQL = f"""
SELECT row_no, source, login, username, isocntcd, schid, isoalpha3, isoname, batch, mpop1, ppart1
FROM ({CONSOLIDATED_ROSTER_ALL_SQL})
"""
