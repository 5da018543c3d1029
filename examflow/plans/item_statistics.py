"""How the items of the scored test behave: difficulty, discrimination, and differences between the genders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examflow.operators.relational import materialize
from examflow.plans import scoring as SC
from examflow.sources.tables import Tables


def answers(long_rows: DataFrame) -> DataFrame:
    """Scored answers in the analysis, without speaking parts and unit totals; `worth` is 1 for a right one, else 0."""
    return long_rows.filter(
        (F.col("in_cq") == "1") & (F.col("domain") != SC.SPEAKING_DOMAIN) & F.col("unit_id").isNotNull()
        & F.col("qtiLabel").isNotNull() & F.col("score_code").isin("1", "0", "9")
    ).select("login", "gender", "testQtiLabel", "domain", "qtiLabel", "cq_cat", (F.col("score_code") == "1").cast("int").alias("worth"))


def rest_scores(answered: DataFrame, *also: Column) -> DataFrame:
    """Per student and item the mean score, and `rest`, the student's mean score on the domain's other items.

    `also` names further aggregates of the student's answers to the item. A window holds one student's items of a domain, so
    nothing that grows with the number of students is joined or broadcast.
    """
    scores = answered.filter(F.col("login").isNotNull()).groupBy("domain", "qtiLabel", "login").agg(F.avg("worth").alias("score"), *also)
    student = Window.partitionBy("domain", "login")
    # Rounded, so that equal means from sums in another order stay equal.
    rest = F.round((F.sum("score").over(student) - F.col("score")) / F.nullif(F.count("*").over(student) - 1, F.lit(0)), 12)
    return scores.withColumn("rest", rest)


def item_analysis(answered: DataFrame) -> DataFrame:
    """Per item the mean score, and its correlation with the student's mean score on the domain's other items."""
    both = rest_scores(answered).withColumn("paired", F.when(F.col("rest").isNotNull(), F.col("score")))
    varies = (F.min("paired") < F.max("paired")) & (F.min("rest") < F.max("rest"))
    return both.groupBy("domain", "qtiLabel").agg(
        F.count("*").alias("n_students"), F.avg("score").alias("facility"), F.when(varies, F.corr("paired", "rest")).alias("discrimination"))


def distractor_analysis(answered: DataFrame) -> DataFrame:
    """Per item and answer option how many students chose it, and how well these do on the domain's other items.

    An option is `suspect` if it never counts as right though its students are stronger than those of every right option:
    the key may be wrong or the option misleading. Missing answers (null, '9') are never suspect.
    """
    students = rest_scores(
        answered, F.collect_set(F.struct(F.col("cq_cat").alias("option"))).alias("chosen"),
        F.collect_set(F.when(F.col("worth") == 1, F.struct("cq_cat"))).alias("right"))
    right = F.exists("right", lambda r: r["cq_cat"].eqNullSafe(F.col("option")))
    options = students.select("domain", "qtiLabel", "rest", "right", F.inline("chosen")).groupBy("domain", "qtiLabel", "option") \
        .agg(F.count("*").alias("n_students"), F.count_if(right).alias("n_right"), F.avg("rest").alias("mean_rest"))
    best = F.max(F.when(F.col("n_right") > 0, F.col("mean_rest"))).over(Window.partitionBy("domain", "qtiLabel"))
    suspect = (F.col("option") != "9") & (F.col("n_right") == 0) & (F.col("mean_rest") > best + 1e-9)
    return options.withColumn("suspect", F.coalesce(suspect, F.lit(False)))


def item_gender_bias(answered: DataFrame) -> DataFrame:
    """Odds of a right answer for gender 1 against gender 2, among students with equal totals in the same test.

    Above 1 the item favours gender 1. Strata are combined by their size (Mantel-Haenszel).
    """
    rows = answered.filter(F.col("gender").isin("1", "2") & F.col("testQtiLabel").isNotNull())
    totals = rows.groupBy("login", "testQtiLabel").agg(F.sum("worth").alias("total"))

    def n(gender, worth):
        return F.count_if((F.col("gender") == gender) & (F.col("worth") == worth))

    strata = rows.join(totals, ["login", "testQtiLabel"]).groupBy("domain", "qtiLabel", "testQtiLabel", "total").agg(
        n("1", 1).alias("a"), n("1", 0).alias("b"), n("2", 1).alias("c"), n("2", 0).alias("d"), F.count("*").alias("n"))
    return strata.groupBy("domain", "qtiLabel").agg(
        F.sum(F.col("a") + F.col("b")).alias("n_1"), F.sum(F.col("c") + F.col("d")).alias("n_2"),
        (F.sum(F.col("a") * F.col("d") / F.col("n")) / F.nullif(F.sum(F.col("b") * F.col("c") / F.col("n")), F.lit(0.0))).alias("odds_ratio"))


def run_item_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_analysis(answers(SC.ScoringPlan(Tables(spark, base_dir)).long_file()))


def run_distractor_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    return distractor_analysis(materialize(answers(SC.ScoringPlan(Tables(spark, base_dir)).long_file())))


def run_item_gender_bias(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_gender_bias(answers(SC.ScoringPlan(Tables(spark, base_dir)).long_file()))


# Statements of the expected results, in DuckDB SQL over the input tables, used by the tests.

_ANSWERS = f"""
a AS (SELECT login, gender, testQtiLabel, domain, qtiLabel, cq_cat, (score_code = '1')::INT AS worth FROM ({SC.EXPORT_LONG_FILE_SQL})
      WHERE in_cq = '1' AND domain <> 'FLA-S' AND unit_id IS NOT NULL AND qtiLabel IS NOT NULL AND score_code IN ('1', '0', '9'))"""

ITEM_ANALYSIS_SQL = f"""
WITH {_ANSWERS},
s AS (SELECT domain, qtiLabel, login, avg(worth) AS score FROM a GROUP BY ALL),
r AS (SELECT s.domain, s.qtiLabel, s.login, any_value(s.score) AS score, round(avg(o.score), 12) AS rest
      FROM s LEFT JOIN s o ON o.domain = s.domain AND o.login = s.login AND o.qtiLabel <> s.qtiLabel GROUP BY ALL)
SELECT domain, qtiLabel, count(*) AS n_students, avg(score) AS facility,
       CASE WHEN count(DISTINCT score) FILTER (WHERE rest IS NOT NULL) > 1 AND count(DISTINCT rest) > 1
            THEN corr(score, rest) FILTER (WHERE rest IS NOT NULL) END AS discrimination
FROM r GROUP BY domain, qtiLabel
"""

DISTRACTOR_ANALYSIS_SQL = f"""
WITH {_ANSWERS},
s AS (SELECT domain, qtiLabel, login, avg(worth) AS score FROM a GROUP BY ALL),
r AS (SELECT s.domain, s.qtiLabel, s.login, round(avg(o.score), 12) AS rest
      FROM s LEFT JOIN s o ON o.domain = s.domain AND o.login = s.login AND o.qtiLabel <> s.qtiLabel GROUP BY ALL),
c AS (SELECT domain, qtiLabel, cq_cat AS option, login, max(worth) AS worth FROM a GROUP BY ALL),
p AS (SELECT domain, qtiLabel, option, count(*) AS n_students, CAST(sum(worth) AS BIGINT) AS n_right, avg(rest) AS mean_rest
      FROM c JOIN r USING (domain, qtiLabel, login) GROUP BY ALL)
SELECT *, coalesce(option <> '9' AND n_right = 0 AND mean_rest > 1e-9 +
       (SELECT max(q.mean_rest) FROM p q WHERE q.domain = p.domain AND q.qtiLabel = p.qtiLabel AND q.n_right > 0), false) AS suspect
FROM p
"""

ITEM_GENDER_BIAS_SQL = f"""
WITH {_ANSWERS},
g AS (SELECT *, sum(worth) OVER (PARTITION BY login, testQtiLabel) AS total FROM a WHERE gender IN ('1', '2') AND testQtiLabel IS NOT NULL),
t AS (SELECT domain, qtiLabel, count(*) AS n, count(*) FILTER (gender = '1' AND worth = 1) AS a, count(*) FILTER (gender = '1' AND worth = 0) AS b,
             count(*) FILTER (gender = '2' AND worth = 1) AS c, count(*) FILTER (gender = '2' AND worth = 0) AS d
      FROM g GROUP BY domain, qtiLabel, testQtiLabel, total)
SELECT domain, qtiLabel, CAST(sum(a + b) AS BIGINT) AS n_1, CAST(sum(c + d) AS BIGINT) AS n_2,
       sum(a * d / n) / nullif(sum(b * c / n), 0) AS odds_ratio
FROM t GROUP BY domain, qtiLabel
"""
