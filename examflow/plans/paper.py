"""Paper-based participation: questionnaire answers pivoted per student, and questionnaire and test
presence marked against a country's roster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Paper questionnaire item codes and the names they are reported under, in order.
PAPER_ITEMS = {
    "PST003Q02": "ST003Q02TA", "PST003Q03": "ST003Q03TA", "PST001Q01": "ST001Q01TA",
    "PST002Q01TA": "ST002Q01TA", "PST430Q01TA": "ST430",
}

_ENTRY = T.StructType([T.StructField("name", T.StringType()), T.StructField("label", T.StringType()),
                       T.StructField("value", T.StringType())])
_ANSWER = T.StructType([T.StructField("code", T.StringType()), T.StructField("label", T.StringType()),
                        T.StructField("questionType", T.StringType()), T.StructField("value", T.StringType())])
BOOKLET = T.StructType([T.StructField("coverPage", T.ArrayType(_ENTRY)), T.StructField("responses", T.ArrayType(_ANSWER))])


def questionnaire_answers(booklets: DataFrame) -> DataFrame:
    """One row per student with the five questionnaire answers as columns and hasQuestData = '1'.

    The pivot values are the fixed item codes, so no pass over the data is needed to find columns.
    A student with several booklets keeps the greatest answer per item, so the result does not
    depend on file order.
    """
    long = booklets.select(F.inline("coverPage").alias("name", "label", "login"), "responses") \
        .select("login", F.inline("responses")).filter(F.col("code").isin(*PAPER_ITEMS))
    wide = long.groupBy("login").pivot("code", list(PAPER_ITEMS)).agg(F.max("value"))
    return wide.withColumnsRenamed(PAPER_ITEMS).withColumn("hasQuestData", F.lit("1"))


def test_presence(booklets: DataFrame) -> DataFrame:
    return booklets.select(F.inline("coverPage").alias("name", "label", "login")).select("login").distinct() \
        .withColumn("hasTestData", F.lit("1"))


def paper_participation(questionnaires: DataFrame, tests: DataFrame, roster: DataFrame, country: str | None = None) -> DataFrame:
    """Each participant (newest roster row per username) of `country` (all when None) with test
    presence and questionnaire answers; absent data stays null."""
    people = roster.groupBy("username").agg(F.max_by("isoalpha3", "row_no").alias("isoalpha3")) \
        .withColumnRenamed("username", "login")
    if country is not None:
        people = people.filter(F.col("isoalpha3") == country)
    out = people.join(test_presence(tests), "login", "left").join(questionnaire_answers(questionnaires), "login", "left")
    return out.select("login", "isoalpha3", "hasTestData", *PAPER_ITEMS.values(), "hasQuestData")
