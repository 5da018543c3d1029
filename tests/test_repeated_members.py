"""Documents that repeat a member name, read in a session without special settings (values are made up for the test)."""

import pytest
from pyspark.sql import functions as F

from examflow.plans import checks, events, nested, scoring
from examflow.sources.tables import Tables


@pytest.fixture
def plain(spark):
    """A session of its own with Spark's default for repeated members."""
    session = spark.newSession()
    session.conf.unset("spark.sql.variant.allowDuplicateKeys")
    session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    Tables(session, "")
    return session


def test_the_last_of_repeated_members_counts(plain):
    events_read = plain.createDataFrame([('{"type":"move","a":1,"a":2}',)], "metadata string")
    assert events_read.select(events.meta_type()).first()[0] == "move"
    answer = plain.createDataFrame([('[1, 2, {"x":1,"x":2,"base":{"string":{"U01":"a"}}}]', "U")], "r string, u string")
    assert answer.select(F.inline(scoring.embedded_slots("r", "u"))).first().db_resp == "a"
    document = '{"a":1,"a":2,"items":{"i1":{"numAttempts":99999999999999999999,"score":1,"score":2}}}'
    rows = plain.createDataFrame([("s1", document)], "delivery_execution_id string, raw_data string")
    found = {(r.field, r.problem) for r in checks.item_schema_violations(rows).collect()}
    assert found and ("numAttempts", "type") not in found and ("item", "type") not in found
    attributes = [(r.attribute, r.value) for r in nested.item_attributes_long(rows).collect()]
    assert sorted(attributes) == [("numAttempts", "99999999999999999999"), ("score", "2")]
