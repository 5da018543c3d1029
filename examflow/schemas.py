"""Declared schemas for every input table and for the session document inside deliveries.raw_data.

Sources are always read with these schemas: ids and codes stay text, times in milliseconds stay
bigint, and a table whose file disagrees fails at read time instead of drifting silently.
"""

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


DELIVERIES = _struct(
    ("delivery_execution_id", S), ("row_id", L), ("battery_id", S), ("delivery_id", S), ("is_deleted", B),
    ("last_update_date", L), ("login", S), ("test_qti_id", S), ("test_qti_label", S), ("test_qti_title", S),
    ("raw_data", S),
)

UI_EVENTS = _struct(
    ("_id", S), ("itemId", S), ("metadata", S), ("tenantId", S), ("batteryId", S), ("messageId", S),
    ("timestamp", L), ("deliveryId", S), ("responseId", S), ("metadataRaw", S), ("domEventType", S),
    ("last_update_date", L), ("deliveryExecutionId", S),
)

ROSTER = _struct(
    ("row_no", L), ("source", S), ("login", S), ("username", S), ("grade", S), ("gender", S), ("dob_mm", S),
    ("dob_yy", S), ("sen", S), ("mpop1", S), ("ppart1", S), ("isoalpha3", S), ("isoname", S), ("isocntcd", S),
    ("test_attendance", S), ("questionnaire_attendance", S), ("batch", S),
)

COUNTRIES = _struct(("row_no", L), ("isocntcd", S), ("isoalpha3", S), ("isoname", S))

CODEBOOK = _struct(
    ("sheet", S), ("qtiLabel", S), ("qtiLabel2", S), ("unit_id", S), ("item_format", S), ("item_type", S),
    ("item_order", I), ("cq_key", S), ("stimulus", I), ("resp_cat", S), ("db_key", S), ("subtask", S),
    *[(f"choice_identifier_{i}", S) for i in range(1, 9)],
)

FORM_ASSEMBLY = _struct(("form", S), ("part1", S), ("part2", S), ("part3", S), ("part4", S))

ITEM_MAPPING = _struct(("clusterid", S), ("item_id", S))

SPEAKING_RATINGS = _struct(
    ("rating_id", L), ("login", S), ("isoname", S), ("item_id", S), ("item_code", S), ("audio_filename", S),
    ("flag", S), ("criteria_1", S), ("rated_at", T.TimestampType()),
)

AUDIO_OBJECTS = _struct(
    ("object_key", S), ("size_bytes", L), ("last_modified", T.TimestampType()), ("content", T.BinaryType()),
)

CRASHES = _struct(
    ("CRASH_RECORD_ID", S), ("CRASH_DATE_EST_I", S), ("CRASH_DATE", S), ("CRASH_HOUR", I),
    ("CRASH_DAY_OF_WEEK", I), ("CRASH_MONTH", I), ("LATITUDE", D), ("LONGITUDE", D), ("NUM_UNITS", I),
    ("INJURIES_TOTAL", I), ("REPORT_TYPE", S),
)

CRASH_VEHICLES = _struct(
    ("CRASH_UNIT_ID", L), ("CRASH_RECORD_ID", S), ("CRASH_DATE", S), ("VEHICLE_ID", L), ("MAKE", S),
    ("MODEL", S), ("YEAR", I), ("VEHICLE_TYPE", S),
)

CRASH_PEOPLE = _struct(
    ("PERSON_ID", S), ("CRASH_RECORD_ID", S), ("CRASH_DATE", S), ("PERSON_TYPE", S), ("VEHICLE_ID", L),
    ("SEX", S), ("AGE", I),
)

TABLES = {
    "deliveries": DELIVERIES,
    "ui_events": UI_EVENTS,
    "roster": ROSTER,
    "countries": COUNTRIES,
    "codebook": CODEBOOK,
    "form_assembly": FORM_ASSEMBLY,
    "item_mapping": ITEM_MAPPING,
    "speaking_ratings": SPEAKING_RATINGS,
    "audio_objects": AUDIO_OBJECTS,
    "crashes": CRASHES,
    "crash_vehicles": CRASH_VEHICLES,
    "crash_people": CRASH_PEOPLE,
}

# One answer slot of an item: the given answer (JSON text when it is not a string) and the
# platform's own correctness flag.
RESPONSE = _struct(("value", S), ("correct", B))

ITEM = _struct(
    ("qtiId", S), ("qtiLabel", S), ("qtiTitle", S), ("numAttempts", I), ("score", D), ("maxScore", D),
    ("duration", L), ("submissionTime", L), ("itemStartTime", L), ("itemEndTime", L), ("statusCorrect", S),
    ("completionStatus", S), ("outcomes", T.MapType(S, S)), ("responses", T.MapType(S, RESPONSE)),
)

# An item whose slots are still JSON texts: each slot is parsed by itself, so a malformed one costs only itself.
# A `[]` where an object is expected parses to null, which is how an empty response list is told apart.
ITEM_WITH_SLOT_TEXTS = T.StructType([T.StructField("responses", T.MapType(S, S)) if f.name == "responses" else f for f in ITEM.fields])

# The session document, with its items as JSON texts that are parsed one by one.
SESSION_DOC = _struct(
    ("login", S), ("last_update_date", L), ("sessionStartTime", L), ("sessionEndTime", L),
    ("metadata", T.MapType(S, S)), ("ltiParameters", T.MapType(S, S)), ("items", T.MapType(S, S)),
)
