"""Fixed schemas of every input and output table.  Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _TYPES[typ], True))
    return T.StructType(fields)


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "date": T.DateType(),
    "money": T.DecimalType(18, 6),
}

# Inputs, as they are stored.
PROMPT_REQUESTS = _schema(
    "request_id bigint, received_at timestamp_ntz, user_code string, department string, "
    "use_case string, message string")
USAGE_RECORDS = _schema(
    "request_id bigint, recorded_at timestamp_ntz, ai_response string, input_tokens bigint, "
    "output_tokens bigint")
GATE_LOG_RAW = _schema(
    "id bigint, timestamp string, user_id string, department string, use_case string, "
    "original_input string, pii_detected string, pii_count int, action string, "
    "input_tokens bigint, output_tokens bigint, total_tokens bigint, cost_usd double, "
    "ai_response string")
DEPARTMENT_FEED = _schema("department_id bigint, department_name string, cost_center string")
STAFF_FEED = _schema("user_id bigint, username string, department_id bigint, role string")
AUDIT_FEED = _schema(
    "event_id bigint, event_timestamp string, user_id bigint, department_id bigint, "
    "pii_detected int, routing_decision string, prompt_tokens bigint, response_tokens bigint, "
    "cost_usd double")
PII_MATCH_FEED = _schema("pii_event_id bigint, event_id bigint, pii_type string, matched_text string")
DOCUMENTS = _schema("doc_id bigint, text string")
CONVERSATIONS = _schema("conv_id bigint, turn bigint, role string, text string")

# The request log, typed: the rows the gate appends and the ETL reads.
REQUEST_LOG = _schema(
    "id bigint, timestamp timestamp_ntz, user_id string, department string, use_case string, "
    "original_input string, pii_detected string, pii_count int, action string, "
    "input_tokens bigint, output_tokens bigint, total_tokens bigint, cost_usd money, "
    "ai_response string")

# The star.
DEPARTMENTS = _schema("department_id bigint, department_name string, cost_center string")
USERS = _schema("user_id bigint, username string, department_id bigint, role string")
AUDIT_EVENTS = _schema(
    "event_id bigint, event_timestamp timestamp_ntz, user_id bigint, department_id bigint, "
    "pii_detected int, routing_decision string, prompt_tokens bigint, response_tokens bigint, "
    "cost_usd money")
PII_EVENTS = _schema("pii_event_id bigint, event_id bigint, pii_type string, matched_text string")

STAR_TABLES = ("departments", "users", "audit_events", "pii_events")
STAR_SCHEMAS = {
    "departments": DEPARTMENTS,
    "users": USERS,
    "audit_events": AUDIT_EVENTS,
    "pii_events": PII_EVENTS,
}

TABLE_SCHEMAS = {
    "prompt_requests": PROMPT_REQUESTS,
    "usage_records": USAGE_RECORDS,
    "gate_log": GATE_LOG_RAW,
    "department_feed": DEPARTMENT_FEED,
    "staff_feed": STAFF_FEED,
    "audit_feed": AUDIT_FEED,
    "pii_match_feed": PII_MATCH_FEED,
    "documents": DOCUMENTS,
    "conversations": CONVERSATIONS,
}
