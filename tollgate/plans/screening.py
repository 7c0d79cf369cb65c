"""Screening jobs: from received prompts to labels, decisions, priced replies and log rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions.money import token_cost as price_tokens
from tollgate.functions.rules import RULES_BY_NAME, rule_fires, scan_labels
from tollgate.operators import gate, profiling, reuse
from tollgate.operators.star import typed_log
from tollgate.session import fresh_dir, work_dir
from tollgate.sources import tables
from tollgate.sources.schemas import PROMPT_REQUESTS
from tollgate.sources.store import BatchSink, RequestLog, new_batch_id


def request_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Received prompts with all four required fields; the rest are written to a quarantine."""
    complete, quarantine = gate.intake(tables.prompt_requests(spark, folder))
    BatchSink(spark, work_dir(spark, "intake_quarantine")).write(quarantine, new_batch_id())
    return complete


REQUEST_INTAKE_SQL = """
SELECT * FROM prompt_requests
WHERE user_code IS NOT NULL AND department IS NOT NULL AND use_case IS NOT NULL
  AND message IS NOT NULL"""


def request_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Received prompts missing a required field, with the first missing field's name."""
    _, quarantine = gate.intake(tables.prompt_requests(spark, folder))
    return quarantine


REQUEST_QUARANTINE_SQL = """
SELECT *, CASE WHEN user_code IS NULL THEN 'user_code' WHEN department IS NULL THEN 'department'
               WHEN use_case IS NULL THEN 'use_case' ELSE 'message' END AS missing_field
FROM prompt_requests
WHERE user_code IS NULL OR department IS NULL OR use_case IS NULL OR message IS NULL"""


def _rule_job(rule_name: str):
    rule = RULES_BY_NAME[rule_name]

    def job(spark: SparkSession, folder: str) -> DataFrame:
        texts = (tables.prompt_requests(spark, folder).select("message")
                 .filter(F.col("message").isNotNull()).distinct())
        return texts.select("message", rule_fires("message", rule).alias("matched"))

    job.__name__ = rule_name
    job.__doc__ = (f"For every distinct prompt text, whether the {rule.label} rule "
                   f"({rule.pattern}) finds a match.")
    return job


pii_ssn = _rule_job("pii_ssn")
pii_email = _rule_job("pii_email")
pii_phone = _rule_job("pii_phone")
pii_credit_card = _rule_job("pii_credit_card")
pii_bank_account = _rule_job("pii_bank_account")
pii_routing_number = _rule_job("pii_routing_number")
pii_account_number = _rule_job("pii_account_number")


def screened_requests(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per request id (first copy) with its labels; null text gives null labels."""
    return gate.scanned_first_copies(tables.prompt_requests(spark, folder), keep)


def pii_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every received request with the labels of the rules its prompt fires."""
    return screened_requests(spark, folder).select("request_id", "labels")


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Labels for each shared document, scanning the whole text."""
    docs = tables.documents(spark, folder)
    return docs.select("doc_id", scan_labels("text").alias("labels"))


def scan_conversation_turns(spark: SparkSession, folder: str) -> DataFrame:
    """Labels for every chat turn of the shared conversations."""
    turns = tables.conversations(spark, folder)
    return turns.select("conv_id", "turn", "role", scan_labels("text").alias("labels"))


def route_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Blocked or cleared, for every request with a prompt."""
    return gate.route(screened_requests(spark, folder)).select("request_id", "action")


def respond_cleared(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded reply and usage for every cleared request; blocked ones never appear."""
    routed = gate.route(screened_requests(spark, folder))
    cleared = routed.filter(F.col("action") == gate.CLEARED).select("request_id", "action")
    usage = gate.latest_usage(tables.usage_records(spark, folder))
    return (gate.respond(cleared, usage)
            .select("request_id", "ai_response", "input_tokens", "output_tokens"))


def reuse_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Answer repeated cleared prompts with the reply that an equal earlier prompt got, and show which
    model calls that saves and what they cost."""
    prompt = F.sha2(F.col("message").cast("binary"), 256).alias("prompt")
    routed = gate.route(gate.narrow_first_copies(tables.prompt_requests(spark, folder),
                                                 (prompt, scan_labels("message").alias("labels"))))
    usage = gate.latest_usage(tables.usage_records(spark, folder), keep=("recorded_at",))
    answered = fresh_dir(spark, "answered")
    (routed.filter(F.col("action") == gate.CLEARED).select("request_id", "received_at", "prompt")
     .join(usage, "request_id", "left").write.parquet(answered))
    return reuse.reuse_replies(spark.read.parquet(answered))


def token_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Each usage record priced at 3 and 15 USD per million input and output tokens."""
    usage = tables.usage_records(spark, folder)
    return usage.select("request_id", "recorded_at",
                        price_tokens("input_tokens", "output_tokens").alias("cost_usd"))


TOKEN_COST_SQL = """
SELECT request_id, recorded_at,
       CAST(CAST(3 * COALESCE(input_tokens, 0) + 15 * COALESCE(output_tokens, 0) AS DECIMAL(18,0))
            / 1000000 AS DECIMAL(18,6)) AS cost_usd
FROM usage_records"""


def gate_log(spark: SparkSession, folder: str) -> DataFrame:
    """The gate's earlier log, typed."""
    return typed_log(tables.gate_log_raw(spark, folder))


def log_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Log ids for a new batch: after the log's largest id, in order of arrival."""
    keys = gate.arrival_keys(tables.prompt_requests(spark, folder))
    last = tables.gate_log_raw(spark, folder).select(F.max("id")).scalar()
    return gate.assign_log_ids(keys, last, "log_id").select("request_id", "log_id")


LOG_IDS_SQL = """
WITH f AS (
  SELECT request_id, MIN(received_at) AS received_at,
         MIN(CASE WHEN message IS NULL THEN received_at END) AS untexted
  FROM prompt_requests GROUP BY 1)
SELECT request_id,
       (SELECT COALESCE(MAX(id), 0) FROM gate_log) + ROW_NUMBER() OVER (ORDER BY received_at, request_id) AS log_id
FROM f WHERE untexted IS NULL OR untexted > received_at"""


def screen_into_log(spark: SparkSession, requests: DataFrame, usage: DataFrame,
                    log: RequestLog, price_in: int | float = 3,
                    price_out: int | float = 15) -> DataFrame:
    """Screen ``requests``, append the rows to ``log`` and return them as written.

    Ids continue after the log's largest id.  Rows without a prompt text are written to
    the log's quarantine folder instead and are never cleared.  The returned DataFrame reads
    the written batch, so the scan and the replies are not recomputed by later actions.
    """
    batch_id = new_batch_id()
    rows = gate.screen(requests, usage, log.last_id(), price_in, price_out)
    written = log.append(rows, batch_id)
    BatchSink(spark, log.path + "_quarantine").write(gate.null_message_rows(requests), batch_id)
    return written.select("id", "request_id", *gate.LOG_COLUMNS[1:])


def screen_requests(spark: SparkSession, folder: str, log_path: str | None = None) -> DataFrame:
    """Screen every received prompt and append one log row per request to the request log at
    ``log_path``, or to a new one; returns the appended rows.  The log continues the gate's
    earlier log, and every run with the same path appends to it with higher ids."""
    log = RequestLog(spark, log_path or fresh_dir(spark, "request_log"), base=gate_log(spark, folder))
    return screen_into_log(spark, tables.prompt_requests(spark, folder),
                           tables.usage_records(spark, folder), log)


def screen_new_requests(spark: SparkSession, requests: DataFrame, latest: DataFrame, log: RequestLog) -> None:
    """Screen the requests that ``log`` and its quarantine don't know yet, and append them.

    ``latest`` has one usage record per request.  Copies of requests of earlier runs are passed over, so
    running again with the same requests changes nothing.
    """
    quarantine = BatchSink(spark, log.path + "_quarantine")
    known = (log.appended().select("request_id")
             .union(quarantine.read(PROMPT_REQUESTS).select("request_id")))
    fresh = requests.join(known, "request_id", "left_anti")
    batch_id = new_batch_id()
    # The log first: after a crash in between, requests without a text are still unknown.
    log.append(gate.screen_rows(fresh, latest, log.last_id()), batch_id)
    quarantine.write(gate.null_message_rows(fresh), batch_id)


def screen_backlog(spark: SparkSession, folder: str, log_path: str | None = None) -> DataFrame:
    """Screen all received prompts month by month into one lasting log at ``log_path``, and return the
    whole log.  A new log starts as a copy of the gate's earlier log."""
    log = RequestLog(spark, log_path or fresh_dir(spark, "backlog_log"))
    if not log.sink.batch_ids():
        log.append(gate_log(spark, folder).withColumns({
            "request_id": F.lit(None).cast("long"), "received_at": F.lit(None).cast("timestamp_ntz")}))
    usage = fresh_dir(spark, "backlog_usage")
    gate.latest_usage(tables.usage_records(spark, folder)).write.parquet(usage)
    requests = tables.prompt_requests(spark, folder)
    month = lambda c: F.date_trunc("month", c).cast("timestamp_ntz")
    for row in requests.select(month("received_at").alias("start")).distinct().orderBy("start").collect():
        end = F.add_months(F.lit(row.start), 1).cast("timestamp_ntz")
        received = requests.filter((F.col("received_at") >= F.lit(row.start)) & (F.col("received_at") < end))
        screen_new_requests(spark, received, spark.read.parquet(usage), log)
    return log.read()


def daily_gate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of arrival: screened requests, blocked, cleared, tokens and exact spend."""
    rows = gate.screen(tables.prompt_requests(spark, folder),
                       tables.usage_records(spark, folder))
    return profiling.daily_gate_summary(rows)


def reply_gaps_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: cleared requests and those the screen logs without a model reply."""
    rows = gate.screen(tables.prompt_requests(spark, folder), tables.usage_records(spark, folder))
    return profiling.reply_gaps_daily(rows)


def entry_blocked_departments(spark: SparkSession, folder: str) -> DataFrame:
    """From raw prompts to the five department texts with the most blocked requests."""
    screened = screened_requests(spark, folder).filter(F.col("labels").isNotNull())
    return profiling.blocked_departments(screened)


def rule_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests each rule fires on, and their share of all screened requests."""
    return profiling.rule_hit_counts(screened_requests(spark, folder))


def label_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per exact combination of labels."""
    screened = screened_requests(spark, folder).filter(F.col("labels").isNotNull())
    return profiling.label_combinations(screened)


def retry_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Requests received more than once, and whether their copies differ."""
    return profiling.retry_duplicates(tables.prompt_requests(spark, folder))


RETRY_DUPLICATES_SQL = """
SELECT request_id, COUNT(*) AS copies, MIN(received_at) AS first_received_at,
       MAX(received_at) AS last_received_at,
       COUNT(DISTINCT (user_code, department, use_case, message)) > 1 AS content_differs
FROM prompt_requests GROUP BY 1 HAVING COUNT(*) > 1"""


def usage_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Usage records for unknown requests, repeated records and conflicting records."""
    return profiling.usage_reconciliation(tables.usage_records(spark, folder),
                                          tables.prompt_requests(spark, folder))


USAGE_RECONCILIATION_SQL = """
WITH per AS (
  SELECT request_id, COUNT(*) AS records,
         COUNT(DISTINCT (input_tokens, output_tokens, ai_response)) AS versions
  FROM usage_records GROUP BY 1),
tagged AS (
  SELECT per.*, CASE
    WHEN NOT EXISTS (SELECT 1 FROM prompt_requests p WHERE p.request_id = per.request_id) THEN 'orphan'
    WHEN records > 1 AND versions > 1 THEN 'conflict'
    WHEN records > 1 THEN 'duplicate' END AS issue
  FROM per)
SELECT request_id, issue, records FROM tagged WHERE issue IS NOT NULL"""


def approx_users_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct callers per day, to check the approximate count against."""
    req = tables.prompt_requests(spark, folder)
    return req.groupBy(F.to_date("received_at").alias("event_date")).agg(
        F.count_distinct("user_code").alias("users"))
