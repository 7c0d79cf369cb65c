"""The gate: take requests, keep one copy of each, scan, route, answer, price, log.

Each function is a DataFrame -> DataFrame step; ``screen`` chains them into the rows that
the request log receives.  Prices, the reply for unsent prompts and the log's last id are
parameters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.functions.money import MONEY, token_cost
from tollgate.functions.rules import label_string, scan_labels
from tollgate.functions.times import to_second
from tollgate.operators.numbering import number_rows


REQUIRED_FIELDS = ("user_code", "department", "use_case", "message")
NOT_SENT_REPLY = "BLOCKED — not sent to AI"
BLOCKED, CLEARED = "BLOCKED", "CLEARED"

LOG_COLUMNS = ("id", "timestamp", "user_id", "department", "use_case", "original_input",
               "pii_detected", "pii_count", "action", "input_tokens", "output_tokens",
               "total_tokens", "cost_usd", "ai_response")


def intake(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split requests into complete ones and a quarantine.

    A request is complete when user_code, department, use_case and message are all present;
    empty or white-space text counts as present.  Quarantined rows keep every column and
    gain ``missing_field``, the first absent field in that order.
    """
    missing = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_FIELDS])
    tagged = requests.withColumn("missing_field", missing)
    complete = tagged.filter(F.col("missing_field").isNull()).drop("missing_field")
    quarantine = tagged.filter(F.col("missing_field").isNotNull())
    return complete, quarantine


def _copy_order() -> list[Column]:
    """The order that picks one copy of a request: earliest arrival first.  Copies that
    arrive at the same instant are ordered by content, so the choice is reproducible;
    a copy without a message sorts first and is never cleared in place of one with text."""
    return [F.col("received_at").asc(), F.md5(F.col("message")).asc_nulls_first(),
            F.col("user_code").asc_nulls_first(), F.col("department").asc_nulls_first(),
            F.col("use_case").asc_nulls_first()]


def _first_by(df: DataFrame, order: list[Column]) -> DataFrame:
    # Shuffle on request_id once and sort within partitions; a window rather than an
    # aggregate over a struct, which would also sort every map partition before the shuffle.
    w = Window.partitionBy("request_id").orderBy(*order)
    return df.withColumn("_copy", F.row_number().over(w)).filter(F.col("_copy") == 1).drop("_copy")


def first_copies(requests: DataFrame, keep: tuple[str, ...] = ("message",)) -> DataFrame:
    """One row per request_id: the copy that arrived first (retries repeat a request).

    Keeps request_id, received_at, user_code, department, use_case and the ``keep`` columns.
    """
    if "message" not in requests.columns:
        raise ValueError("first_copies needs the message column to order copies")
    cols = ["request_id", "received_at", "user_code", "department", "use_case", *keep]
    picked = _first_by(requests, _copy_order())
    return picked.select(*dict.fromkeys(cols))


def narrow_first_copies(requests: DataFrame, keep: tuple[Column | str, ...]) -> DataFrame:
    """One row per request_id without its text.

    What ``keep`` makes of the text is computed where the data is read, so that only narrow
    columns are shuffled.
    """
    narrow = requests.select(
        "request_id", "received_at", "user_code", "department", "use_case",
        F.md5(F.col("message")).alias("_message_md5"), *keep)
    order = [F.col("received_at").asc(), F.col("_message_md5").asc_nulls_first(),
             F.col("user_code").asc_nulls_first(), F.col("department").asc_nulls_first(),
             F.col("use_case").asc_nulls_first()]
    return _first_by(narrow, order).drop("_message_md5")


def scanned_first_copies(requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per request_id with its ``labels``, scanning before the shuffle."""
    return narrow_first_copies(requests, (*keep, scan_labels("message").alias("labels")))


def with_labels(requests: DataFrame, text_col: str = "message") -> DataFrame:
    """Add ``labels``: the rules that fire on the text, in rule order (null text: null)."""
    return requests.withColumn("labels", scan_labels(text_col))


def route(labelled: DataFrame) -> DataFrame:
    """Drop rows whose labels are null (no text) and add ``action``: any label blocks."""
    return (labelled.filter(F.col("labels").isNotNull())
                    .withColumn("action", F.when(F.size("labels") > 0, F.lit(BLOCKED))
                                           .otherwise(F.lit(CLEARED))))


def latest_usage(usage: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One usage record per request_id: the latest; ties go to more output tokens, then more
    input tokens, then the larger reply (null lowest).  Token counts: null as 0.  ``keep`` names
    further columns to return."""
    out0 = F.coalesce(F.col("output_tokens"), F.lit(0)).cast("long")
    in0 = F.coalesce(F.col("input_tokens"), F.lit(0)).cast("long")
    w = Window.partitionBy("request_id").orderBy(
        F.col("recorded_at").desc(), out0.desc(), in0.desc(), F.col("ai_response").desc_nulls_last(),
        F.col("output_tokens").desc_nulls_last(), F.col("input_tokens").desc_nulls_last())
    return (usage.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1)
                 .select("request_id", "ai_response", in0.alias("input_tokens"),
                         out0.alias("output_tokens"), *keep))


def respond(routed: DataFrame, usage: DataFrame) -> DataFrame:
    """Attach reply and usage to cleared requests only; blocked ones get none and 0 tokens.

    ``usage`` is the recorded usage (``latest_usage``); cleared requests without a record
    get a null reply and 0 tokens.  One left join whose condition only lets cleared rows
    match, so blocked prompts never pick up a reply and the routed rows are read once.
    """
    u = usage.select(F.col("request_id").alias("_rid"), F.col("ai_response").alias("_reply"),
                     F.col("input_tokens").alias("_in"), F.col("output_tokens").alias("_out"))
    cond = (F.col("request_id") == F.col("_rid")) & (F.col("action") == F.lit(CLEARED))
    joined = routed.join(u, cond, "left")
    return (joined.withColumn("ai_response", F.col("_reply"))
                  .withColumn("input_tokens", F.coalesce("_in", F.lit(0)).cast("long"))
                  .withColumn("output_tokens", F.coalesce("_out", F.lit(0)).cast("long"))
                  .drop("_rid", "_reply", "_in", "_out"))


REPLY_FIELDS = (("ai_response", "string"), ("input_tokens", "bigint"), ("output_tokens", "bigint"))


def respond_with(routed: DataFrame, responder) -> DataFrame:
    """Answer cleared requests with a caller-supplied model ``responder``.

    ``responder`` takes a pandas DataFrame with ``request_id`` and ``message`` (cleared rows
    only) and returns one with ``request_id``, ``ai_response``, ``input_tokens`` and
    ``output_tokens``.  It runs in Arrow batches on the executors; blocked rows pass through
    without reaching it and get no reply and 0 tokens.  A task may be retried, so the
    responder should treat request_id as an idempotency key, and the result should be
    written once (as the request log is) before it is reused.
    """
    import pandas as pd
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    types = {"string": StringType(), "bigint": LongType()}
    fields = [f for f in routed.schema.fields if f.name not in dict(REPLY_FIELDS)]
    schema = StructType(fields + [StructField(n, types[t], True) for n, t in REPLY_FIELDS])

    def answer(batches):
        for pdf in batches:
            cleared = pdf["action"] == CLEARED
            reply = pd.Series([None] * len(pdf), index=pdf.index, dtype=object)
            tokens_in = pd.Series(0, index=pdf.index, dtype="int64")
            tokens_out = pd.Series(0, index=pdf.index, dtype="int64")
            if cleared.any():
                asked = pdf.loc[cleared, ["request_id", "message"]]
                got = responder(asked.reset_index(drop=True)).set_index("request_id")
                ids = asked["request_id"]
                reply.loc[cleared] = ids.map(got["ai_response"]).to_numpy()
                tokens_in.loc[cleared] = ids.map(got["input_tokens"]).fillna(0).astype("int64").to_numpy()
                tokens_out.loc[cleared] = ids.map(got["output_tokens"]).fillna(0).astype("int64").to_numpy()
            yield pdf[[f.name for f in fields]].assign(ai_response=reply, input_tokens=tokens_in,
                                                       output_tokens=tokens_out)

    return routed.select(*[f.name for f in fields]).mapInPandas(answer, schema)


def price(answered: DataFrame, price_in: int | float = 3, price_out: int | float = 15) -> DataFrame:
    """Add ``cost_usd`` (decimal(18,6)) from input and output tokens at per-million prices."""
    return answered.withColumn("cost_usd", token_cost("input_tokens", "output_tokens",
                                                      price_in, price_out))


def log_rows(priced: DataFrame) -> DataFrame:
    """Shape priced requests into request-log rows (without ``id``), keeping request_id.

    The stamp is the arrival time cut to the second; labels are joined with ', ' or written
    'none'; a null or empty reply becomes the not-sent text.
    """
    reply = F.coalesce(F.nullif(F.col("ai_response"), F.lit("")), F.lit(NOT_SENT_REPLY))
    return priced.select(
        "request_id",
        to_second("received_at").alias("timestamp"),
        F.col("user_code").alias("user_id"),
        "department", "use_case",
        F.col("message").alias("original_input"),
        label_string("labels").alias("pii_detected"),
        F.size("labels").cast("int").alias("pii_count"),
        "action",
        "input_tokens", "output_tokens",
        (F.col("input_tokens") + F.col("output_tokens")).cast("long").alias("total_tokens"),
        F.col("cost_usd").cast(MONEY).alias("cost_usd"),
        reply.alias("ai_response"),
        "received_at")


def arrival_keys(requests: DataFrame) -> DataFrame:
    """(request_id, received_at) of every request whose first copy has a prompt text.

    The first copy is the earliest; among copies stamped alike one without text comes
    first, exactly as in ``first_copies``.  Two ``min`` aggregates (earliest copy, earliest
    copy without text) decide it in a hash aggregate with map-side combining, so only the
    stamps move.
    """
    first = requests.groupBy("request_id").agg(
        F.min("received_at").alias("received_at"),
        F.min(F.when(F.col("message").isNull(), F.col("received_at"))).alias("_untexted"))
    keep = F.col("_untexted").isNull() | (F.col("_untexted") > F.col("received_at"))
    return first.filter(keep).select("request_id", "received_at")


def assign_log_ids(rows: DataFrame, last_id: Column | int = 0, id_col: str = "id") -> DataFrame:
    """Number rows after ``last_id`` in order of arrival (received_at, then request_id).

    ``last_id`` may be a scalar subquery such as ``log.select(F.max("id")).scalar()``.
    Ids are dense and do not depend on partitioning.
    """
    numbered = number_rows(rows, ["received_at", "request_id"], "_k")
    base = last_id if isinstance(last_id, Column) else F.lit(last_id)
    return numbered.withColumn(id_col, (F.coalesce(base, F.lit(0)) + F.col("_k")).cast("long")).drop("_k")


def null_message_rows(requests: DataFrame) -> DataFrame:
    """Received rows without a prompt text, tagged for the quarantine."""
    return (requests.filter(F.col("message").isNull())
                    .withColumn("missing_field", F.lit("message")))


def screen_rows(requests: DataFrame, latest: DataFrame | None, last_id: Column | int = 0,
                price_in: int | float = 3, price_out: int | float = 15,
                responder=None) -> DataFrame:
    """Requests -> log rows (with request_id), one per request with a prompt text, given
    the recorded usage already reduced to one record per request (``latest_usage``).

    The earliest copy of each request is used; requests whose copy has no text are left
    out (see ``null_message_rows``) and never cleared.  Blocked prompts are never answered.
    Log ids are computed on the narrow arrival keys and joined back on request_id, which the
    wide rows are already partitioned by after picking first copies.  With a ``responder``
    (see ``respond_with``) cleared prompts are answered by it instead of recorded usage.
    """
    firsts = first_copies(requests).filter(F.col("message").isNotNull())
    routed = route(with_labels(firsts))
    answered = respond_with(routed, responder) if responder is not None else respond(routed, latest)
    priced = price(answered, price_in, price_out)
    ids = assign_log_ids(arrival_keys(requests), last_id).select("request_id", "id")
    rows = log_rows(priced).join(ids, "request_id")
    return rows.select("id", "request_id", *LOG_COLUMNS[1:], "received_at")


def first_logged(rows: DataFrame, untexted: DataFrame) -> DataFrame:
    """The log row of each request, when several copies of it were logged.

    The copy that arrived first counts, as in ``first_copies``.  If an equally early or earlier copy is
    in ``untexted`` (received rows without a prompt text), the request has no row.
    """
    order = [F.col("received_at").asc(), F.md5(F.col("original_input")).asc(), F.col("user_id").asc_nulls_first(),
             F.col("department").asc_nulls_first(), F.col("use_case").asc_nulls_first(), F.col("id").asc()]
    withheld = untexted.groupBy("request_id").agg(F.min("received_at").alias("_untexted"))
    return (_first_by(rows, order).join(withheld, "request_id", "left")
            .filter(F.col("_untexted").isNull() | (F.col("_untexted") > F.col("received_at")))
            .select(rows.columns))


def screen(requests: DataFrame, usage: DataFrame, last_id: Column | int = 0,
           price_in: int | float = 3, price_out: int | float = 15) -> DataFrame:
    """``screen_rows`` over raw usage records."""
    return screen_rows(requests, latest_usage(usage), last_id, price_in, price_out)
