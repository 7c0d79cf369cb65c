"""Reuse of model replies for prompts that were asked and answered before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.functions.money import MONEY, token_cost


def reuse_replies(answered: DataFrame, price_in: int | float = 3, price_out: int | float = 15) -> DataFrame:
    """Each cleared request with the reply of an equal earlier prompt, if there was one by then.

    ``answered`` has one row per cleared request: request_id, received_at, prompt (equal for equal texts,
    such as their digest), and its recorded usage, if any: recorded_at, ai_response, input_tokens and
    output_tokens.  The first reply recorded for a prompt that isn't empty is shared with all requests
    received after it, which saves what their own model calls cost.
    """
    replied = answered.where(F.col("ai_response") != "")
    shared = replied.groupBy("prompt").agg(F.min(F.struct("recorded_at", "request_id", "ai_response")).alias("source"))
    reused = (F.col("received_at") > F.col("source.recorded_at")) & (F.col("request_id") != F.col("source.request_id"))
    return answered.join(shared, "prompt", "left").select(
        "request_id",
        F.when(reused, F.col("source.request_id")).alias("source_request_id"),
        F.when(reused, F.col("source.ai_response")).otherwise(F.col("ai_response")).alias("ai_response"),
        F.when(reused, token_cost("input_tokens", "output_tokens", price_in, price_out))
         .otherwise(F.lit(0)).cast(MONEY).alias("saved_usd"))
