"""Jobs that deal with the personal data that is already in the gate log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators import detector, exposures, gate, incidents, patterns
from tollgate.plans.screening import gate_log
from tollgate.session import fresh_dir
from tollgate.sources import tables
from tollgate.sources.schemas import REQUEST_LOG


def redact_gate_log(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write a copy of the gate log that can be shared: personal data in prompts and replies is
    blacked out.  ``target`` is a new folder; the log itself stays as it is."""
    path = target or fresh_dir(spark, "redacted_log")
    exposures.redacted_log(gate_log(spark, folder)).write.mode("errorifexists").parquet(path)
    return spark.read.schema(REQUEST_LOG).parquet(path)


def learned_pii_detector(spark: SparkSession, folder: str) -> DataFrame:
    """Score every received request by what the gate log teaches about blocked prompts."""
    model = detector.fit(gate_log(spark, folder))
    scored = detector.score(tables.prompt_requests(spark, folder), model)
    return (gate.narrow_first_copies(scored, ("score",)).where(F.col("score").isNotNull())
            .select("request_id", "score", F.when(F.col("score") >= detector.THRESHOLD, gate.BLOCKED)
                                            .otherwise(gate.CLEARED).alias("predicted_action")))


def pii_exposures(spark: SparkSession, folder: str) -> DataFrame:
    """Each piece of personal data in logged prompts, with its rows, callers and time span."""
    return exposures.exposures(gate_log(spark, folder))


def exposure_incidents(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Group logged prompts that share personal data, directly or through other prompts, so that each leak
    is investigated once.  Which log row belongs to which incident is written to ``target``, a new folder."""
    log = gate_log(spark, folder)
    found, members = fresh_dir(spark, "exposed_values"), target or fresh_dir(spark, "incident_members")
    incidents.exposed_values(log).write.parquet(found)
    values = spark.read.parquet(found)
    incidents.incident_members(values).write.mode("errorifexists").parquet(members)
    return incidents.incidents(log, values, spark.read.parquet(members))


def prompt_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Prompt patterns that recur in the gate log, with their use, cost and block rate."""
    return patterns.recurring_patterns(gate_log(spark, folder))
