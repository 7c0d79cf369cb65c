"""The learned detector against the pattern rules, which it has not seen."""

from pyspark.sql import functions as F

from tollgate.operators import detector
from tollgate.plans import privacy, screening


def test_agrees_with_the_rules(spark, sf001):
    predicted = {r.request_id: r for r in privacy.learned_pii_detector(spark, sf001).collect()}
    decided = {r.request_id: r.action for r in screening.route_requests(spark, sf001).collect()}
    assert predicted.keys() == decided.keys()
    right = {i for i, action in decided.items() if predicted[i].predicted_action == action}
    blocked = {i for i, action in decided.items() if action == "BLOCKED"}
    assert len(right) >= 0.95 * len(decided) and len(right & blocked) >= 0.9 * len(blocked)
    assert all(0 <= r.score <= 1 and (r.score >= 0.5) == (r.predicted_action == "BLOCKED") for r in predicted.values())


def test_learns_what_new_texts_have_in_common(spark):
    # Made-up prompts; the numbers and names of the second half are not among the examples.
    texts = [(f"client {i} has {i:03d}-{i % 90 + 10}-{i + 1000}" if i % 2 else f"claim {i} of {i:03d}-{i + 1000} is open", i % 2)
             for i in range(600)]
    log = spark.createDataFrame(texts[:300], "original_input string, hit int").select(
        "original_input", F.when(F.col("hit") == 1, "BLOCKED").otherwise("CLEARED").alias("action"))
    model = detector.fit(log)
    odd = [(None, None), ("", None), ("a.a." * 30_000, None)]
    rows = detector.score(spark.createDataFrame(texts[300:] + odd, "message string, hit int"), model).collect()
    assert all((r.score >= 0.5) == r.hit for r in rows if r.hit is not None)
    assert [r.score is None for r in rows if r.hit is None] == [True, False, False]
