"""Redaction and exposures against Python's regular expressions."""

import hashlib
import random
import re
import time
from collections import defaultdict

from pyspark.sql import functions as F

from tollgate.functions.rules import RULES, found_texts, redact
from tollgate.plans import privacy
from tollgate.plans.screening import gate_log

# Made up for the test: parts of personal data that touch and overlap when put together.
PARTS = ["123-45-6789", "@", "x.com", ".", "-", "a", "é", "212-555-0147", "(212) 555-0147", " ", "\n", "_", "9", "..",
         "1234 5678 9012 3456", "Routing number", "account number: 12-3", "\U0001F600", "b@c.d", "a.b"]


def spans(text):
    return [(rule.label, m.span()) for rule in RULES
            for m in re.finditer(rule.pattern, text, re.IGNORECASE if rule.ignore_case else 0)]


def plain_redact(text):
    if text is None:
        return None
    hidden = {i for _, span in spans(text) for i in range(*span)}
    return "".join("" if i in hidden and i - 1 in hidden else "[REDACTED]" if i in hidden else char
                   for i, char in enumerate(text))


def test_texts_that_touch_and_overlap(spark):
    draw = random.Random(4)
    texts = [None, "", "123-45-6789@x.com", "call 9212-555-01479", "Routing number 021", "a@b.c-d@e.f", "..ab@x.y.."]
    texts += ["".join(draw.choices(PARTS, k=draw.randrange(1, 14))) for _ in range(2000)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(
        "text", redact("text", "[REDACTED]").alias("redacted"), F.array(*[found_texts("text", r) for r in RULES]).alias("found"))
    for row in rows.collect():
        assert row.redacted == plain_redact(row.text)
        matches = [(rule.label, x) for rule, found in zip(RULES, row.found) for x in found]
        assert matches == [(label, row.text[a:b]) for label, (a, b) in spans(row.text or "")]


def test_long_runs_take_linear_time(spark):
    texts = ["a.a." * 10_000 + "@x", "." * 40_000 + "a@" * 20_000, "a.a." * 10_000 + "@x.yz"]
    started = time.time()
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(redact("text", "*")).collect()
    assert [r[0] for r in rows] == [*texts[:2], "*"] and time.time() - started < 10


def test_redacted_log(spark, odd):
    log = {r.id: r for r in gate_log(spark, odd).collect()}
    copy = privacy.redact_gate_log(spark, odd).collect()
    assert len(copy) == len(log)
    for row in copy:
        before = log[row.id].asDict()
        before |= {c: plain_redact(before[c]) for c in ("original_input", "ai_response")}
        assert row.asDict() == before


def test_exposures(spark, odd):
    seen = defaultdict(list)
    for row in gate_log(spark, odd).collect():
        for label, text in {(label, row.original_input[a:b]) for label, (a, b) in spans(row.original_input or "")}:
            seen[label, hashlib.sha256(text.encode()).hexdigest()].append((row.user_id, row.timestamp))
    want = sorted((*key, len(rows), len({u for u, _ in rows} - {None}), min(t for _, t in rows), max(t for _, t in rows))
                  for key, rows in seen.items())
    assert sorted(tuple(r) for r in privacy.pii_exposures(spark, odd).collect()) == want
    assert want
