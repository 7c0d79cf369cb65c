"""Incidents and prompt patterns against plain Python."""

import re
from collections import defaultdict
from decimal import Decimal

from tollgate.operators import incidents, patterns
from tollgate.plans import privacy
from tollgate.plans.screening import gate_log
from test_privacy import plain_redact, spans


def plain_incidents(log):
    """Spread the smallest id over rows that share a value until nothing changes."""
    values = {r.id: {r.original_input[a:b] for _, (a, b) in spans(r.original_input or "")} for r in log}
    values = {i: {v for v in found if re.search(r"[\d@]", v)} for i, found in values.items()}
    incident = {i: i for i, found in values.items() if found}
    holders = defaultdict(set)
    for i in incident:
        for value in values[i]:
            holders[value].add(i)
    changed = True
    while changed:
        changed = False
        for ids in holders.values():
            least = min(incident[i] for i in ids)
            changed |= any(incident[i] != least for i in ids)
            incident.update(dict.fromkeys(ids, least))
    members = defaultdict(list)
    for r in log:
        if r.id in incident:
            members[incident[r.id]].append(r)
    return sorted((name, len(rows), len(set().union(*(values[r.id] for r in rows))), len({r.user_id for r in rows} - {None}),
                   min(r.timestamp for r in rows), max(r.timestamp for r in rows)) for name, rows in members.items())


def test_incidents_of_the_log(spark, odd, sf0001):
    for folder in (odd, sf0001):
        want = plain_incidents(gate_log(spark, folder).collect())
        assert want and sorted(tuple(r) for r in privacy.exposure_incidents(spark, folder).collect()) == want


def test_a_long_chain_is_one_incident(spark, odd):
    # Made up for the test: each prompt shares an address with the next one.
    texts = [f"from p{i}@x.com to p{i + 1}@x.com" for i in range(200)] + ["the routing number", "", None, "q@x.com"]
    rows = gate_log(spark, odd).limit(1).collect()[0].asDict()
    log = spark.createDataFrame([rows | {"id": 1000 - i, "original_input": t} for i, t in enumerate(texts)],
                                gate_log(spark, odd).schema)
    values = incidents.exposed_values(log)
    found = incidents.incidents(log, values, incidents.incident_members(values)).collect()
    assert sorted(tuple(r)[:4] for r in found) == [(797, 1, 1, 1), (801, 200, 201, 1)]
    none = log.where("false")
    values = incidents.exposed_values(none)
    assert incidents.incidents(none, values, incidents.incident_members(values)).collect() == []


def plain_pattern(text):
    text = re.sub("[0-9]+", "#", plain_redact(text))
    return re.sub("[ \t\r\n]+", " ", text).strip(" ")


def test_pattern_of_a_prompt(spark):
    text = "Call 212-555-0147  about CLM-2026-000123 "            # made up for the test
    row = spark.createDataFrame([(text,)], "text string").select(patterns.pattern("text")).first()
    assert row[0] == "Call [REDACTED] about CLM-#-#" == plain_pattern(text)


def test_recurring_patterns(spark, odd, sf0001):
    for folder in (odd, sf0001):
        groups = defaultdict(list)
        for r in gate_log(spark, folder).collect():
            groups[plain_pattern(r.original_input)].append(r)
        want = {}
        for text, rows in groups.items():
            blocked = sum(r.action == "BLOCKED" for r in rows)
            if len(rows) > 1:
                want[text] = (len(rows), len({r.user_id for r in rows}), blocked,
                              (20000 * blocked + len(rows)) // (2 * len(rows)) / 100,
                              sum((r.cost_usd or Decimal(0) for r in rows), Decimal(0)))
        got = privacy.prompt_patterns(spark, folder).collect()
        assert len(got) == len(want) > 0 and {r.pattern: tuple(r)[1:] for r in got} == want
