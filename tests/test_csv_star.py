"""Loading a star from CSV exports: every row has an outcome, and a failed load changes nothing."""

import os

import pytest

from tollgate.plans.csv_star import OUTCOMES, load_star_from_csv
from tollgate.sources.csv import MissingColumnError
from tollgate.sources.store import StarStore, list_names

# Made-up exports with rows that can't be loaded.
EXPORTS = {
    "departments": ["department_id,department_name,cost_center\n1,Claims,C1\n2,Claims,C2\n3,,\nx,Fraud,C4\n",
                    "note,cost_center,department_name,department_id\n?,C5,Legal ,5\n?,C6,Legal,6\n?,C7,Tax,\n"],
    "users": ["user_id,username,department_id,role\n1,ann,1,Analyst\n2,bob,2,\n2,bob,3,\n,eve,1,\n3,dan,5,x\n3,dan,5,x\n"],
    "audit_events": [
        "event_id,event_timestamp,user_id,department_id,pii_detected,routing_decision,prompt_tokens,response_tokens,cost_usd\n"
        "1,2026-07-01T10:00:00.5,1,1,0,CLEARED,10,20,0.25\n1,2026-07-01T10:00:00.5,1,1,0,CLEARED,10,20,0.25\n"
        "2,2026-07-02 10:00:00,9,1,0,CLEARED,10,20,0.25\n3,yesterday,1,1,0,CLEARED,10,20,0.25\n"
        "4,2026-07-02 10:00:00,2,3,1,,10,20,1e-4\n5,2026-07-02 10:00:00,2,3,1,,10.5,20,1\n"],
    "pii_events": ["pii_event_id,event_id,pii_type,matched_text\n1,1,SSN,\n1,1,SSN,\n2,2,SSN,x\n3,4,,x\n4,,SSN,x\n"],
}
COUNTS = {"departments": (2, 0, 1, 4), "users": (1, 1, 1, 3), "audit_events": (2, 1, 1, 2), "pii_events": (1, 1, 1, 2)}


def write_exports(root, exports):
    for table, files in exports.items():
        os.makedirs(f"{root}/{table}")
        for i, text in enumerate(files):
            with open(f"{root}/{table}/{i}.csv", "w", encoding="utf-8") as f:
                f.write(text)
    return {table: f"{root}/{table}" for table in exports}


def test_every_row_has_an_outcome(spark, scratch):
    store = StarStore(spark, f"{scratch}/star")
    got = load_star_from_csv(spark, write_exports(f"{scratch}/csv", EXPORTS), store).collect()
    assert {(r.table_name, r.outcome): r.row_count for r in got} == {
        (table, outcome): n for table, ns in COUNTS.items() for outcome, n in zip(OUTCOMES, ns)}
    assert len(got) == 16
    star = store.read()
    assert sorted(r.department_id for r in star["departments"].collect()) == [1, 3, 5, 6]
    assert sorted((r.event_id, str(r.cost_usd)) for r in star["audit_events"].collect()) == [(1, "0.250000"), (4, "0.000100")]
    batch, = list_names(spark, f"{scratch}/star_received")
    kept = spark.read.parquet(f"{scratch}/star_received/{batch}/audit_events").where("outcome <> 'loaded'")
    assert sorted(r.received.event_timestamp for r in kept.collect() if r.outcome == "invalid") == [
        "2026-07-02 10:00:00", "yesterday"]

    lacking = EXPORTS | {"pii_events": ["pii_event_id,event_id,pii_type\n1,1,SSN\n"]}
    before = store.current_version()
    with pytest.raises(MissingColumnError, match="matched_text"):
        load_star_from_csv(spark, write_exports(f"{scratch}/bad", lacking), store)
    assert store.current_version() == before
