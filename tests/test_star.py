"""Log -> star normalization: hand cases, a plain-Python normalization of the whole log as a
brute-force reference, validation before publishing, and idempotent rebuilds."""

import datetime as dt
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tollgate.operators import star
from tollgate.operators.star import build_star
from tollgate.plans import normalize
from tollgate.sources.schemas import GATE_LOG_RAW
from tollgate.sources.store import StarStore


def log_df(spark, rows):
    full = []
    for r in rows:
        base = dict(id=None, timestamp="2026-07-01 10:00:00", user_id="U", department="D",
                    use_case=None, original_input="x", pii_detected="none", pii_count=0,
                    action="CLEARED", input_tokens=1, output_tokens=1, total_tokens=2,
                    cost_usd=0.000018, ai_response="ok")
        base.update(r)
        full.append(tuple(base[f] for f in GATE_LOG_RAW.fieldNames()))
    return star.typed_log(spark.createDataFrame(full, GATE_LOG_RAW))


def test_departments_code_point_order(spark):
    log = log_df(spark, [dict(id=i, department=d) for i, d in enumerate(["b", "B", "a", "b"], 1)])
    got = [tuple(r) for r in star.dim_departments(log).orderBy("department_id").collect()]
    assert got == [(1, "B", "CC1001"), (2, "a", "CC1002"), (3, "b", "CC1003")]


def test_user_belongs_to_first_department_event_to_its_own(spark):
    log = log_df(spark, [dict(id=2, user_id="U1", department="A"), dict(id=1, user_id="U1", department="Z")])
    s = star.build_star(log)
    depts = {r.department_name: r.department_id for r in s["departments"].collect()}
    (user,) = s["users"].collect()
    assert user.department_id == depts["Z"] and user.role == "Unknown"
    events = {r.event_id: r.department_id for r in s["audit_events"].collect()}
    assert events == {1: depts["Z"], 2: depts["A"]}


def test_null_tokens_and_cost_become_zero(spark):
    log = log_df(spark, [dict(id=1, input_tokens=None, output_tokens=None, cost_usd=None, pii_count=2)])
    (e,) = star.build_star(log)["audit_events"].collect()
    assert (e.prompt_tokens, e.response_tokens, e.cost_usd, e.pii_detected) == (0, 0, Decimal("0"), 1)


def test_child_rows_from_label_strings(spark):
    log = log_df(spark, [dict(id=1, pii_detected=None), dict(id=2, pii_detected="  "),
                         dict(id=3, pii_detected=" NoNe "), dict(id=4, pii_detected="SSN,, SSN ,none"),
                         dict(id=5, pii_detected="Email\t,Phone")])
    got = [tuple(r) for r in star.child_pii_events(log).orderBy("pii_event_id").collect()]
    assert got == [(1, 4, "SSN", "[REDACTED]"), (2, 4, "SSN", "[REDACTED]"), (3, 4, "none", "[REDACTED]"),
                   (4, 5, "Email", "[REDACTED]"), (5, 5, "Phone", "[REDACTED]")]


def test_null_user_fails_naming_the_column(spark, scratch):
    log = log_df(spark, [dict(id=1), dict(id=2, user_id=None)])
    with pytest.raises(Exception, match="user_id"):
        normalize.build_star_into(spark, log, StarStore(spark, f"{scratch}/star"))
    assert StarStore(spark, f"{scratch}/star").current_version() is None


def python_star(rows):
    """The normalization written out row by row, as a brute-force reference."""
    rows = sorted(rows, key=lambda r: r["id"])
    depts = {name: i + 1 for i, name in enumerate(sorted({r["department"] for r in rows}))}
    first = {}
    for r in rows:
        first.setdefault(r["user_id"], r["department"])
    users = {code: (i + 1, depts[first[code]]) for i, code in enumerate(sorted(first))}
    events, pii = [], []
    for r in rows:
        ts = dt.datetime.fromisoformat(r["timestamp"])
        cost = Decimal(repr(r["cost_usd"])).quantize(Decimal("0.000001")) if r["cost_usd"] is not None else Decimal(0)
        events.append((r["id"], ts, users[r["user_id"]][0], depts[r["department"]],
                       1 if r["pii_count"] > 0 else 0, r["action"], r["input_tokens"] or 0,
                       r["output_tokens"] or 0, cost))
        text = (r["pii_detected"] or "").strip()
        if text and text.lower() != "none":
            for piece in [p.strip() for p in text.split(",") if p.strip()]:
                pii.append((len(pii) + 1, r["id"], piece, "[REDACTED]"))
    return {"departments": sorted((i, n, f"CC{1000 + i}") for n, i in depts.items()),
            "users": sorted((uid, code, did, "Unknown") for code, (uid, did) in users.items()),
            "audit_events": sorted(events), "pii_events": pii}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_python_normalization(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = pq.read_table(f"{path}/gate_log.parquet").to_pylist()
    want = python_star(rows)
    got = star.build_star(normalize.log_scan(spark, path))
    for name, expected in want.items():
        actual = sorted(tuple(r) for r in got[name].collect())
        assert actual == sorted(expected), name


def test_build_star_publishes_and_rebuilds_identically(spark, sf0001, scratch):
    root = f"{scratch}/star"
    first = {r.table_name: r.row_count for r in normalize.build_star(spark, sf0001, root).collect()}
    store = StarStore(spark, root)
    v1 = store.current_version()
    tables1 = {n: sorted(tuple(r) for r in df.collect()) for n, df in store.read().items()}
    second = {r.table_name: r.row_count for r in normalize.build_star(spark, sf0001, root).collect()}
    v2 = store.current_version()
    tables2 = {n: sorted(tuple(r) for r in df.collect()) for n, df in store.read().items()}
    assert first == second and v1 != v2 and tables1 == tables2
    rows = pq.read_table(f"{sf0001}/gate_log.parquet").to_pylist()
    assert first["audit_events"] == len(rows)
    assert first["departments"] == len({r["department"] for r in rows})


def test_invalid_star_is_not_published(spark, scratch):
    # Made-up log with a repeated id, so the built fact has a duplicate key.
    log = log_df(spark, [dict(id=1), dict(id=1, user_id="V")])
    store = StarStore(spark, f"{scratch}/star")
    with pytest.raises(normalize.StarValidationError, match="key_violations"):
        normalize.build_star_into(spark, log, store)
    assert store.current_version() is None


def test_incremental_merge_keeps_ids(spark):
    old = log_df(spark, [dict(id=1, user_id="B", department="Tax"), dict(id=2, user_id="C", department="Audit")])
    s = star.build_star(old)
    new = log_df(spark, [dict(id=2, user_id="A", department="Actuarial", pii_detected="SSN", pii_count=1),
                         dict(id=3, user_id="B", department="Zeta")])
    merged = star.merge_into_star(s, new)
    depts = {r.department_name: r.department_id for r in merged["departments"].collect()}
    assert depts == {"Audit": 1, "Tax": 2, "Actuarial": 3, "Zeta": 4}
    users = {r.username: (r.user_id, r.department_id) for r in merged["users"].collect()}
    assert users == {"B": (1, 2), "C": (2, 1), "A": (3, 3)}
    events = {r.event_id: (r.user_id, r.department_id, r.pii_detected) for r in merged["audit_events"].collect()}
    assert events == {1: (1, 2), 2: (3, 3, 1), 3: (1, 4)} | {1: (1, 2, 0), 3: (1, 4, 0)}
    assert [tuple(r)[1:3] for r in merged["pii_events"].collect()] == [(2, "SSN")]


def test_merge_writes_only_touched_days(spark, sf0001, odd, scratch):
    """The merged events equal a star of both logs, but for the ids of dimensions."""
    for folder in (sf0001, odd):
        store = StarStore(spark, f"{scratch}/{os.path.basename(folder)}")
        log = normalize.log_scan(spark, folder).cache()
        normalize.build_star_into(spark, log, store)
        first = store.current_version()
        before = {r.event_id: r for r in store.read()["audit_events"].collect()}
        top = max(before)
        # Two events of the log again, one of them on another day, and one new event of a new user.
        again = log.where(F.col("id").isin(top, min(before))).withColumns({
            "timestamp": F.when(F.col("id") == top, F.lit("2026-12-24 10:00:00").cast("timestamp_ntz")).otherwise(F.col("timestamp")),
            "pii_detected": F.lit("SSN, Email")})
        new = again.unionByName(again.where(F.col("id") == top).withColumns({
            "id": F.col("id") + 1, "user_id": F.lit("~new"), "department": F.lit("~new")})).cache()
        for _ in range(2):                       # merging the same rows again changes nothing
            version = normalize.merge_into_store(spark, store, new)
            star = store.read()
            names = lambda s: s["audit_events"].join(s["users"].select("user_id", "username"), "user_id").join(
                s["departments"].select("department_id", "department_name"), "department_id").drop("user_id", "department_id")
            both = build_star(log.join(new, "id", "left_anti").unionByName(new))
            assert sorted(map(tuple, names(star).collect())) == sorted(map(tuple, names(both).collect()))
            labels = lambda s: sorted(tuple(r)[1:3] for r in s["pii_events"].collect())
            assert labels(star) == labels(both)
            after = {r.event_id: r for r in star["audit_events"].collect()}
            assert all(after[i] == before[i] for i in before if i not in (top, min(before)))
            written = [n for n in os.listdir(store.table_path(version, "audit_events")) if n.startswith("event_date=")]
            assert 2 <= len(written) <= 3 and first in store.event_days(version).values()
