"""The filter audit against applying the filters one after another in every order."""

import re
from collections import Counter
from itertools import permutations

from tollgate.llm.filter_audit import audit

DOCS = "doc_id long, text string, source string, lang string, bits int"
LABELS = "doc_id long, quality int, toxic int, part string"


def failures(docs):
    out, seen = {}, set()
    for doc_id, text, *_ in sorted(docs):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": text in seen}
        seen.add(text)
        out[doc_id] = {name for name, failed in fails.items() if failed}
    return out


def brute_force(docs, labels):
    fails, marks = failures(docs), {i: (quality, toxic) for i, quality, toxic, _ in labels}
    rows, removed = {}, Counter()
    for part in {d[2] or "" for d in docs}:
        members = [d[0] for d in docs if (d[2] or "") == part]
        for order in permutations("ABCDE"):
            left = set(members)
            for step, name in enumerate(order, 1):
                bad = {i for i in members if name in fails[i]}
                gone = bad & left
                removed[part, name] += len(gone)
                left -= gone
                rows[part, "".join(order), step] = [
                    len(left), len(gone), len(bad - gone), sum(fails[i] == {name} for i in members),
                    sum(marks.get(i, (0, 0))[0] == 1 for i in gone),
                    sum(marks.get(i, (0, 0))[1] == 1 for i in gone)]
    return {k: (*v, removed[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


def run(spark, docs, labels):
    rows = audit(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)).collect()
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in rows}
    assert len(got) == len(rows)
    return got


def test_every_order(spark):
    long = " ".join(f"word{i}" for i in range(250))
    texts = [long, long, long + " #", "SHOUT " * 300, "calm " * 300, long.upper(), "", None, "a|b", " x", long + "\n",
             "calm " * 300, "x" * 5000, "*"]
    docs = [(i * 7, text, source, "en", 1) for i, (text, source) in
            enumerate((t, s) for s in ("web", None, "", "books") for t in texts)]
    labels = [(i * 7, i % 3 == 0, i % 5 == 0, "x") for i in range(0, 60, 2)] + [(5, 1, 1, "x")]
    labels = [(i, int(q), None if i == 0 else int(t), p) for i, q, t, p in labels]
    assert run(spark, docs, labels) == brute_force(docs, labels)


def test_empty_tables(spark):
    assert run(spark, [], [(1, 1, 1, "x")]) == {}
    one = run(spark, [(1, None, None, None, None)], [])
    assert len(one) == 600 and one["", "ABCDE", 1] == (0, 1, 0, 1, 0, 0, 120)
