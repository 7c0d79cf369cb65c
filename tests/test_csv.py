"""CSV load by header name and CSV export round trips."""

import pytest
from pyspark.sql import functions as F

from tollgate.plans import quality
from tollgate.sources.csv import MissingColumnError, export_csv, load_csv, read_export
from tollgate.sources.schemas import STAFF_FEED


def write(path, text):
    import os
    os.makedirs(path, exist_ok=True)
    with open(f"{path}/part-0.csv", "w", encoding="utf-8") as f:
        f.write(text)


def test_load_by_header_name(spark, scratch):
    # Made-up export: columns reordered, an extra column, quotes, a line break and empty text.
    write(f"{scratch}/in", 'role,extra,username,user_id,department_id\n'
                           '"Ana, ""lead""",x,"multi\nline",7,3\n'
                           ',y,plain,8,\n')
    got = [tuple(r) for r in load_csv(spark, f"{scratch}/in", STAFF_FEED).orderBy("user_id").collect()]
    assert got == [(7, "multi\nline", 3, 'Ana, "lead"'), (8, "plain", None, "")]


def test_missing_column_is_named(spark, scratch):
    write(f"{scratch}/in", "user_id,username\n1,a\n")
    with pytest.raises(MissingColumnError, match="department_id"):
        load_csv(spark, f"{scratch}/in", STAFF_FEED)


def test_export_round_trip(spark, scratch):
    df = spark.createDataFrame([(1, "a,b", 2, None), (2, 'q"uote', 3, "Analyst"), (3, " pad ", 4, "x\ny")],
                               STAFF_FEED)
    export_csv(df, f"{scratch}/out", ["user_id", "username", "department_id", "role"])
    export_csv(df.limit(1), f"{scratch}/out", ["user_id", "username", "department_id", "role"])
    back = read_export(spark, f"{scratch}/out")
    assert back.columns == ["user_id", "username", "department_id", "role"]
    assert [tuple(r) for r in back.collect()] == [("1", "a,b", "2", None)]
    export_csv(df, f"{scratch}/out", ["user_id", "username", "department_id", "role"])
    got = sorted(tuple(r) for r in read_export(spark, f"{scratch}/out").collect())
    assert got == [("1", "a,b", "2", None), ("2", 'q"uote', "3", "Analyst"), ("3", " pad ", "4", "x\ny")]


def test_staff_export_matches_feed(spark, odd, scratch):
    got = quality.csv_export(spark, odd, f"{scratch}/staff")
    feed = spark.read.parquet(f"{odd}/staff_feed.parquet").select(
        *[F.col(c).cast("string").alias(c) for c in ["user_id", "username", "department_id", "role"]])
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, feed.collect()), key=str)


def test_each_file_has_a_header_of_its_own(spark, scratch):
    write(f"{scratch}/in", "user_id,username,department_id,role\n1,a,2,user_id\n")
    for i, text in enumerate(["username,user_id,note,department_id,role\nb,3,n,4,y\n", "role,username,department_id,user_id\n",
                              '"role","username","department_id","user_id"\n,"c\nd",5,6\n'], 1):
        with open(f"{scratch}/in/part-{i}.csv", "w", encoding="utf-8") as f:
            f.write(text)
    got = sorted(tuple(r) for r in load_csv(spark, f"{scratch}/in", STAFF_FEED).collect())
    assert got == [(1, "a", 2, "user_id"), (3, "b", 4, "y"), (6, "c\nd", 5, "")]
    with open(f"{scratch}/in/part-9.csv", "w", encoding="utf-8") as f:
        f.write("username,user_id,role\nb,3,y\n")
    with pytest.raises(MissingColumnError, match="department_id"):
        load_csv(spark, f"{scratch}/in", STAFF_FEED)
