"""Line deduplication against comparing all pairs of lines."""

import random

import pytest
from pyspark.sql import functions as F

from tollgate.llm import line_dedup
from tollgate.llm.line_dedup import _searched, _texts_of, remove_repeated_lines, similar_to_earlier


def distance(x, y):
    row = list(range(len(y) + 1))
    for i, a in enumerate(x, 1):
        before, row[0] = row[0], i
        for j, b in enumerate(y, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (a != b))
    return row[-1]


def similar(x, y):
    a, b = x.split(), y.split()
    fewer = min(len(a), len(b))
    allowed = (fewer >= 4) + (fewer >= 20) + (fewer >= 200)
    return (abs(len(a) - len(b)) <= allowed and distance(a, b) <= allowed
            or fewer < 20 and abs(len(x) - len(y)) <= 1 and distance(x, y) <= 1)


def made_up_lines(seed, n):
    """Lines of which many differ in a few words or characters."""
    draw = random.Random(seed)
    words = [f"word{i}" for i in range(60)]
    lines = {"internationalization overview", "internationalization overvieW"}
    while len(lines) < n:
        line = draw.choices(words, k=draw.choice([2, 3, 4, 5, 18, 19, 20, 21, 22, 40]))
        for _ in range(3):
            lines.add(" ".join(line))
            for _ in range(draw.randrange(3)):
                at = draw.randrange(len(line))
                line[at:at + draw.randrange(2)] = draw.choices(words, k=draw.randrange(2))
                line = line or ["word"]
            if draw.random() < 0.3:
                line[-1] = line[-1][:-1] or "x"
    return sorted(x for x in lines if len(x) >= 20)


@pytest.mark.parametrize("seed", [1, 2])
def test_lines_found_equal_those_of_all_pairs(spark, seed):
    lines = made_up_lines(seed, 500)
    random.Random(seed).shuffle(lines)
    rows = spark.createDataFrame(list(enumerate(lines)), "place long, text string").withColumn("line", F.xxhash64("text")).cache()
    text = {r.line: r.text for r in rows.collect()}
    got = sorted(text[r.line] for r in similar_to_earlier(rows.select("line", "text"), rows.select("line", "place")).collect())
    assert got == sorted(y for i, y in enumerate(lines) if any(similar(x, y) for x in lines[:i]))
    assert len(got) > 100


def test_many_near_copies(spark):
    """Two thousand lines that are all similar, one of them to a single other line only."""
    words = "the quick brown fox jumps over the lazy dog again".split()
    lines = [" ".join([*words[:i % 10], f"w{i}", *words[i % 10 + 1:]]) for i in range(2000)]
    docs = [(i, line) for i, line in enumerate([" ".join(words), *lines, lines[-1].replace("quick", "slow")])]
    rows = remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).where("text <> ''").collect()
    assert [r.doc_id for r in rows] == [0]


def test_columns_that_clash_and_short_lines(spark):
    rows = [(2, "All rights reserved\nYes.\nAll rights reserved.", 5, "x"), (1, "All rights reserved\nYes.", 6, "y"), (3, None, 7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id int, `doc.kept` string")
    got = {r[0]: tuple(r)[1:] for r in remove_repeated_lines(docs).collect()}
    assert got == {1: (rows[1][1], 6, "y", (2, 0)), 2: ("Yes.\nAll rights reserved.", 5, "x", (3, 1)), 3: (None, 7, None, (0, 0))}
    assert remove_repeated_lines(docs.where("id > 9")).count() == 0


def test_texts_are_left_out_before_they_are_shuffled(spark, capsys):
    lines = spark.createDataFrame([(i, f"line {i}") for i in range(500)], "line long, text string")
    found = _texts_of(lines, spark.createDataFrame([(3,), (7,)], "line long"))
    found.explain()
    plan = capsys.readouterr().out               # what runs first stands last
    assert 0 < plan.index("SortMergeJoin") < plan.index("BroadcastHashJoin")
    assert sorted(map(tuple, found.collect())) == [(3, "line 3"), (7, "line 7")]


def test_keys_are_compiled(spark, capsys):
    """What a lambda function holds is interpreted for each line, so the many keys stay outside."""
    _searched(spark.createDataFrame([(1, "a b c d")], "line long, text string")).explain()
    keys, words = capsys.readouterr().out.split("transform(", 1)
    assert keys.count("slice(") > 10 and "slice(" not in words


def test_steps_of_the_distance_are_computed_once(spark, capsys):
    """Each step looks at as many characters as the band is wide, and not again wherever that is used."""
    texts = spark.createDataFrame([(["a", "b"], ["\n", "\n", "a", "c", "\n", "\n"])], "x array<string>, y array<string>")
    texts.select(line_dedup.edit_distance(F.col("x"), F.col("y"), 2).alias("edits")).explain()
    assert capsys.readouterr().out.count("element_at(y") == 5


def test_different_words_of_equal_outline(spark, monkeypatch):
    """Outlines only leave pairs out; the words decide."""
    monkeypatch.setattr(line_dedup, "_outline", lambda words: F.repeat(F.lit("x"), F.size(words)))
    docs = [(1, "the first line has these seven words"), (2, "the first line has those seven words"),
            (3, "the first line has seven these words")]
    rows = remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).where("text <> ''").collect()
    assert sorted(r.doc_id for r in rows) == [1, 3]
