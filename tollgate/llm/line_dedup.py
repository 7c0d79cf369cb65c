"""Remove lines that repeat, or nearly repeat, an earlier line of the corpus.

Equal lines are found by a 64-bit hash.  Lines are similar if they differ in few words, of which a longer
line may change more, or in one character of a short line.  These are found by an edit join: a line is cut
into one more segment than edits are allowed, so at least one segment of it occurs unchanged in the other
line, close to the same place.  Every line therefore offers its own segments and looks up the parts that
could be segments of a line up to that many words or characters shorter.  Keys that no other line has are
dropped, and the pairs that remain are verified with a banded bit-parallel edit distance.

Everything is built-in Spark SQL.  Only hashes are shuffled for the search; texts follow for the lines of
pairs alone.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.session import fresh_dir

EXACT_CHARS = 8                  # shorter lines are numbers, brackets, "Yes." and the like, and always stay
MIN_CHARS = 20                   # from here on, similar lines count as repeats too
CHANGED_WORDS = {4: 1, 20: 2, 200: 3}      # from so many words on, so many may differ
SPELLED_WORDS = 20               # in lines of fewer words, one character may differ instead
# Scripts without spaces: each of their characters counts as a word.
_UNSPACED = "".join(rf"\p{{Is{script}}}" for script in "Han Hiragana Katakana Thai Lao Khmer Myanmar".split())
WORD = rf"[{_UNSPACED}]|[^\s{_UNSPACED}]+"
# White space but for the space, and ranges that hold all of these scripts.  Other texts are split at spaces,
# which is faster.
_UNUSUAL = r"[\t-\r\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{19E0}-\x{19FF}\x{2E80}-\x{10FFFF}]"
_LINES_IN_TEXT = 10**10          # more than a text can have


def edit_distance(shorter: Column, longer: Column, most: int) -> Column:
    """Number of edits between two arrays of characters, exact up to ``most``; otherwise more.

    ``longer`` has at most ``most`` characters more.  It is padded with ``most`` line breaks on both
    sides.  Bit q of the band stands for the row ``most - q`` above the diagonal.
    """
    width = 2 * most + 1
    band = F.lit((1 << width) - 1).cast("long")
    bit = lambda q: F.lit(1 << q).cast("long")
    state = lambda column, up, down, edits: F.struct(
        column.cast("int").alias("column"), up.cast("long").alias("up"),
        down.cast("long").alias("down"), edits.cast("int").alias("edits"))

    def step(s: Column, char: Column) -> Column:
        # Vertical differences of +1 and -1, moved down by one row with the band.
        up = F.shiftright(s["up"], 1).bitwiseOR(bit(width - 1))
        down = F.shiftright(s["down"], 1)
        same = reduce(add, (F.when(F.element_at(longer, s["column"] + q) == char, bit(q))
                             .otherwise(F.lit(0).cast("long")) for q in range(width)))
        free = lambda same: ((same.bitwiseAND(up) + up).bitwiseXOR(up).bitwiseOR(same).bitwiseOR(down)
                             .bitwiseAND(band))
        # The same for horizontal differences, moved up by one row; above the band it is +1.
        right = lambda free: F.shiftleft(down.bitwiseOR(band - free.bitwiseOR(up).bitwiseAND(band)), 1).bitwiseOR(
            bit(0)).bitwiseAND(band)
        left = lambda free: F.shiftleft(up.bitwiseAND(free), 1).bitwiseAND(band)
        after = lambda free, right: state(
            s["column"] + 1, left(free).bitwiseOR(band - free.bitwiseOR(right)), right.bitwiseAND(free),
            s["edits"] + 1 - F.shiftright(free, most).bitwiseAND(bit(0)))
        return _let(same, lambda same: _let(free(same), lambda free: _let(right(free), lambda right: after(free, right))))

    def last(s: Column) -> Column:
        # From the diagonal down to the last character of the longer text.
        extra = F.size(longer) - 2 * most - F.size(shorter)
        rest = F.shiftleft(F.call_function("shiftleft", bit(0), extra) - 1, most + 1)
        return s["edits"] + F.bit_count(s["up"].bitwiseAND(rest)) - F.bit_count(s["down"].bitwiseAND(rest))

    start = ((1 << most) - 1) << (most + 1)
    return F.aggregate(shorter, state(F.lit(1), F.lit(start), F.lit(0), F.lit(0)), step, last)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, not again wherever ``use`` mentions it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line that is long enough, with its hash and its place in the corpus."""
    lines = docs.select("id", F.posexplode(F.split("text", "\n")).alias("at", "text"))
    place = F.col("id").cast("decimal(20,0)") * _LINES_IN_TEXT + F.col("at")
    return (lines.where(F.length("text") >= EXACT_CHARS)
                 .select(F.xxhash64("text").alias("line"), place.cast("decimal(38,0)").alias("place"),
                         "text"))


def _words(text: Column | str) -> Column:
    text = F.col(text) if isinstance(text, str) else text
    spaced = F.array_remove(F.split(text, " "), "")
    # In ASCII, only white space can be unusual, and one range is faster to look for.
    unusual = F.when(F.octet_length(text) == F.length(text), text.rlike(r"[\t-\r]")).otherwise(text.rlike(_UNUSUAL))
    return F.when(unusual, F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).otherwise(spaced)


def _outline(words: Column) -> Column:
    """A text with one character for each word, the same for equal words and seldom for others."""
    return F.array_join(F.transform(words, lambda word: F.chr(F.pmod(F.xxhash64(word), F.lit(256)))), "")


def _sketch(hashes: Column) -> Column:
    """A bit for each of 32 classes of words, set if their number is odd."""
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda bits, hash_: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(hash_, F.lit(32)).cast("int"))))


def _segments(size: Column, part: Callable[[Column, Column], Column], most: int, low: int, high: int,
              seed: int) -> Column:
    """Keys for pairs of lines within ``most`` edits whose shorter one has ``low`` to ``high`` - 1 items.

    ``part`` gives the items of a line of ``size`` items from a position on, in a given number.
    The last bit of a key is 0 if the line offers it as a segment of its own, and 1 if it only looks it up.
    The two bits before hold ``seed``.
    """
    keys = []
    for shorter_by in range(most + 1):
        length = size - shorter_by
        # Segments of about equal size; sixteenths are faster than a division.
        start = lambda i: F.shiftright(length * round(16 * i / (most + 1)), 4)
        for i in range(most + 1):
            # An edit before the segment moves it, and at most ``most`` are left for both sides.
            for shift in range(max(-i, shorter_by - (most - i)), min(i, shorter_by + most - i) + 1):
                found = part(start(i) + (shift + 1), start(i + 1) - start(i))
                key = F.shiftleft(F.xxhash64(F.lit(seed), length, F.lit(i), found), 3)
                keys.append(F.when((length >= low) & (length < high),
                                   key + (2 * seed + int(not shorter_by == shift == 0))))
    none = F.array().cast("array<long>")
    return F.when((size >= low) & (size < high + most), F.array(*keys)).otherwise(none)


def _searched(lines: DataFrame) -> DataFrame:
    """(line, of): the ``sketch`` of each line and all its ``keys``, with nulls in between."""
    # As a column of its own the hashes are computed once, and the keys are compiled, as they would not be
    # within a lambda function.
    hashed = lines.select("line", "text", F.transform(_words("text"), lambda word: F.xxhash64(word)).alias("words"))
    text, words, limits = F.col("text"), F.col("words"), [*CHANGED_WORDS, 2**31 - 9]
    by_word = (_segments(F.size(words), lambda at, n: F.slice(words, at, n), most, low, high, most)
               for (low, most), high in zip(CHANGED_WORDS.items(), limits[1:]))
    by_character = _segments(F.length(text), lambda at, n: F.substring(text, at, n), 1, 1, 2**31 - 9, 0)
    keys = F.concat(*by_word, F.when(F.size(words) <= SPELLED_WORDS, by_character)
                    .otherwise(F.array().cast("array<long>")))
    return hashed.select("line", F.struct(_sketch(words).alias("sketch"), keys.alias("keys")).alias("of"))


def _shared(lines: DataFrame) -> DataFrame:
    """(key, line, offered, sketch): the keys of lines that meet a segment which another line offers."""
    keyed = (_searched(lines.where(F.length("text") >= MIN_CHARS))
             .groupBy("line").agg(F.first("of").alias("of")))          # the same for equal lines
    # The sketch and the mark of what is offered share a number, as all entries are shuffled.
    entries = keyed.select("line", "of.sketch", F.explode("of.keys").alias("entry")).where("entry is not null").select(
        "line", F.shiftright("entry", 1).alias("key"), (F.col("sketch") * 2 + (F.col("entry") % 2 == 0).cast("int")).alias("mark"))
    all_of_key, offered = Window.partitionBy("key"), F.col("mark") % 2 == 1
    return (entries.withColumns({"least": F.min("line").over(all_of_key), "most": F.max("line").over(all_of_key),
                                 "any_offered": F.max(offered).over(all_of_key)})
            .where("least <> most and any_offered")
            .select("key", "line", offered.alias("offered"), F.shiftright("mark", 1).alias("sketch")))


def _texts_of(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """(line, text) of the lines in ``wanted``, which has one row per line.

    A bitmap of their hashes, of 65536 rows at most, first leaves out nearly all others.  A semi join would
    be moved below it, and then shuffle every text.
    """
    bucket = lambda line: F.shiftrightunsigned(line, 48)
    bit = lambda line: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(line, F.lit(64)).cast("int"))
    bitmap = wanted.groupBy(bucket("line").alias("bucket")).agg(F.bit_or(bit("line")).alias("bits"))
    likely = (lines.withColumn("bucket", bucket("line")).join(F.broadcast(bitmap), "bucket")
              .where(F.col("bits").bitwiseAND(bit("line")) != 0))
    return (likely.select("line", "text").join(wanted, "line")
            .groupBy("line").agg(F.first("text").alias("text")))


def _within(x: Column, y: Column, most: int) -> Column:
    """Whether two lines, with ``words`` and their ``outline``, are at most ``most`` changed words apart.

    Outlines are never further apart than the words, and far faster to compare.
    """
    ordered, padding = F.size(x["words"]) <= F.size(y["words"]), F.array_repeat(F.lit("\n"), most)
    longer = F.concat(padding, F.when(ordered, y["words"]).otherwise(x["words"]), padding)
    near = _let(F.struct(F.when(ordered, x["words"]).otherwise(y["words"]).alias("shorter"), longer.alias("longer")),
                lambda both: edit_distance(both["shorter"], both["longer"], most) <= most)
    return F.when(F.levenshtein(x["outline"], y["outline"], most) >= 0, near).otherwise(False)


def _similar(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the pairs (line, other) whose texts are similar."""
    folder = fresh_dir(lines.sparkSession, "line-pairs")
    pairs.select("line", "other").distinct().write.parquet(folder)
    pairs = lines.sparkSession.read.parquet(folder)
    texts = _texts_of(lines, pairs.select(F.explode(F.array("line", "other")).alias("line")).distinct())
    texts = texts.withColumn("words", _words("text")).select(
        "line", F.struct("text", "words", _outline(F.col("words")).alias("outline")).alias("of"))
    both = (pairs.join(texts.withColumnRenamed("of", "x"), "line")
                 .join(texts.select(F.col("line").alias("other"), F.col("of").alias("y")), "other"))
    fewer = F.least(F.size("x.words"), F.size("y.words"))
    few_words = F.lit(False)
    for low, most in CHANGED_WORDS.items():
        few_words = F.when(fewer >= low, _within(F.col("x"), F.col("y"), most)).otherwise(few_words)
    few_characters = (fewer < SPELLED_WORDS) & (F.levenshtein("x.text", "y.text", 1) >= 0)
    return both.where(few_characters | few_words).select("line", "other")


def similar_to_earlier(lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """Hashes of the lines that are similar to an earlier one.

    That is, within as many changed words as CHANGED_WORDS allows for the shorter one or, if that has fewer
    than SPELLED_WORDS, within one changed character.  ``lines`` has line (a hash) and text, ``firsts`` line
    and place, with one row per line.

    Lines are compared with the first line of each key before all others.  So of many near copies almost
    every one is found at once, and only what is left is compared with all earlier lines.
    """
    spark = lines.sparkSession
    folder = fresh_dir(spark, "similar-lines")
    _shared(lines).join(firsts, "line").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    other = shared.select("key", F.struct("place", "line", "offered", "sketch").alias("by"))
    # A changed word changes two bits of a sketch at most.  Seed 0 is a changed character: with a space three.
    words = F.pmod("key", F.lit(4))
    near = F.bit_count(F.col("sketch").bitwiseXOR(F.col("by.sketch"))) <= F.when(words == 0, 3).otherwise(2 * words)
    earlier = (F.col("by.place") < F.col("place")) & (F.col("offered") | F.col("by.offered")) & near
    compared = lambda later, others: _similar(
        lines, later.join(others, "key").where(earlier).select("line", F.col("by.line").alias("other")))

    heads = other.where("by.offered").groupBy("key").agg(F.min("by").alias("by"))
    compared(shared, heads).select("line").distinct().write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    rest = shared.join(found, "line", "left_anti")
    return found.union(compared(rest, other).select("line").distinct())


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          counts_col: str = "lines") -> DataFrame:
    """Keep of equal or similar lines only the first, in the order of ids and lines.

    All columns of ``docs`` stay, ``text_col`` without the removed lines.  ``counts_col``, which ``docs``
    must not have, is added with ``n`` and ``removed``, the numbers of lines.  A line goes if any earlier
    line is similar, even one that goes itself.  Lines shorter than 8 characters stay, those shorter than 20
    go only if they are equal, and null texts stay null.  Ids are unique integers.
    """
    spark = docs.sparkSession
    lines = _lines(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    folder = fresh_dir(spark, "lines")
    lines.groupBy("line").agg(F.min("place").alias("place")).write.parquet(folder)
    firsts = spark.read.parquet(folder)
    kept = (firsts.join(similar_to_earlier(lines, firsts), "line", "left_anti")
            .select(F.floor(F.col("place") / _LINES_IN_TEXT).cast("long").alias("id"),
                    F.pmod("place", F.lit(_LINES_IN_TEXT)).cast("int").alias("at"))
            .groupBy("id").agg(F.collect_list("at").alias("kept")))
    # In a struct, no column of docs can clash with those made here.
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), F.col(id_col).alias("id"))
    old = F.split(F.col("doc")[text_col], "\n")
    new = F.filter(old, lambda line, at: (F.length(line) < EXACT_CHARS)
                   | F.coalesce(F.array_contains("kept", at), F.lit(False)))
    left = whole.join(kept, "id", "left").select("doc", old.alias("old"), new.alias("new"))
    size = lambda column: F.coalesce(F.size(column), F.lit(0))
    return left.select(
        *(F.array_join("new", "\n").alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns),
        F.struct(size("old").alias("n"), (size("old") - size("new")).alias("removed")).alias(counts_col))
