"""Corpus operators against plain versions, round trips and known rows, odd ones included."""

import hashlib
import math
import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tollgate.llm import (boosting, byte_bpe, fingerprints, html_extraction, joins, line_dedup,
                          mixing, near_duplicates, quality, top_k, toxicity, warc)
from tollgate.operators import components
from tollgate.session import fresh_dir

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron".split()


def _text(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


# --- byte-level BPE ---

@pytest.fixture(scope="module")
def codec():
    return byte_bpe.ByteBpe.from_file(byte_bpe.vocabulary_path("byte_bpe_multi_50k.tiktoken"))


def test_bpe_ids_equal_those_of_the_reference_tokenizer(codec):
    import tiktoken
    pattern = codec.pattern.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S")
    known = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=codec.ranks, special_tokens={})
    for text in ["", " ", "it's 12½ ３", "a\x1cb \x85  c​", "<|endoftext|>", "ab" * 9000, "é́\U0001F600" * 40,
                 "x" * 5000 + "  \n\n y "]:
        ids = codec.encode(text)
        assert ids.tolist() == known.encode_ordinary(text)
        assert codec.decode(ids.tolist()) == text.encode()


def test_pieces_merged_together_equal_those_merged_alone(codec):
    rng = random.Random(7)
    pieces = ["".join(rng.choices(letters, k=rng.randint(1, 64 // len(letters[-1].encode()))))
              for letters in ["ab", "etaoinshrdlu", "aéß", "的一是不", "xyz\U0001F600"] for _ in range(400)]
    codec = byte_bpe.ByteBpe(codec.ranks)
    want = [byte_bpe.merge_piece(piece.encode(), codec.ranks) for piece in pieces]
    codec.TOGETHER = 5000
    codec._pieces.LIMIT = 300        # pieces are forgotten and met again
    assert [codec.decode(ids) for ids in codec.encode_all(pieces)] == [piece.encode() for piece in pieces]
    assert [ids.tolist() for ids in codec.encode_all(pieces)] == want


def test_bpe_columns_take_nulls_and_empty_tables(spark, codec):
    encode, decode = byte_bpe.encoder(spark, codec), byte_bpe.decoder(spark, codec)
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "naïve test")], "id int, text string")
    made = rows.withColumn("ids", encode("text")).withColumn("back", decode("ids"))
    assert {r.id: bytes(r.back) for r in made.collect()} == {1: b"", 2: b"", 3: "naïve test".encode()}
    assert made.where("id > 9").count() == 0


def test_token_ids_are_made_in_slices():
    """However many rows a batch has, only a few are changed at a time, in order, and none is left out."""
    batches, sizes = [pa.array(range(n)) for n in (0, 1, 3 * byte_bpe.SLICE_ROWS + 1)], []

    def change(rows):
        sizes.append(len(rows))
        return rows

    changed = [x for rows in byte_bpe.in_slices(change, iter(batches)) for x in rows.to_pylist()]
    assert changed == [0, *range(3 * byte_bpe.SLICE_ROWS + 1)]
    assert max(sizes) == byte_bpe.SLICE_ROWS


# --- web archives ---

def test_archives_keep_payloads_that_hold_records(spark):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    big = "y" * 1500
    pages = {1: None, 2: inner * 3, 3: big, 4: big, 5: "é\r\n\r\n", 6: "WARC/1.1\r\n" + inner, 7: big}
    folder = fresh_dir(spark, "test-warc")
    warc.write_archives(spark.createDataFrame(
        [(i, None if i == 1 else f"http://x/{i} a", html) for i, html in pages.items()],
        "page_id long, url string, html string"), folder)
    read = {r.record_id: r for r in warc.read_archives(spark, folder).collect()}
    assert len(read) == len(pages)
    for i, html in pages.items():
        record, payload = read[f"<urn:page:{i}>"], (html or "").encode()
        assert record.payload_bytes == len(payload)
        assert record.payload_digest == "sha1:" + hashlib.sha1(payload).hexdigest()
        if i in (3, 4):
            assert (record.record_type, record.refers_to) == ("revisit", "<urn:page:7>")
        else:
            assert record.record_type == "response" and bytes(record.payload) == payload


def test_archives_keep_pages_with_very_long_addresses(spark):
    # Made-up addresses: the longest has a header that ends in another byte range than it begins.
    urls = {1: "http://x/1", 2: "data:," + "a" * 70_000, 3: "http://x/3",
            4: "data:," + "b" * (warc.RANGE_BYTES + 100_000), 5: "http://x/5"}
    folder = fresh_dir(spark, "test-warc")
    warc.write_archives(spark.createDataFrame(
        [(i, url, f"page {i}\r\n" + "WARC/1.1\r\n" * 1000) for i, url in urls.items()],
        "page_id long, url string, html string").coalesce(1), folder)
    read = {r.record_id: r.target_uri for r in warc.read_archives(spark, folder).collect()}
    assert read == {f"<urn:page:{i}>": url for i, url in urls.items()}


def test_only_records_on_the_chain_from_the_start_are_reached():
    offsets, successors = np.array([0, 40, 55, 100, 130]), np.array([100, 55, 130, 160, 999])
    assert warc.reachable(offsets, successors).tolist() == [True, False, False, True, False]
    assert warc.reachable(np.array([5]), np.array([9])).tolist() == [False]


# --- fingerprints ---

def test_fingerprints_tell_equal_similar_and_other_texts():
    a, b = _text(1, 3000), _text(2, 3000)
    half = a[:len(a) // 2] + b[len(b) // 2:]
    texts = pa.array([a, a, half, b, None, "", "short", "ß" * 20])
    made = fingerprints.fingerprint.func(texts)
    assert made[0] == made[1] and made[4] == made[5] and len(set(made.to_pylist())) == 6
    near = fingerprints.likeness.func(pa.array([made[0]] * 3), pa.array([made[1], made[2], made[3]]))
    same, part, other = near.to_pylist()
    assert same == 1 and 0.15 < part < 0.6 and other < part / 2


def test_common_start_counts_equal_bytes():
    pairs = [("abcdef", "abcxef"), ("", "a"), ("same", "same"), ("é", "è"), (None, None)]
    found = fingerprints.common_start.func(*(pa.array(x, pa.string()) for x in zip(*pairs)))
    assert found.to_pylist() == [3, 0, 4, 1, 0]


# --- nearest vectors ---

def test_top_k_equals_brute_force_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, np.round(rng.normal(size=6), 1).tolist()) for i in range(300)]
    rows += [(300 + i, rows[i][1]) for i in range(50)]
    odd = [(900, None), (901, [1.0, None]), (902, [math.nan] * 6), (903, [math.inf] * 6)]
    vectors = top_k.quantize(spark.createDataFrame(rows + odd, "id long, v array<double>"), "id", "v")
    got = {tuple(r) for r in top_k.top_k(vectors, vectors.where("id % 50 = 0"), 5).collect()}
    ids, values = np.array([i for i, _ in rows]), np.floor(np.array([v for _, v in rows]) * 256)
    want = set()
    for i, value in zip(ids, values):
        if i % 50 == 0:
            scores = values @ value
            order = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:5]
            want |= {(int(i), r + 1, int(ids[j]), int(scores[j])) for r, j in enumerate(order)}
    assert got == want
    assert top_k.top_k(vectors.where("id < 0"), vectors.where("id < 0"), 5).count() == 0


def test_top_k_of_many_queries_groups_and_copies(spark):
    """More queries than a block holds, several groups, many copies of a vector, and values beyond 16 bits."""
    rng = np.random.default_rng(5)
    values = np.floor(rng.normal(size=(5000, 24)) * 60).astype(int)
    values[1000:2500] = values[7]
    values[4000] *= 10_000_000
    vectors = spark.createDataFrame(list(enumerate(values.tolist())), "id long, values array<long>")
    got = sorted(tuple(r) for r in top_k.top_k(vectors, vectors.where("id % 4 = 0"), 3).collect())
    want = []
    for i in range(0, 5000, 4):
        scores = values @ values[i]
        order = [j for j in np.lexsort((range(5000), -scores))[:4] if j != i][:3]
        want += [(i, r + 1, int(j), int(scores[j])) for r, j in enumerate(order)]
    assert got == want


def test_top_k_repeats_queries_not_vectors(spark):
    vectors = spark.range(3000).select("id", F.array("id").alias("values"))
    dealt = top_k.deal(vectors, vectors.where("id % 2 = 0"), 4)
    sizes = {r.asked: r.n for r in dealt.groupBy("asked").agg((F.sum(F.length("ids")) / 8).alias("n")).collect()}
    assert sizes == {False: 3000, True: 4 * 1500}


# --- mixing ---

def test_mix_meets_targets_and_caps_small_sources(spark):
    docs = [(i, "a b  c\td " * (i % 7), ["big", "big", "big", "mid", None][i % 5], "x") for i in range(400)]
    docs += [(1000, "one two three", "tiny", "x"), (1001, None, "tiny", "x"), (1002, "", "empty", "x")]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, size string")
    rows = mixing.plan_mix(table).collect()
    assert len(rows) == len(docs) and all(r.taken <= 3 * r.size for r in rows)
    total = sum(r.size for r in rows)
    by_source = {r.source: r for r in rows}
    for source, row in by_source.items():
        assert abs(sum(r.taken for r in rows if r.source == source) - row.target) <= 1
    assert by_source["tiny"].target == 9 and by_source["empty"].target == 0
    assert sum(r.target for r in by_source.values()) == pytest.approx(total)
    assert sorted(map(tuple, mixing.plan_mix(table).collect()), key=str) == sorted(map(tuple, rows), key=str)
    mixed = mixing.mix(table)
    assert mixed.columns == table.columns
    assert mixed.agg(F.sum(F.regexp_count("text", F.lit(mixing.WORD)))).first()[0] == sum(r.taken for r in rows)


# --- near-duplicates and components ---

def test_near_duplicate_groups_equal_brute_force(spark):
    base = [_text(seed, 150).split() for seed in range(12)]
    docs = {}
    for i in range(240):
        words, rng = list(base[i % 12]), random.Random(i)
        for _ in range(rng.choice([0, 0, 1, 2, 4, 8])):
            words[rng.randrange(len(words))] = f"w{rng.random()}"
        docs[i] = " ".join(words)
    docs |= {500: None, 501: "", 502: " \n", 503: "Few words", 504: "few\tWORDS", 505: "other words"}
    sets = {}
    for i, text in docs.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in docs}
    for i in docs:
        for j in docs:
            common = len(sets[i] & sets[j])
            if i < j and common and 100 * common >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    table = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in near_duplicates.near_duplicate_groups(table).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in docs}


def test_lookup_is_repeated_only_where_its_key_has_rows(spark):
    rows = spark.createDataFrame([(i, i if i < 50 else 99) for i in range(900)], "id long, key long")
    lookup = rows.groupBy("key").agg(F.count("id").alias("n"), F.collect_set(joins.salt("id")).alias("salts"))
    join = lambda how: joins.salted_join(rows, lookup, ["key"], "id", how, only="salts")
    assert {(r.id, r.key, r.n) for r in join("left").collect()} == {
        (i, i if i < 50 else 99, 1 if i < 50 else 850) for i in range(900)}
    assert join("right").count() == 900          # no copy of the lookup is without rows


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.id: r.component for r in found} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


# --- lines ---

@pytest.mark.parametrize("most", [1, 2, 3])
def test_edit_distance_equals_the_built_in_one(spark, most):
    rng, rows = random.Random(most), []
    while len(rows) < 400:
        a = [rng.choice("abc") for _ in range(rng.randint(1, 25))]
        b = list(a)
        for _ in range(rng.randint(0, 4)):
            at = rng.randrange(len(b) + 1)
            b[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "b"])
        a, b = sorted(("".join(a), "".join(b)), key=len)
        if a and len(b) - len(a) <= most:
            rows.append((a, b))
    pad = F.lit("\n" * most)
    made = spark.createDataFrame(rows, "a string, b string").select(
        "*", F.split("a", "").alias("x"), F.split(F.concat(pad, "b", pad), "").alias("y"))
    made = made.select(line_dedup.edit_distance(F.col("x"), F.col("y"), most).alias("got"),
                       F.levenshtein("a", "b").alias("want"))
    assert all(min(r.got, most + 1) == min(r.want, most + 1) for r in made.collect())


def test_only_the_first_of_similar_lines_stays(spark):
    line, other = "A line that is long enough to count", "Something else entirely, and long"
    docs = [(1, f"{line}\nshort\n{other}"), (2, f"short\n{line}!\nNew words in the second text"),
            (3, line[1:]), (4, None), (5, ""), (6, f"{other}\n{other}")]
    got = {r.doc_id: (r.text, r.lines.removed) for r in line_dedup.remove_repeated_lines(
        spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {1: (docs[0][1], 0), 2: ("short\nNew words in the second text", 1), 3: ("", 1),
                   4: (None, 0), 5: ("", 0), 6: ("", 2)}


def test_lines_with_changed_words_are_similar(spark):
    words = _text(5, 300).split()
    changed = lambda n, *at: " ".join("other" if i in at else word for i, word in enumerate(words[:n]))
    chinese = "这是一个足够长的句子用来检查没有空格的文字是否也能比较"
    kept = [changed(8), changed(8, 2, 5), changed(30), changed(30, 1, 9, 17), changed(250), chinese,
            "Internationalization overview", "Internationalization glossary"]
    gone = [changed(8, 0), changed(8, 7), changed(7), changed(30, 3, 20), changed(29, 12),
            changed(250, 5, 100, 240), chinese.replace("句子", "文章")]
    docs = [(1, "\n".join(kept)), (2, "\n".join(gone))]
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(
        spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {1: docs[0][1], 2: ""}


# --- classifiers ---

def test_boosted_trees_learn_an_interaction():
    rows = np.random.default_rng(0).random((3000, 4))
    labels = ((rows[:, 1] > 0.5) ^ (rows[:, 3] > 0.3)).astype(float)
    trees = boosting.fit(rows[:2000], labels[:2000])
    assert ((trees.predict(rows[2000:]) > 0) == labels[2000:]).mean() > 0.95


def test_extraction_keeps_the_article_alone():
    # Pages made up for the test.
    page = ('<html><head><title>No</title></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav>'
            '<div id="content"><h1>A &amp; B</h1><p>First  para<b>graph</b>, with words.<br>Next line.'
            '<p>Second one, a little longer than that.</div><div class="comments"><p>I like it, thanks.</p>'
            '</div><script>var p = "</p>";</script><footer>&copy; me</footer></body></html>')
    texts = [page, None, "", "just text", "<div>" * 3000 + "deep"]
    got = list(html_extraction.main_texts([html_extraction.parse(t) for t in texts],
                                          html_extraction.fit_extractor()))
    assert got[:4] == ["A & B First paragraph, with words. Next line. Second one, a little longer than "
                       "that.", "", "", "just text"]


@pytest.mark.parametrize("start", ["<body>", "", "<body><noscript><img></noscript>"])
def test_extraction_reads_pages_whose_head_has_no_end_tag(start):
    # Pages made up for the test.
    page = ('<html><head><meta charset="utf-8"><title>No</title><noscript><img src="/">No</noscript>'
            f'<style>p {{}}</style>{start}<div id="content"><h1>Title</h1><p>First paragraph, with words.'
            '<p>Second one, a little longer than that.</div></html>')
    got = html_extraction.main_texts([html_extraction.parse(page)], html_extraction.fit_extractor())
    assert list(got) == ["Title First paragraph, with words. Second one, a little longer than that."]


def test_text_right_after_an_open_head_is_read():
    pages = ["<head><title>No</title>\n Some text", "<head><title>No</title><b>Some</b> text"]
    got = html_extraction.main_texts([html_extraction.parse(page) for page in pages],
                                     html_extraction.fit_extractor())
    assert list(got) == ["Some text"] * 2


@pytest.mark.parametrize("markup, text", [
    ("H<big>ello</big> there", "Hello there"), ("super<wbr>cali", "supercali"), ("sm<img src='/'>ile", "smile"),
    ("<strike>a</strike><nobr>b</nobr><x-mark>c</x-mark>", "abc"), ("in<script>var x</script>side", "inside"),
    ("one<br>two", "one two"), ("<video>Can't play</video>Words", "Words")])
def test_extraction_keeps_text_in_any_inline_markup(markup, text):
    page = f"<body><article><h1>Title</h1><p>{markup} and more words, as it was.</p></article></body>"
    got = html_extraction.main_texts([html_extraction.parse(page)], html_extraction.fit_extractor())
    assert list(got) == [f"Title {text} and more words, as it was."]


@pytest.mark.parametrize("page", ["<center>" * 50_000, "<div>" + "</center>" * 50_000,
                                  "<ul><li><ul>" + "<center>" * 25_000 + "<li></li>" * 25_000])
def test_very_many_open_or_stray_tags_take_linear_time(page):
    start = time.process_time()
    html_extraction.parse(page)
    assert time.process_time() - start < 10      # the square of the tags would take minutes


def test_extraction_keeps_formulas():
    # A page made up for the test.
    page = ('<html><body><article><h1>Title</h1><p>It follows that <math><semantics><mrow><mi>x</mi><mo>='
            '</mo><mfrac><mn>1</mn><mn>2</mn></mfrac></mrow><annotation>x=\\frac12</annotation></semantics>'
            '</math> holds, as was shown before.</p></article></body></html>')
    got = html_extraction.main_texts([html_extraction.parse(page)], html_extraction.fit_extractor())
    assert list(got) == ["Title It follows that x=1 2 holds, as was shown before."]


def test_columns_named_like_those_of_the_model_are_kept(spark):
    docs = [(i, _text(i, 30) if i % 2 else "bad worse " * 15, i, "x", 0.5, i % 2) for i in range(60)]
    table = spark.createDataFrame(docs, "doc_id long, text string, features int, `raw.prediction` string, "
                                        "probability double, quality int")
    model = quality.fit(table, table.select("doc_id", "quality"))
    scored = quality.score(table, model)
    assert scored.columns == [*table.columns, "score"]
    rows = sorted(map(tuple, scored.collect()))
    assert [r[:-1] for r in rows] == docs and all((r[-1] >= 0.5) == (r[0] % 2 == 1) for r in rows)
    assert quality.score(scored, model).columns == scored.columns
    assert quality.score(table.where("doc_id < 0"), model).count() == 0


def test_kinds_of_toxic_documents_are_found_in_every_language(spark):
    # Documents made up for the test: each toxic one holds words of one of two groups of its language.
    groups = {"en": ("aa bb cc dd", "ee ff gg hh"), "de": ("ii jj kk ll", "mm nn oo pp")}
    docs, rng = [], random.Random(1)
    for lang, words in groups.items():
        for i in range(120):
            kind = None if i % 2 else int(i % 6 == 4)
            bad = [] if kind is None else rng.sample(words[kind].split(), 3)
            docs.append((len(docs), " ".join(bad + rng.choices(WORDS, k=9)), lang, int(i % 2 == 0), kind))
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, toxic int, kind int")
    chain = toxicity.fit(table.drop("toxic"), table.select("doc_id", "toxic"))
    for r in toxicity.score(table, chain).collect():
        found = [r.toxicity.kind_1 >= 0.5, r.toxicity.kind_2 >= 0.5]
        assert found == [r.kind == 0, r.kind == 1], r


def test_classifiers_are_right_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = F.col("doc_id") % 4 == 0
    model = quality.fit(docs, labels.where(~held))
    chain = toxicity.fit(docs, labels.where(~held))
    rows = toxicity.score(quality.score(docs.select("doc_id", "text"), model), chain).join(
        labels.where(held), "doc_id").collect()
    assert np.mean([(r.score >= 0.5) == (r.quality == 1) for r in rows]) > 0.85
    assert np.mean([(r.toxicity.toxic >= 0.5) == (r.toxic == 1) for r in rows]) > 0.9
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 and len(r.toxicity) == 3 and all(0 <= p <= 1 for p in r.toxicity)
               for r in toxicity.score(quality.score(odd, model), chain).collect())
