"""Corpus operators against brute-force versions and round trips; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import time
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from venturelens.llm import exact_dedup, pieces, queries, simhash, stages
from venturelens.llm.exact_dedup import bucket_directory, exact_duplicates
from venturelens.llm.html import extract_text, visible_text
from venturelens.llm.mixing import mix_sources, mixed_documents
from venturelens.llm.pieces import decode_segmentations, sample_segmentations
from venturelens.llm.pseudonyms import pseudonymise
from venturelens.llm.quality import Shapes, encode_passages, fit_quality, score_quality
from venturelens.llm.sharding import kd_shards
from venturelens.llm.syncmers import compare_edited, likeness, with_sketch
from venturelens.llm.toxicity import DRIFT, ToxicityModel, Weights, fit_toxicity, maximal_segments, score_toxicity, toxic_passages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, score double"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()


def _corpus():
    """Random, repeated, near-equal, very long, blank, empty and NULL texts, with extra columns."""
    rng = random.Random(3)
    base = [" ".join(rng.choices(WORDS, k=rng.randint(1, 60))) for _ in range(60)]
    texts = [*base, *base[:9], base[0].upper(), None, "", "  \n", "x" * 3000, " ".join(rng.choices(WORDS, k=9000)),
             base[1] + " more", "é漢字 𝄞▁", *["same text here"] * 30]
    return [(i * 3 + 1, t, None if i % 11 == 0 else "en", None if i % 13 == 0 else f"s{i % 3 if i % 2 else 0}",
             len(t or ""), "k", 0.5) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_corpus(), SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def test_exact_duplicates(docs, none):
    groups = defaultdict(list)
    for i, text, *_ in _corpus():
        groups[_lower(text)].append(i)
    expected = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest())
                for t, ids in groups.items() for i in ids}
    for capacity in (5, 1_000_000):
        assert {tuple(r)[:5] for r in exact_duplicates(docs, capacity=capacity).collect()} == expected
    assert exact_duplicates(none).count() == 0


def test_directory_splits_until_buckets_fit():
    cells = {0: 3, 1: 3, 2: 1, 7: 9}
    buckets = bucket_directory(cells, 3, 4)
    assert [(f, d) for f, d in buckets] == [(0, 3), (1, 3), (2, 2), (4, 2), (6, 3), (7, 3)]


def test_exact_duplicates_match_sql(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
    expected = con.execute(queries.EXACT_DUPLICATE_GROUPS_SQL).fetchall()
    assert sorted(tuple(r) for r in queries.exact_duplicate_groups(spark, folder).collect()) == sorted(expected)


def _simhash(text):
    words = _lower(text).encode().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), seed=42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, none):
    codes = {i: _simhash(t) for i, t, *_ in _corpus()}
    label = {i: i for i in codes}
    changed = True
    while changed:
        changed = False
        for a in codes:
            for b in codes:
                if label[b] < label[a] and (codes[a] ^ codes[b]).bit_count() <= 3:
                    label[a], changed = label[b], True
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{codes[i]:016x}", label[i]) for i in codes}
    assert simhash.near_duplicates(none).count() == 0


@pytest.mark.parametrize("cost", [0.0, 1e6])
def test_links_are_complete_for_every_allocation(spark, monkeypatch, cost):
    monkeypatch.setattr(simhash, "CHECK_COST", cost)  # from narrow exact partitions to wide flipped ones
    rng = random.Random(1)
    codes = {rng.getrandbits(64) for _ in range(40)}
    codes |= {c ^ sum(1 << b for b in rng.sample(range(64), n)) for c in list(codes) for n in (1, 2, 3, 4)}
    signed = [(int(np.uint64(c).astype(np.int64)),) for c in codes]
    links = {frozenset(r) for r in simhash.code_links(spark.createDataFrame(signed, "code long"), 3).collect()}
    mask = (1 << 64) - 1
    assert links == {frozenset((a, b)) for a, in signed for b, in signed if a < b and ((a ^ b) & mask).bit_count() <= 3}


def test_shards(docs, none):
    rows = kd_shards(docs, ("source", "lang", "n_chars"), shards=5).collect()
    assert sorted(r.doc_id for r in rows) == sorted(r[0] for r in _corpus())
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert set(slots) <= set(range(5)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert kd_shards(none, ("source",), shards=4).count() == 0


def test_shards_have_equal_bytes(spark):
    even = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("0123456789").alias("text"),
                                    F.when(F.col("id") % 3 > 0, "hot").otherwise("other").alias("source"))
    sizes = kd_shards(even, ("source",), target_bytes=11_000).groupBy("shard").agg(F.sum("size").alias("n")).collect()
    assert len(sizes) == 4 and all(abs(r.n / 11_000 - 1) < 0.01 for r in sizes)


def test_mix_reaches_targets(spark, docs, none):
    even = spark.range(9000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"),
                                    F.when(F.col("id") % 3 == 0, None).otherwise(F.concat(F.lit("s"), F.col("id") % 3)).alias("source"))
    got = {r.source: r for r in mix_sources(even).groupBy("source").agg(
        F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()}
    # 13,500 * 3 words over weights 5, 2, 1: the first two sources fill up at twice their 9,000 words.
    assert {s: round(r.target) for s, r in got.items()} == {"s1": 18000, "s2": 15000, None: 7500}
    assert all(abs(r.taken - r.target) <= 9 for r in got.values())
    plan = Counter({r.doc_id: r.passes for r in mix_sources(docs).collect()})
    assert Counter(r.doc_id for r in mixed_documents(docs).collect()) == +plan
    assert mixed_documents(docs).columns == docs.columns and mix_sources(none).count() == 0


def test_segmentations_decode_to_the_text(docs, none):
    model = queries.piece_model()
    encoded = sample_segmentations(docs, model)
    assert {r.doc_id: r.text for r in decode_segmentations(encoded, model).collect()} == {r[0]: r[1] for r in _corpus()}
    again = sample_segmentations(docs.repartition(2), model)
    assert {r.doc_id: r.pieces for r in again.collect()} == {r.doc_id: r.pieces for r in encoded.collect()}
    assert sample_segmentations(none, model).count() == 0


def _segmentations(text, known):
    """Every way to cut a text into known pieces or single characters, with its weight."""
    if not text:
        return {(): 1.0}
    found = {}
    for n in range(1, len(text) + 1):
        weight = known[text[:n]][1] if text[:n] in known else pieces.BYTE_WEIGHT if n == 1 else 0
        if weight:
            found |= {(text[:n], *rest): weight * w for rest, w in _segmentations(text[n:], known).items()}
    return found


@pytest.mark.parametrize("longest", [32, 0])  # all units filtered together, and each by itself
def test_segmentations_are_drawn_by_their_probability(monkeypatch, longest):
    monkeypatch.setattr(pieces, "LONGEST_UNIT", longest)
    monkeypatch.setattr(pieces, "BLOCK", 3)
    known, spelt, out = pieces.load_vocabulary(queries.piece_model())
    ways = _segmentations(" thering", known)
    n, total = 20_000, sum(ways.values())
    drawn = Counter(tuple(out[i].decode() for i in p) for p in
                    pieces.sample_pieces(pieces.Trie(known, spelt), [i << 20 for i in range(n)], ["thering"] * n))
    assert set(drawn) <= set(ways)
    for cut, weight in ways.items():
        share = weight / total
        assert abs(drawn[cut] / n - share) < 5 * (share / n) ** 0.5 + 1e-4


def test_long_units_are_cut_like_short_ones(monkeypatch):
    trie = pieces.Trie(*pieces.load_vocabulary(queries.piece_model())[:2])
    rng = random.Random(8)
    texts = ["".join(rng.choices(["the", "ing", "漢", "é", "x", "\U0001d11e", "  "], k=rng.randint(1, 12))) for _ in range(300)]
    together = pieces.sample_pieces(trie, list(range(300)), texts)
    monkeypatch.setattr(pieces, "LONGEST_UNIT", 0)
    for block in (5, 1000):
        monkeypatch.setattr(pieces, "BLOCK", block)
        alone = pieces.sample_pieces(trie, list(range(300)), texts)
        assert all(np.array_equal(a, b) for a, b in zip(together, alone))


def test_a_large_batch_is_sampled_in_small_parts(monkeypatch):
    sizes = []

    def record(trie, keys, texts):
        sizes.append(sum(map(len, texts)))
        return [np.zeros(1, dtype=np.int32) for _ in texts]

    monkeypatch.setattr(pieces, "sample_pieces", record)
    batch = pa.RecordBatch.from_arrays([pa.array(range(2000)), pa.array(["made up " * 250] * 2000), pa.array(range(2000))],
                                       ["doc_id", "text", "key"])
    assert sum(len(part) for part in pieces._sample_batch(None, batch)) == 2000
    assert sum(sizes) == 4_000_000 and max(sizes) <= 600_000


def test_maximal_segments_match_the_definition():
    def slow(w, a, b):  # the best segment, then what is left of it and right of it
        best = max(((sum(w[i:j]), i - j, i, j) for i in range(a, b) for j in range(i + 1, b + 1)), default=(0,))
        return [] if best[0] <= 0 else slow(w, a, best[2]) + [(best[2], best[3], best[0])] + slow(w, best[3], b)

    rng = random.Random(2)
    for _ in range(200):
        w = [rng.choice((-1, 1)) * (rng.randint(1, 10**6) + 0.5) for _ in range(rng.randint(1, 14))]
        assert [s[:2] for s in maximal_segments(np.array(w))] == [s[:2] for s in slow(w, 0, len(w))]


def _labelled(spark, bad, column):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(WORDS, k=150)), int(i % 4 == 0)) for i in range(900)]
    rows = [(i, bad(t) if y else t, y) for i, t, y in rows]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(9001, None), (9002, "")], "doc_id long, text string")
    flip = column == "quality"
    return docs, spark.createDataFrame([(i, y ^ flip) for i, _, y in rows], f"doc_id long, {column} int")


def _held_out_accuracy(scored, labels, column, threshold):
    both = scored.join(labels, "doc_id").filter(F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    return both.agg(F.avg(((F.col("score") >= threshold) == (F.col(column) == 1)).cast("int"))).first()[0]


def test_toxicity_learns_from_labels(spark, none):
    docs, labels = _labelled(spark, lambda t: t.replace("alpha", "grumbly", 4), "toxic")
    scored = score_toxicity(docs, fit_toxicity(docs, labels)).cache()
    assert _held_out_accuracy(scored, labels, "toxic", 0.7) > 0.97
    assert scored.count() == 902 and scored.filter("score IS NULL OR score NOT BETWEEN 0 AND 1").count() == 0
    assert score_toxicity(none, fit_toxicity(none, labels)).count() == 0 and DRIFT > 0


def test_toxic_words_are_found_wherever_they_stand():
    # Made-up words stand for toxic ones.
    model = ToxicityModel({"grumbly": 9.0, "坏蛋-": 9.0})
    for text in ("you—grumbly", "so/grumbly/too", "grum-bly", "anytextatallwithoutspaces" * 9 + "grumblyandmore", "今天天气很好" * 50 + "坏蛋你好"):
        assert len(toxic_passages(text, model, Weights(model.weights))[1]) == 1, text
    assert toxic_passages("今天天气很好" * 50, model, Weights(model.weights)) == (0.0, [])


def test_quality_learns_from_labels(spark, none):
    docs, labels = _labelled(spark, lambda t: t.replace(" ", "## ", 70), "quality")
    scored = score_quality(docs, fit_quality(docs, labels)).cache()
    assert _held_out_accuracy(scored, labels, "quality", 0.5) > 0.97
    assert scored.count() == 902 and scored.filter("score IS NULL OR score NOT BETWEEN 0 AND 1").count() == 0
    assert score_quality(none, fit_quality(none, labels)).count() == 0


def test_quality_reads_text_without_spaces_to_the_end():
    clean, junk = "漢字" * 5000, "漢字" * 2500 + "#9" * 2500  # made up for the test
    a, b = encode_passages(clean, Shapes()), encode_passages(junk, Shapes())
    assert len(a) == len(b) == 4 and (a[0] == b[0]).all() and (a[-1] != b[-1]).any()


def test_edited_texts_stay_close(docs, none):
    rows = {r.doc_id: r for r in compare_edited(docs).collect()}
    texts = [(i, t or "") for i, t, *_ in _corpus()]
    for (i, text), (_, after) in zip(texts, texts[1:] + texts[:1]):
        q = len(text) // 4
        edited = text[:len(text) - q] + after[:q]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    prints = defaultdict(set)
    for i, text in texts:
        prints[text].add(rows[i].fingerprint)
    assert all(len(p) == 1 for p in prints.values())
    long = [rows[i] for i, t in texts if len(t.split()) > 1000]
    assert all(r.near_edited > 0.5 and r.near_next < 0.2 for r in long)
    assert compare_edited(none).count() == 0


def _likeness(spark, pairs):
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    both = with_sketch(with_sketch(rows, "a", "x"), "b", "y")
    return [r[0] for r in both.orderBy("i").select(likeness(F.col("x"), F.col("y"))).collect()]


def test_likeness_sees_every_passage_and_its_place(spark):
    # Texts of invented words.
    words = [f"w{i}" for i in range(8000)]
    text, other = " ".join(words), [f"v{i}" for i in range(8000)]
    replaced = " ".join([*words[:4000], *other[:100], *words[4100:]])
    moved = " ".join([*words[:1000], *words[1500:6000], *words[1000:1500], *words[6000:]])
    shared = " ".join([*other[:7000], *words[3000:3100], *other[7000:]])
    got = _likeness(spark, [(text, text), (text, replaced), (text, moved), (text, shared), (text, text + " " + text)])
    assert got[0] == 1 and 0.97 < got[1] < 1 and 0.8 < got[2] < 0.98 and 0.005 < got[3] < 0.03
    assert 0.6 < got[4] < 0.7  # a repeated text is not the same as a single one


def test_likeness_of_unspaced_text_does_not_depend_on_the_offset(spark):
    rng = random.Random(9)  # random characters
    text = "".join(chr(rng.randint(0x4E00, 0x9FA5)) for _ in range(4000))
    got = _likeness(spark, [(text, "x" + text), (text, text[:2000] + "yz" + text[2000:]), (text, text[::-1]), (text, text[:1000] + " " + text[1000:])])
    assert got[0] > 0.99 and got[1] > 0.99 and got[2] < 0.01 and got[3] > 0.99


def test_short_edited_texts_stay_close(spark):
    rng = random.Random(6)  # texts of invented words
    texts = [" ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n)) for n in [*range(5, 21), *range(28, 45)] for _ in range(8)]
    rows = compare_edited(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == len(texts) and all(r.near_next < 0.1 for r in rows)
    assert all(r.near_edited >= (0.5 if len(texts[r.doc_id].split()) <= 20 else 0.2) for r in rows)


def test_pseudonyms_keep_format_and_links(spark, none):
    # The numbers and addresses below are invented.
    rows = [(1, "a 4532015112830366 b 10.2.3.4, 2024-02-29 c jo.81@mail7.example.com"), (2, "4532-0151-1283-0366 +1 (017) 555-7713"),
            (3, "bad 4532015112830367 999.1.1.1 2023-02-30"), (4, None), (5, "")]
    got = {r.doc_id: r for r in pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "secret").collect()}
    card = got[1].text.split()[1]
    digits = [int(c) for c in card]
    assert sum(digits[1::2]) + sum(2 * d - 9 * (d > 4) for d in digits[::2]) == sum(digits[1::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[::2])
    assert (sum(digits[1::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[::2])) % 10 == 0
    assert got[2].text.split()[0].replace("-", "") == card and card != "4532015112830366"
    assert [got[i].replaced for i in range(1, 6)] == [4, 2, 0, 0, 0]
    assert got[3].text == rows[2][1] and got[4].text is None and got[5].text == ""
    assert not any(secret in got[1].text for secret in ("10.2.3.4", "2024-02-29", "jo.81"))
    assert pseudonymise(none, "secret").count() == 0


def test_national_phones_and_short_dates_get_pseudonyms(spark):
    # All numbers and dates are invented.
    values = ["(555) 010-1234", "555-010-1234", "555.010.1234", "1-555-010-1234", "+1 (555) 010-1234", "030 5550 1234", "0155/5501234",
              "3/4/2024", "03/04/2024", "31.12.2024", "1.2.2024", "2024/3/4", "3-4-2024"]
    plain = ["version 1.2.3", "31.31.2024", "10 200 3000", "ratio 3/4", "pages 100-200", "5550101234567"]
    docs = spark.createDataFrame([(i, f"on {v}.") for i, v in enumerate(values + plain)], "doc_id long, text string")
    got = [r for r in pseudonymise(docs, "secret").orderBy("doc_id").collect()]
    new = [r.text[3:-1] for r in got]
    assert [r.replaced for r in got] == [1] * len(values) + [0] * len(plain) and new[len(values):] == plain

    def digits(text):
        return "".join(c for c in text if c.isdigit())

    assert len({digits(v)[-10:] for v in new[:5]}) == 1  # one number, however it is written
    for old, changed in zip(values[:7], new):
        assert [c for c in old if not c.isdigit()] == [c for c in changed if not c.isdigit()] and len(old) == len(changed)
    month, day, year = map(int, new[7].split("/"))
    assert new[8] == f"{month:02}/{day:02}/{year}" and new[11] == f"{year}/{month}/{day}" and new[12] == f"{month}-{day}-{year}"


def test_phone_numbers_are_linked_with_and_without_separators(spark):
    # All numbers and dates are invented.
    values = ["+1 555 010 1234", "+15550101234", "+1-555-010-1234", "555-010-1234", "+49 30 5550 1234", "+493055501234", "+3535550101234"]
    dates = ["1799-12-31", "0987-02-03", "2200-01-01", "9799-12-31"]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values + dates)], "doc_id long, text string")
    got = pseudonymise(rows, "k3y-of-the-test")
    new = [r.text for r in got.orderBy("doc_id").collect()]
    assert len({"".join(c for c in v if c.isdigit())[-10:] for v in new[:4]}) == 1
    assert new[4].replace(" ", "") == new[5] and new[5][:3] == "+49" and new[6][:4] == "+353"
    for old, changed, (first, last) in zip(dates, new[len(values):], [(1400, 1799), (600, 999), (2200, 2599), (9400, 9799)]):
        assert old != changed and first <= int(changed[:4]) <= last and len(changed) == 10
    assert "k3y-of-the-test" not in got._jdf.queryExecution().toString()
    with pytest.raises(ValueError):
        pseudonymise(rows, "")


def test_many_unclosed_tags_take_linear_time():
    started = time.monotonic()
    assert visible_text("<p>a<table>" + "<div>" * 200_000 + "deep") == "a\n\ndeep"
    assert visible_text("<span>" * 200_000 + "</b>" * 200_000 + "x") == "x"
    assert time.monotonic() - started < 60


def test_cells_that_span_columns_keep_the_others_aligned():
    page = ("<table><tr><th colspan=2>ab<th>last<tr><td>one<td>two<td>3<tr><td colspan='2'>a long heading<td>4"
            "<tr><td colspan=x>a<td colspan=0>b<td>5</table>")
    assert visible_text(page) == ("ab              last\none  two        3\na long heading  4\na    b          5")


def test_pages_are_laid_out(spark):
    page = ("<head><title>no</title></head><h1>A &amp; B</h1><p>one<p hidden>no<ul><li>x<li>y</ul><table><tr><td>ab<td>1<tr><td>c"
            "<td>2</table><div style='display:none'>no</div><script>no</script><pre>  k\n  l</pre>end")
    assert visible_text(page) == "A & B\n\none\n\n- x\n- y\n\nab  1\nc   2\n\n  k\n  l\n\nend"
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "plain < text"), (4, "<div>" * 5000 + "deep")], "page_id long, html string")
    assert extract_text(rows.limit(0)).count() == 0
    assert {r.page_id: r.text for r in extract_text(rows).collect()} == {1: None, 2: "", 3: "plain < text", 4: "deep"}


@pytest.mark.parametrize("page, text", [
    ("<head><title>x</title><h1>A</h1><p>text", "A\n\ntext"),
    ("<html><head><meta charset=utf-8>\n<title>x</title>\nplain <b>text</b>", "plain text"),
    ("<div>before<tr><td>a<td>b<tr><td>cc<td>d</td></tr>after</div>", "before\na   b\ncc  d\nafter"),
    ("<ul><li><td>a</td> <td>b</td></ul>end", "- a  b\n\nend"),
    ("one <svg width='1'/>two<p>three <svg><text>no</text></svg>four", "one two\n\nthree four"),
])
def test_loose_markup_loses_no_text(page, text):
    assert visible_text(page) == text


def test_stages_keep_columns_and_one_copy(spark, docs):
    twice = docs.unionByName(docs)
    kept = stages.drop_exact_copies(spark, twice, "").cache()
    assert kept.columns == docs.columns and kept.count() == len({_lower(r[1]) for r in _corpus()})
    near = stages.drop_near_copies(spark, kept, "")
    assert near.columns == docs.columns and 0 < near.count() <= kept.count()


def test_exact_duplicates_with_small_buckets_and_colliding_hashes(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_hash", lambda body: F.length(body).cast("long") * (1 << 58))
    rng = random.Random(6)
    rows = [(i, "".join(rng.choices("aAb", k=rng.randint(0, 5)))) for i in range(400)]
    groups = defaultdict(list)
    for i, text in rows:
        groups[text.lower()].append(i)
    expected = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest())
                for t, ids in groups.items() for i in ids}
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), capacity=2).collect()
    assert {tuple(r)[:5] for r in found} == expected and len(found) == 400
    assert len({r["bucket"] for r in found}) > 2


def test_other_texts_under_a_dropped_id_stay(spark):
    docs = spark.createDataFrame([(5, "same"), (5, "only here"), (9, "Same"), (9, "Same"), (None, None), (1, "")],
                                 "doc_id long, text string")
    kept = stages.drop_exact_copies(spark, docs, "").collect()
    assert sorted(map(tuple, kept)) == [(1, ""), (5, "only here"), (9, "Same")]


def test_targets_count_a_null_source_like_others(spark):
    rows = [(i, "w " * 10, None if i % 2 else "s", "x", 1) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _source string, _place int")
    mixed = mix_sources(docs, weights=(1,))
    assert {r["target"] for r in mixed.select("target").distinct().collect()} == {1500.0}
    texts = mixed_documents(docs, weights=(1,))
    assert texts.columns == docs.columns and {tuple(r)[3:] for r in texts.collect()} == {("x", 1)}
