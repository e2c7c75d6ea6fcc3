"""Text operators against brute force on small documents made up for the tests."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkfit.llm import bpe, decontaminate, hilbert, line_rules, near_duplicates, pii, site_quality
from sparkfit.llm import substrings, token_counts, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, id string, size int, bucket string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_documents():
    """Random words with exact copies, near copies, shared passages, runs and odd texts."""
    draw = random.Random(7)
    vocabulary = [f"w{draw.randrange(10**6)}" for _ in range(4000)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 200))) for _ in range(60)]
    passage = " ".join(draw.choices(vocabulary, k=30))
    texts += [f"{a} {passage} {b}" for a, b in zip(texts[:8], texts[20:28])]
    texts += texts[5:12]
    for text in texts[30:40]:
        words = text.split()
        words[len(words) // 2] = "Changed"
        texts.append(" ".join(words))
    texts += ["same " * 90, "same " * 25 + "end", None, "", " \n\t ", "Öl und é\x1cx", "x" * 50_000, "a b", "A b"]
    return [(i, t, draw.choice(["en", None]), draw.choice(["s1", "s2", None]), "clash", 1, "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def labels(spark, rows):
    return spark.createDataFrame([(r[0], r[0] % 2, r[0] % 3 and 1) for r in rows] + [(None, 1, None)], "doc_id long, toxic int, quality int")


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def test_repeat_removal(docs, rows):
    got, seen = by_id(substrings.remove_repeats(docs)), set()
    for i, text, *_ in rows:
        words, covered = WORD.findall(text or ""), set()
        for p in range(len(words) - 19):
            window = tuple(words[p : p + 20])
            if window in seen:
                covered.update(range(p, p + 20))
            seen.add(window)
        kept = " ".join(w for p, w in enumerate(words) if p not in covered)
        assert (got[i].n_words, got[i].n_removed, got[i].kept_text) == (len(words), len(covered), kept)


def near_groups(rows):
    """Shingle count and smallest linked id of each document, by comparing all of them."""
    sets = {}
    for i, text, *_ in rows:
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[p : p + 4]) for p in range(max(1, len(words) - 3))} if words else set()
    links = [(a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    label, before = {i: i for i in sets}, None
    while label != before:  # labels spread over links until they settle
        before = dict(label)
        for a, b in links:
            label[a] = min(label[a], label[b])
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_near_duplicates(docs, rows):
    got = by_id(near_duplicates.group(docs, width=4))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == near_groups(rows)
    assert near_duplicates.keep_one(docs).columns == docs.columns


def test_near_duplicates_that_resemble_each_other_but_no_centre(spark, monkeypatch):
    """Copies of one text with edits in places of their own: many pairs lie close to the limit."""
    draw = random.Random(11)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(160):
        words = list(base)
        for place in draw.sample(range(0, 150, 5), draw.randint(3, 9)):
            words[place] = f"edit{draw.randrange(4)}"
        rows.append((i, " ".join(words)))
    expected = near_groups(rows)
    assert 1 < len({group for _, group in expected.values()}) < 160
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 40 * 1024)  # several blocks for each bucket
    got = by_id(near_duplicates.group(spark.createDataFrame(rows, "doc_id long, text string"), width=4))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == expected


def test_short_texts_with_most_shingles_in_common_share_a_bucket():
    draw = np.random.default_rng(5)
    lost = 0
    for _ in range(10_000):
        found = draw.integers(0, 1 << 63, 5, np.uint64) * np.uint64(2)
        lost += not (near_duplicates.band_keys(np.sort(found)) == near_duplicates.band_keys(np.sort(found[:4]))).any()
    assert lost <= 1


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")
def test_tokens_equal_the_library(docs, rows):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    words = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    pieces = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    special = docs.sparkSession.createDataFrame([(-1, "Hi <|endoftext|>  there's 12 中文 Σ")], "doc_id long, text string")
    docs = docs.select("doc_id", "text").union(special)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    encoded = by_id(bpe.encode_decode(docs, f"{folder}/word_bpe_49k.json"))
    counted = by_id(token_counts.count_tokens(docs, f"{folder}/byte_bpe_50k.json"))
    for i, text in texts.items():
        ids = words.encode(text, add_special_tokens=False).ids
        assert encoded[i].token_ids == ids
        assert encoded[i].decoded == words.decode(ids, skip_special_tokens=False)
        assert counted[i].n_tokens == len(pieces.encode(text, add_special_tokens=False).ids)
        assert counted[i].n_bytes == len(text.encode())


def test_hilbert_curve_and_shards(spark, docs, rows):
    cells = spark.range(4096).select(*[F.shiftright("id", 4 * i).bitwiseAND(15).alias(f"c{i}") for i in range(3)])
    curve = cells.withColumn("at", hilbert.hilbert_index([F.col(f"c{i}") for i in range(3)])).orderBy("at").collect()
    assert [r["at"] for r in curve] == list(range(4096))
    assert all(sum(abs(a[i] - b[i]) for i in range(3)) == 1 for a, b in zip(curve, curve[1:]))
    got = hilbert.shard(docs, 7, ["source", "lang"]).collect()
    sizes = Counter(r["shard"] for r in got)
    assert len(got) == len(rows) and len(sizes) == 7 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r["slot"] for r in got if r["shard"] == s) == list(range(n)) for s, n in sizes.items())


def test_web_addresses_prune_as_well_as_short_names(spark):
    rows = [(i, "x" * (i % 7), f"{i * 7919 % 40:02d}") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, name string")
    docs = docs.withColumn("url", F.concat(F.lit("https://www.host-"), "name", F.lit(".example/")))
    found = [{r.doc_id: (r.shard, r.size, r.text_crc32) for r in hilbert.shard(docs, 16, [column]).collect()} for column in ("name", "url")]
    assert found[0] == found[1]
    assert all(found[0][i][1:] == (len(text) + 8, zlib.crc32(text.encode())) for i, text, _ in rows)


def test_personal_data(spark):
    # Made-up addresses and numbers; the card and account numbers only pass their checksums.
    text = "é mail a.b@c.example.org, 10.0.0.1 300.1.1.1 card 4111 1111 1111 1111 tel +1 (555) 010-9999 IBAN GB82 WEST 1234 5698 7654 32."
    spans = [(kind, text[start:end]) for kind, start, end, _ in pii.find_spans(text)]
    assert spans == [
        ("email", "a.b@c.example.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999"), ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]
    frame = spark.createDataFrame([(1, text), (2, None), (3, "")], "n int, text string")
    masked = {r.n: r.text for r in pii.redact(frame).collect()}
    assert "[CARD]" in masked[1] and "4111" not in masked[1] and masked[2] is None and masked[3] == ""


def test_account_numbers_beside_other_words():
    # Specimen account numbers in sentences made up for this test.
    one, other = "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"
    for text, expected in {
        f"{one} BIC COBADEFFXXX": [one],
        f"{one} EUR 500": [one],
        f"{other} EUR 500 BIS 31 MAI": [other],
        f"REF AB12 {one} {other} {one}": [one, other, one],
        f"{one}0 EUR 500": [],
        f"{one[:-1]}1 EUR 500": [],
    }.items():
        assert [text[start:end] for kind, start, end, _ in pii.find_spans(text) if kind == "iban"] == expected
    assert pii.mask(f"pay {one} EUR 500") == "pay [IBAN] EUR 500"


def test_benchmark_passages(spark):
    draw = random.Random(3)
    text = lambda n: "".join(draw.choices("abcdefgh ", k=n))
    items = [(i, text(200)) for i in range(5)] + [(9, None)]
    edited = items[1][1][:50] + "XY" + items[1][1][52:120] + items[1][1][121:]
    documents = [(0, text(900)), (1, text(300) + items[0][1].upper() + text(90)), (2, edited), (3, None), (4, "")]
    docs = spark.createDataFrame(documents, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.edits) for r in decontaminate.find_passages(docs, benchmark).collect()}
    assert found == {(1, 0, 0), (2, 1, 3)}
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()} == {0, 3, 4}


def test_short_benchmark_passages():
    passages = decontaminate.Passages([(1, "What is the capital city of Oz?"), (2, "a man of the sea"), (3, "Who was it?"), (4, "日本の首都はどこですか")])
    for text, expected in {
        "quiz: WHAT is the\ncapital city of Oz? Emerald City": [1],
        "what is the capital town of oz?": [],
        "He was a man of the sea.": [2],
        "a man of the seaside, asea man of the sea": [],
        "a man of the seaside or a man of the sea": [2],
        "who was it?": [],
        "問題:日本の首都はどこですか。": [4],
        "": [],
    }.items():
        assert [m[0] for m in passages.find(text.encode().translate(decontaminate.FOLD))] == expected


def test_classifiers_learn_planted_signals(spark):
    draw = random.Random(5)
    plain = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(900):
        bad, toxic = i % 4 == 0, i % 5 == 0
        words = draw.choices(plain, k=80) + ["nastyword"] * toxic
        draw.shuffle(words)
        lines = [" ".join(w + "###" * bad for w in words[p : p + 20]) + "." for p in range(0, len(words), 20)]
        rows.append((i, "\n".join(lines), f"s{i % 7}", int(not bad), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, quality int, toxic int")
    labels, unseen = docs.where("doc_id < 600").drop("text"), [r for r in rows if r[0] >= 600]
    scores = by_id(toxicity.score(docs, toxicity.fit(docs.drop("toxic"), labels)))
    lines = by_id(line_rules.assess(docs, line_rules.fit(docs, labels)))
    sites = by_id(site_quality.assess(docs, site_quality.fit(docs, labels), F.col("source"), F.lit(None)))
    assert sum((scores[r[0]].score >= 0.5) == r[4] for r in unseen) >= 0.95 * len(unseen)
    assert all(lines[r[0]].kept == r[3] and sites[r[0]].kept == r[3] for r in unseen)


def test_line_labeller_learns_from_late_lines(spark):
    plain = "\n".join(f"A plain sentence with the number {i} in words." for i in range(40))
    noise = "\n".join(f"### BUY {i} NOW $$$ !!!" for i in range(40))
    docs = spark.createDataFrame([(i, f"{plain}\n{noise if i % 2 else plain}") for i in range(40)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(40)], "doc_id long, quality int, toxic int")
    model = line_rules.fit(docs, labels)
    assert line_rules.content_share(noise.encode(), model) < 0.1
    assert line_rules.content_share(plain.encode(), model) > 0.9


def test_line_counts():
    text = b"a b c a b c\n\nx # y\nx # y\n \n"
    assert line_rules.text_counts(text) == (12, 12, 2, 1, 12)
    assert line_rules.text_counts(b"") == (0, 0, 0, 0, 0)


def test_odd_and_empty_tables(spark, docs, labels):
    """Null and repeated ids, null texts and empty tables give results, not errors."""
    few = docs.where("doc_id % 20 = 0")
    odd = few.union(few).union(docs.where("doc_id = 1").withColumn("doc_id", F.lit(None).cast("long")))
    rows = odd.count()
    for table, n in ((odd, rows), (docs.where("false"), 0)):
        model = toxicity.fit(table, labels)
        assert toxicity.score(table, model).count() == n
        assert hilbert.shard(table, 4, ["source", "lang"]).count() == n
        assert near_duplicates.group(table).count() == n
        assert line_rules.assess(table, line_rules.fit(table, labels)).count() == n
        assert site_quality.assess(table, site_quality.fit(table, labels), F.col("source"), F.col("lang")).count() == n
        assert pii.detect(table).count() == n
        assert substrings.remove_repeats(table).count() == n - (n > 0)
        assert decontaminate.find_passages(table, table.select(F.col("doc_id").alias("item_id"), F.lit(None).cast("string").alias("text"))).count() == 0


def test_many_copies_and_blank_texts_keep_their_groups(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LARGEST_GROUPS", 4)
    often = "one text that many documents repeat word for word without any change"
    texts = [often] * 40 + [""] * 20 + [None] * 5 + ["a rarer text that only two of all documents hold in full"] * 2 + ["some words found once only in here"]
    rows = [(100 + i, t) for i, t in enumerate(texts)] + [(None, often), (None, None)]
    got = near_duplicates.group(spark.createDataFrame(rows, "doc_id long, text string"))
    want = {i: i if not t else 100 + texts.index(t) for i, t in rows if i is not None}
    found = [(r.doc_id, r.component_id) for r in got.collect()]
    assert len(found) == len(rows)
    assert {i: c for i, c in found if i is not None} == want
    assert {c for i, c in found if i is None} == {100, None}
