"""Personal data, benchmark passages and the whole pipeline on made-up rows with every oddity."""

import os
import random
import re
import tracemalloc

import pytest

from sparkfit.llm import decontaminate, near_duplicates, pii

# --- personal data --------------------------------------------------------------------

# The four plain patterns, each with its check, as written down for the base kinds.
PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(re.sub("[^0-9]", "", s)) <= 19 and passes_luhn(re.sub("[^0-9]", "", s))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(re.sub("[^0-9]", "", s)) <= 15),
}


def passes_luhn(digits):
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 == 0 else digit * 2 - 9 * (digit > 4)
    return total % 10 == 0


def test_base_kinds_equal_the_plain_patterns():
    draw = random.Random(8)
    pieces = [*"0123456789", *"  ..--@@++()", "a", "b.c", "4539 1488 0343 6467", "+49 30 ", "10.0.0.", "x@y.z", "é"]
    for _ in range(4000):
        text = "".join(draw.choices(pieces, k=draw.randint(1, 40)))
        for kind, (pattern, check) in PLAIN.items():
            expected = [m.span() for m in re.finditer(pattern, text) if check(m[0])]
            assert list(pii.FINDERS[kind](text)) == expected, (kind, text)


def test_secrets_are_masked_and_names_are_not(spark):
    # Keys and passwords made up for the test.
    secret = [
        ('token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0aabbccdd"', 'token = "[SECRET]"'),
        ("api_key: Zx81Kq0Vt55mPw3Rb7Ls92", "api_key: [SECRET]"),
        ("password = 'blue-horse7'", "password = '[SECRET]'"),
    ]
    plain = [
        "see build_2_of_the_long_file_name and Donaudampfschifffahrtsgesellschaft",
        "the key to success: patience", 'the password = "password"', "checksum 9f8e7d6c5b4a39281706f5e4d3c2b1a0aabbccdd of the file",
    ]
    rows = [(text, "x") for text, _ in secret] + [(text, "x") for text in plain] + [(None, "x")]
    got = [r[0] for r in pii.redact(spark.createDataFrame(rows, "text string, `a.b` string").coalesce(1)).collect()]
    assert got == [masked for _, masked in secret] + plain + [None]


# --- benchmark passages ---------------------------------------------------------------


def fewest_edits(passage, text):
    """Edits that turn the passage into some stretch of the text, by filling the whole table."""
    row = [0] * (len(text) + 1)
    for i, byte in enumerate(passage, 1):
        new = [i]
        for j, other in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (byte != other)))
        row = new
    return min(row)


@pytest.mark.parametrize("piece", [64, 1 << 20])
def test_passages_equal_full_alignment(monkeypatch, piece):
    monkeypatch.setattr(decontaminate, "PIECE", piece)
    draw = random.Random(4)
    words = ["river", "stone", "seven", "lamp", "under", "green", "and", "of", "Öl"]
    passages = [(i, " ".join(draw.choices(words, k=draw.randint(12, 25)))) for i in range(12)]
    index = decontaminate.Passages(passages)
    for _ in range(60):
        name, passage = draw.choice(passages)
        copy = list(passage)
        for _ in range(draw.randint(0, 9)):
            copy[draw.randrange(len(copy))] = draw.choice(["", "x", "yz"])
        text = " ".join([*draw.choices(words, k=20), "".join(copy), *draw.choices(words, k=20)]).encode().translate(decontaminate.FOLD)
        found = {m[0]: m[3] for m in index.find(text)}
        for i, folded in index.items:
            edits = fewest_edits(folded, text)
            allowed = int(len(folded) * decontaminate.EDIT_SHARE)
            assert (i in found) == (edits <= allowed) and found.get(i, edits) >= edits


def test_ruler_lines_need_little_memory():
    passage = "Fill in the table below the line. " + "-" * 80 + " Name, age and town of each guest."
    index = decontaminate.Passages([(1, passage)])
    text = (b"-" * 300_000 + b" " + passage.encode()).translate(decontaminate.FOLD)
    tracemalloc.start()
    found = index.find(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [m[3] for m in found] == [0] and peak < 200 << 20  # all pairings at once take a gigabyte


# --- near-duplicates and the pipeline -------------------------------------------------


def distinct_texts(n, words=90):
    draw = random.Random(n)
    return [" ".join(f"{draw.choice('bcdfgh')}{draw.randrange(5000)}" for _ in range(words)) + "." for _ in range(n)]


@pytest.mark.parametrize("id_type", ["long", "string"])
def test_one_row_of_each_group_stays(spark, id_type):
    a, b, c, d = distinct_texts(4)
    rows = [(1, a), (1, a), (2, a + " end"), (3, b), (3, c), (None, d), (None, d), (None, d.upper()), (4, None), (5, ""), (5, "")]
    rows = [(i if i is None or id_type == "long" else f"doc-{i}", text, "x") for i, text in rows]
    frame = spark.createDataFrame(rows, f"doc_id {id_type}, text string, `a.b` string")
    kept = near_duplicates.keep_one(frame)
    assert kept.columns == frame.columns
    texts = sorted((r[1] or "").lower().removesuffix(" end") for r in kept.collect())
    assert texts == sorted(["", "", "", a, b, c, d])


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")
def test_pipeline_on_odd_documents(spark, scratch):
    import corpus_pipeline

    a, b, c, d, e = distinct_texts(5)
    passage = " ".join(distinct_texts(1, 30)[0].split())
    rows = [("d1", a), ("d1", a), ("d2", a + " more"), (None, b), (None, b), ("d3", f"{c} {passage} {c[:50]}"), ("d4", "short"), ("d5", None)]
    # A key made up for the test.
    rows += [("d6", d + ' token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0aabbccdd" ok'), ("d7", e)]
    schema = "doc_id string, text string, n_chars int, `a.b` string"
    tables = {
        "documents": spark.createDataFrame([(i, t, len(t or ""), "x") for i, t in rows], schema),
        "labels": spark.createDataFrame([("d1", 1, 0), ("d4", 0, 0), (None, 1, None)], "doc_id string, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(str(scratch / f"{name}.parquet"))
    encoded = corpus_pipeline.run(spark, str(scratch)).collect()
    masked = {r.doc_id: "secret" in r.decoded for r in encoded}
    assert len(encoded) == 4 and {"d1", "d2"} & set(masked)  # one of two near copies, by a hash of its id
    assert [i for i in masked if masked[i]] == ["d6"] and {None, "d7"} < set(masked)

    empty = scratch / "empty"
    for name, table in tables.items():
        table.limit(0).write.parquet(str(empty / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(empty)).count() == 0
