"""Language model, conversation repair and whitening against plain versions on made-up rows."""

import hashlib
import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from sparkfit.llm import conversations, language_model, whitening

WORD = re.compile(r"[^\x20\x09-\x0D]+")


# --- language model -------------------------------------------------------------------


def tokens(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in WORD.findall(text or "")] + ["\n"]


@pytest.fixture(scope="module")
def two_topics():
    """Made-up texts whose words all come from one of two word lists."""
    draw = random.Random(3)
    topics = [[f"{letter}{i}" for i in range(40)] for letter in "ab"]
    texts = [" ".join(draw.choices(topics[i % 2], k=draw.randint(5, 60))) for i in range(600)]
    return texts + ["", None, " \t\n", "A1 a1\x1cx É", "new " * 3, "a1 " * 30_000, texts[0], texts[0]]


@pytest.mark.parametrize("common_words", [20, 1 << 20])
def test_word_counts_are_exact(spark, two_topics, common_words):
    rows = [(None if i == 3 else i, text, "clash", 1) for i, text in enumerate(two_topics)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string, row int").repartition(3)
    model = language_model.fit(docs.where("doc_id % 5 > 0"), common_words=common_words)
    counts = Counter(t for i, text, *_ in rows if i is not None and i % 5 for t in tokens(text))
    total = sum(counts.values())
    got = {r.doc_id: r for r in language_model.score(docs, model).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        found, row = tokens(text), got[i]
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in found)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(found), sum(counts[t] > 0 for t in found), total)
        assert row.base_score == pytest.approx(base, rel=1e-9)
        assert row.score < 0


def test_context_lowers_surprise_on_unseen_texts(spark, two_topics):
    docs = spark.createDataFrame(list(enumerate(two_topics[:600])), "doc_id long, text string")
    model = language_model.fit(docs.where("doc_id % 4 > 0"))
    rows = language_model.score(docs.where("doc_id % 4 = 0"), model).collect()
    per_token = [sum(getattr(r, name) for r in rows) / sum(r.n_tokens for r in rows) for name in ("score", "base_score")]
    assert per_token[0] > per_token[1] + 0.1  # knowing the topic is worth up to 0.3


def test_probabilities_of_all_next_words_sum_to_one(spark, two_topics):
    docs = spark.createDataFrame([(t,) for t in two_topics], "text string")
    model = language_model.fit(docs, common_words=30)
    words = sorted({t for text in two_topics for t in tokens(text)} - {"\n"})
    vocabulary, weights = model.vocabulary, model.weights
    classes = np.arange(vocabulary.n_classes, dtype=np.int32)
    start = vocabulary.n_classes
    padded = np.concatenate([[start] * language_model.CONTEXT + [c] for c in classes]).astype(np.int32)
    at = np.flatnonzero(np.arange(len(padded)) % (language_model.CONTEXT + 1) == language_model.CONTEXT)
    assert np.exp(language_model.class_log_probabilities(weights, padded, at)).sum() == pytest.approx(1, abs=1e-4)
    # One-word texts: without the end's part, the scores of all words, a new one and the end itself sum to one.
    texts = spark.createDataFrame([(w,) for w in [*words, "never-seen"]], "doc_id string").selectExpr("doc_id", "doc_id text")
    firsts = {r.doc_id: r.score for r in language_model.score(texts, model).collect()}
    ends = {}
    for word in firsts:
        found = vocabulary.look_up(language_model.word_hashes([word.encode(), language_model.END]))[1]
        padded = np.array([start] * language_model.CONTEXT + found.tolist(), np.int32)
        ends[word] = language_model.class_log_probabilities(weights, padded, np.array([language_model.CONTEXT + 1]))[0] / math.log(10)
    end_count = Counter(t for text in two_topics for t in tokens(text))["\n"]
    end_class = vocabulary.look_up(language_model.word_hashes([language_model.END]))[1][0]
    end_inside = math.log10(end_count / vocabulary.class_tokens()[end_class])
    first_end = np.exp(language_model.class_log_probabilities(weights, np.array([start] * language_model.CONTEXT + [end_class], np.int32), np.array([language_model.CONTEXT]))[0])
    total = sum(10 ** (firsts[w] - ends[w] - end_inside) for w in firsts) + first_end * 10**end_inside
    assert total == pytest.approx(1, abs=1e-3)


def test_model_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = language_model.fit(none)
    assert language_model.score(none, model).count() == 0
    row = language_model.score(spark.createDataFrame([(1, "x y")], none.schema), model).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (3, 0, 0, 0, 0)


# --- conversation repair --------------------------------------------------------------


def best_repair(rows, longest=4):
    """Price, least initials and lines of the cheapest repair, by trying every one."""
    faults, seen = [], set()
    for role, text in rows:
        marks = WORD.sub("", text) != text and text.rstrip(" \t\n\v\f\r")[-1]
        faults.append("gone" if not marks or (role, text) in seen else "" if marks in ".!?" else "cut")
        seen.add((role, text))
    found = []
    for length in range(2 * longest + 2):
        for system in (False, True):
            if (length - system) % 2 or length == 1:
                continue
            roles = ["s"] * system + ["u", "a"] * ((length - system) // 2)
            ways = {(0, 0): (0, "", ())}  # (turns read, roles written): price, initials, lines
            for i, j in itertools.product(range(len(rows) + 1), range(length + 1)):
                if (i, j) not in ways:
                    continue
                price, audit, lines = ways[i, j]
                steps = []
                if j < length and roles[j] != "s":
                    steps.append((0, 1, 5, "I", {"u": "user:", "a": "assistant:"}[roles[j]]))
                if i < len(rows):
                    steps.append((1, 0, 2, "D", None))
                    if j < length and faults[i] != "gone":
                        extra, (role, text) = 5 * (faults[i] == "cut"), rows[i]
                        if role[:1] == roles[j]:
                            steps.append((1, 1, extra, "K", f"{role}:{text}"))
                        if roles[j] != "s":
                            steps.append((1, 1, extra + 1, "R", {"u": "user:", "a": "assistant:"}[roles[j]] + text))
                for read, wrote, more, initial, line in steps:
                    way = (price + more, audit + initial, lines + ((line,) if line is not None else ()))
                    ways[i + read, j + wrote] = min(ways.get((i + read, j + wrote), way), way)
            if (len(rows), length) in ways:
                found.append(ways[len(rows), length])
    return min(found)


def made_up_conversations():
    """Short random chats, made up for the test, with every fault in every place."""
    draw = random.Random(11)
    texts = ["Yes.", "No!", "Why?", "and so", "", " \t", "Öl."]
    roles = ["system", "user", "assistant", "tool", None]
    rows = []
    for conv in range(120):
        for turn in range(draw.randint(1, 7)):
            rows.append((conv, draw.choice([turn, turn, turn + 1, None]), draw.choices(roles, [1, 4, 4, 1, 1])[0], draw.choice([*texts, None, f"T{turn}."]), "clash"))
    return rows + [(None, 1, "user", "Hi.", "clash"), (None, 1, "user", "Hi.", "clash")]


@pytest.mark.parametrize("section", [2, 1024])
def test_repairs_are_cheapest(spark, monkeypatch, section):
    monkeypatch.setattr(conversations, "SECTION_TURNS", section)
    rows = made_up_conversations()
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(3)
    summary, repaired = conversations.repair(frame)
    got = {r.conv_id: r for r in summary.collect()}
    digests = {r.conv_id: r.sha256 for r in conversations.transcript_digests(repaired).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv in got:
        own = [(t, role or " ", " " if text is None else text) for c, t, role, text, _ in rows if c == conv]
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
        price, audit, lines = best_repair([r[1:] for r in own])
        assert (got[conv].cost, got[conv].audit) == (price, audit)
        assert digests.get(conv) == (hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(own, own[1:])]
        assert got[conv].illegal == sum(pair not in ("su", "ua", "au") for pair in pairs)


def test_long_conversation_equals_one_search(spark, monkeypatch):
    """A made-up chat of 3,000 turns, searched in sections and at once."""
    draw = random.Random(5)
    rows = [(1, i, draw.choice(["user", "assistant"]), f"T{i}" + draw.choice(["", ".", "."])) for i in range(3000)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    in_sections = conversations.repair(frame)[0].collect()
    monkeypatch.setattr(conversations, "SECTION_TURNS", 5000)
    assert in_sections == conversations.repair(frame)[0].collect()


def test_no_conversations(spark):
    summary, repaired = conversations.repair(spark.createDataFrame([], "conv_id string, turn int, role string, text string"))
    assert summary.count() == repaired.count() == conversations.transcript_digests(repaired).count() == 0


# --- whitening ------------------------------------------------------------------------


def test_whitening_equals_numpy(spark):
    draw = np.random.default_rng(4)
    vectors = (draw.standard_normal((200, 6)) * [5, 3, 1, 0.5, 0.2, 0]).tolist()
    odd = [None, [], [1.0] * 5, [None] * 6, [float("nan")] * 6, [float("inf")] * 6]
    rows = [(f"v{i}", v, 1) for i, v in enumerate(vectors + vectors[:3])] + [(None, v, 1) for v in odd]
    frame = spark.createDataFrame(rows, "vec_id string, embedding array<double>, n int").repartition(3)
    got = whitening.whiten(frame).collect()
    grid = np.floor(np.array(vectors + vectors[:3]) * 1024)
    n, sums = len(grid), grid.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(grid.T, bias=True))
    expected = ((grid - sums / n) @ axes / np.sqrt(np.maximum(values, 1e-9)))[:, ::-1]
    by_component = {k: {r.vec_id: r for r in got if r.component == k} for k in range(1, 7)}
    assert len(got) == 5 * n and not by_component[6]  # the last dimension never varies
    for k in range(1, 6):
        found = np.array([by_component[k][f"v{i}"].whitened for i in range(n)])
        assert np.allclose(found * np.sign(found[0] * expected[0, k - 1]), expected[:, k - 1], atol=1e-9)
        assert by_component[k]["v0"].explained == pytest.approx(values[-k] / values.sum())
    assert all(int(by_component[1][f"v{i}"].deviation) == int(((n * grid[i] - sums) ** 2).sum()) for i in range(n))
    assert all(r.identity_error < 1e-9 and r.n == n for r in got)


def test_equal_variances_give_orthogonal_components(spark):
    corners = [(i, [float(c) for c in corner]) for i, corner in enumerate(itertools.product((-1, 1), repeat=3))]
    got = whitening.whiten(spark.createDataFrame(corners, "vec_id long, embedding array<float>")).collect()
    table = np.zeros((8, 3))
    for r in got:
        table[r.vec_id, r.component - 1] = r.whitened
    assert np.allclose(table.T @ table / 8, np.eye(3), atol=1e-12) and got[0].explained == pytest.approx(1 / 3)


def test_huge_entries_stay_exact(spark):
    rows = [(0, [1e12, 0.5]), (1, [-1e12, 0.25]), (2, [3e11, 0.125])]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    grid = [[int(c * 1024) for c in v] for _, v in rows]
    sums = [sum(column) for column in zip(*grid)]
    for r in got:
        exact = sum((3 * c - s) ** 2 for c, s in zip(grid[r.vec_id], sums))
        assert int(r.deviation) == exact and r.identity_error < 1e-4


def test_nothing_to_whiten(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0])] * 3, schema)).count() == 0


def test_characteristic_polynomial(spark):
    matrix = [[4, 1, 0], [1, 3, 1], [0, 1, 2]]
    assert whitening.characteristic_polynomial(spark, matrix) == [-18, 24, -9, 1]


def test_language_model_trains_on_every_position(spark):
    """Words that always follow each other are all foreseen, wherever in the text they stand."""
    rows = [(i, "one two three four " * 500) for i in range(12)]  # text made up for the test
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = language_model.score(docs, language_model.fit(docs)).first()
    assert found.score / found.n_tokens > -0.1
