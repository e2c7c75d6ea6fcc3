"""Repair of conversations whose turns are blank, repeated, cut short or out of order.

A sound conversation is empty, or starts with at most one system turn and then alternates
between user and assistant, ending with the assistant.  Edits have prices, and a repair is
a cheapest path through a lattice whose nodes are (turns read, role written last).  The
path is searched from both ends at once.  Long conversations are cut into sections that
are searched apart, so texts and lattices never gather in one task; only one letter per
turn, the audit, comes together for a conversation.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from itertools import chain, zip_longest

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfit.operators.ranking import rank_within

SECTION_TURNS = 1024
DELETE, REROLE, INSERT, CUT_SHORT = 2, 1, 5, 5  # prices; a turn that is cut short and stays costs extra
BLANK = r"[\x20\x09-\x0D]"

# The role written last: nothing yet, system, user or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
ENDS = (START, ASSISTANT)
INSERTS = [(START, USER, INSERT, "I"), (SYSTEM, USER, INSERT, "I"), (ASSISTANT, USER, INSERT, "I"), (USER, ASSISTANT, INSERT, "I")]

# A turn's code is four times its fault plus its role; role 0 is any other role.
SOUND, TRUNCATED, DUPLICATE, EMPTY = range(4)
LEGAL_PAIRS = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}


def _moves(code: int) -> list[tuple[int, int, int, str]]:
    """Ways past one turn: role written before and after, price and the edit's initial."""
    fault, role = divmod(code, 4)
    moves = [(state, state, DELETE, "D") for state in range(4)]
    if fault in (DUPLICATE, EMPTY):
        return moves
    extra = CUT_SHORT * (fault == TRUNCATED)
    for before, after, *_ in INSERTS:  # the role that may follow is the one that may be inserted
        moves.append((before, after, extra, "K") if role == after else (before, after, REROLE + extra, "R"))
    if role == SYSTEM:
        moves.append((START, SYSTEM, extra, "K"))
    return moves


MOVES = [_moves(code) for code in range(16)]
NO_PATH = (float("inf"), "")


def cheapest_edits(codes: list[int], entry: int = START, exits: tuple[int, ...] = ENDS) -> tuple[float, str]:
    """Price and initials of the cheapest edits from one end of the turns to the other.

    Dijkstra's search runs from both ends.  It goes on while a path as cheap as the best
    one may be open, so that every crossing of equal price is seen, and of these the
    alphabetically least initials win.  Two equally cheap ways to one node never start
    with each other, so the least parts make the least whole.
    """
    n = len(codes)
    labels = {(0, entry): (0, "")}, {(n, state): (0, "") for state in exits}
    heaps = [(0, 0, entry)], [(0, 0, state) for state in exits]
    settled: tuple[set, set] = set(), set()
    best = (0, "") if n == 0 and entry in exits else NO_PATH
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best[0]:
        back = heaps[1][0] < heaps[0][0]
        own, other = labels[back], labels[not back]
        _, depth, state = heapq.heappop(heaps[back])
        at = n - depth if back else depth
        if (at, state) in settled[back]:
            continue
        settled[back].add((at, state))
        cost, audit = own[at, state]
        steps = [(0, edge) for edge in INSERTS]
        if depth < n:
            steps += [(1, edge) for edge in MOVES[codes[at - 1 if back else at]]]
        for read, (before, after, price, initial) in steps:
            if (after if back else before) != state:
                continue
            node = (at - read, before) if back else (at + read, after)
            label = cost + price, initial + audit if back else audit + initial
            if label < own.get(node, NO_PATH):
                own[node] = label
                heapq.heappush(heaps[back], (label[0], depth + read, node[1]))
                if node in other:
                    first, second = (other[node], label) if back else (label, other[node])
                    best = min(best, (first[0] + second[0], first[1] + second[1]))
    return best


def written(codes: list[int], entry: int, audit: str) -> tuple[list[tuple[int | None, str | None]], int]:
    """The turns that edits leave, as (turn or None if inserted, new role or None), and the last role."""
    left, state, turn = [], entry, 0
    for initial in audit:
        if initial != "D":
            keeps_system = initial == "K" and state == START and codes[turn] % 4 == SYSTEM
            state = SYSTEM if keeps_system else ASSISTANT if state == USER else USER
            left.append((None if initial == "I" else turn, None if initial == "K" else ROLES[state]))
        turn += initial != "I"
    return left, state


def _plan(codes: list[int], entry: int, price: float, audit: str, before: int | None = None) -> dict:
    """What one section adds to the summary, and the turns it leaves."""
    faults, roles = [code // 4 for code in codes], [code % 4 for code in codes]
    pairs = zip(roles if before is None else [before, *roles], roles[1:] if before is None else roles)
    return {
        "blank": faults.count(EMPTY),
        "duplicate": faults.count(DUPLICATE),
        "truncated": faults.count(TRUNCATED),
        "illegal": sum(pair not in LEGAL_PAIRS for pair in pairs),
        "cost": int(price),
        "audit": audit,
        "left": [{"turn": turn, "role": role} for turn, role in written(codes, entry, audit)[0]],
    }


PLAN = "blank long, duplicate long, truncated long, illegal long, cost long, audit string, left array<struct<turn: int, role: string>>"
PLAN_ARROW = [(name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "cost")]
PLAN_ARROW += [("audit", pa.string()), ("left", pa.list_(pa.struct([("turn", pa.int32()), ("role", pa.string())])))]


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair conversations of one section."""
    for batch in batches:
        all_codes = batch.column("codes").to_pylist()
        plans = [_plan(codes, START, *cheapest_edits(codes)) for codes in all_codes]
        columns = [pa.array([plan[name] for plan in plans], kind) for name, kind in PLAN_ARROW]
        yield pa.RecordBatch.from_arrays([batch.column("conv"), batch.column("section"), *columns], ["conv", "section", *[name for name, _ in PLAN_ARROW]])


def _ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cheapest edits of a section between any two roles at its ends."""
    for batch in batches:
        found = []
        for codes in batch.column("codes").to_pylist():
            ways = [(a, b, *cheapest_edits(codes, a, (b,))) for a in range(4) for b in range(4)]
            found.append([{"before": a, "after": b, "cost": int(c), "audit": audit} for a, b, c, audit in ways if c < NO_PATH[0]])
        kind = pa.list_(pa.struct([("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], [*batch.schema.names, "ways"])


def _less(a: tuple, b: tuple) -> bool:
    """Whether one chain (price, audit, chain of the next section) comes before another."""
    if a[0] != b[0]:
        return a[0] < b[0]

    def initials(link):
        while link is not None:
            yield link[1]
            link = link[2]

    letters = zip_longest(chain.from_iterable(initials(a)), chain.from_iterable(initials(b)), fillvalue="")
    return next((x < y for x, y in letters if x != y), False)


def _joined(sections: pd.DataFrame) -> pd.DataFrame:
    """Choose one way through each section of a long conversation, from the last to the first."""
    sections = sections.sort_values("section")
    best: dict[int, tuple] = {state: (0, "", None, state) for state in ENDS}
    for ways in reversed(sections["ways"].tolist()):
        earlier: dict[int, tuple] = {}
        for way in ways:
            if way["after"] in best:
                onward = best[way["after"]]
                found = (way["cost"] + onward[0], way["audit"], onward, way["before"])
                if way["before"] not in earlier or _less(found, earlier[way["before"]]):
                    earlier[way["before"]] = found
        best = earlier
    link, plans, before = best[START], [], None
    for codes in sections["codes"]:
        codes = list(codes)
        plans.append(_plan(codes, link[3], link[0] - link[2][0], link[1], before))
        link, before = link[2], codes[-1] % 4
    return pd.DataFrame({"conv": sections["conv"].tolist(), "section": sections["section"].tolist(), **pd.DataFrame(plans).to_dict("list")})


def repair(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Find the cheapest edits that make every conversation sound, and apply them.

    Turns are read in the order of ``turn_col``, missing numbers first; those of one
    number by role, then by the start and the digest of their text.  A turn has at most
    one fault: blank (no text), duplicate (role and text came before) or truncated (the
    last character ends no sentence).  Blank and duplicate turns must go.  A missing role
    or text counts as one space.  Turns without a conversation id form one conversation,
    other columns are ignored, and an empty table gives two empty ones.

    Returns a summary and the repaired turns.  The summary has one row per conversation:
    ``id_col``, gaps (turn numbers left out), blank, duplicate, truncated, illegal (pairs
    of neighbours in a wrong order), cost and audit (the edits' initials in order).  The
    turns have ``id_col``, place (rises along the conversation), role and text.
    """
    text = F.coalesce(text_col, F.lit(" "))
    rows = turns.select(
        F.col(id_col).alias("conv"), F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit(" ")).alias("role"), text.alias("text")
    ).select("*", F.substring("text", 1, 64).alias("start"), F.sha2("text", 256).alias("digest"), F.monotonically_increasing_id().alias("copy"))
    ranked = rank_within(rows, ["conv"], ["turn", "role", "start", "digest", "copy"], "place", "turns")

    # The first of equal turns; (conversation, place) is unique, so no key of this join is hot.
    firsts = ranked.groupBy("conv", "role", "digest").agg(F.min("place").alias("at")).select(F.col("conv").alias("of"), "at", F.lit(True).alias("is_first"))
    marked = ranked.join(firsts, ranked.conv.eqNullSafe(F.col("of")) & (ranked.place == F.col("at")), "left")
    end = F.substring(F.regexp_replace("text", BLANK + r"+\z", ""), -1, 1)
    fault = F.when(end == "", EMPTY).when(F.col("is_first").isNull(), DUPLICATE).when(end.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(START)
    coded = marked.select("conv", "turns", "place", F.floor(F.col("place") / SECTION_TURNS).alias("section"), (fault * 4 + role).alias("code"))
    sections = coded.groupBy("conv", "section").agg(
        F.max("turns").alias("turns"), F.array_sort(F.collect_list(F.struct("place", "code"))).getField("code").alias("codes")
    )

    conv = f"conv {turns.schema[id_col].dataType.simpleString()}, section long"
    short = sections.where(F.col("turns") <= SECTION_TURNS).select("conv", "section", "codes").mapInArrow(_whole, f"{conv}, {PLAN}")
    ways = "ways array<struct<before: int, after: int, cost: long, audit: string>>"
    long = sections.where(F.col("turns") > SECTION_TURNS).select("conv", "section", "codes")
    long = long.mapInArrow(_ways, f"{conv}, codes array<int>, {ways}").groupBy("conv").applyInPandas(_joined, f"{conv}, {PLAN}")
    plans = short.unionByName(long)

    numbers = ranked.groupBy("conv", "turn").agg(F.lit(1).alias("one")).groupBy(F.col("conv").alias("of"))
    gaps = numbers.agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    audits = F.array_join(F.array_sort(F.collect_list(F.struct("section", "audit"))).getField("audit"), "")
    totals = plans.groupBy("conv").agg(*[F.sum(name).alias(name) for name in counts], audits.alias("audit"))
    summary = totals.join(gaps, totals.conv.eqNullSafe(F.col("of"))).select(F.col("conv").alias(id_col), "gaps", *counts, "audit")

    left = plans.select(F.col("conv").alias("of"), "section", F.posexplode("left").alias("step", "now")).select(
        "of", (F.col("section") * SECTION_TURNS + F.col("now.turn")).alias("at"), F.struct("section", "step").alias("order"), F.col("now.role").alias("new_role")
    )
    kept = left.join(ranked, ranked.conv.eqNullSafe(F.col("of")) & (ranked.place == F.col("at")), "left")
    repaired = kept.select(
        F.col("of").alias(id_col), F.col("order").alias("place"), F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return summary, repaired


def transcript_digests(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines: columns ``id_col``, sha256.

    ``turns`` has the columns that ``repair`` returns.  Sorted turns stream through a
    running hash, so memory doesn't grow with a conversation.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, conv, running = None, None, None
        for batch in batches:
            kind, done = batch.schema.field("conv").type, []
            for at, line in zip(batch.column("conv").to_pylist(), batch.column("line").to_pylist()):
                if running is None or at != conv:
                    if running is not None:
                        done.append((conv, running.hexdigest()))
                    conv, running = at, hashlib.sha256(line.encode())
                else:
                    running.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], kind), pa.array([d for _, d in done], pa.string())], ["conv", "sha256"])
        if running is not None:
            yield pa.RecordBatch.from_arrays([pa.array([conv], kind), pa.array([running.hexdigest()])], ["conv", "sha256"])

    lines = turns.select(F.col(id_col).alias("conv"), "place", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = lines.repartition("conv").sortWithinPartitions("conv", "place").select("conv", "line")
    return ordered.mapInArrow(digest, f"conv {turns.schema[id_col].dataType.simpleString()}, sha256 string").withColumnRenamed("conv", id_col)
