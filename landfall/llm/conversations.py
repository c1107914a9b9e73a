"""Repair of damaged conversations by the cheapest edits.

A sound conversation has roles ``(system? (user assistant)+)?``. Rows may be kept, given the
other role or deleted, and empty turns may be inserted; each edit has a cost. The letters of
the edits in order (``D``, ``I``, ``K``, ``R``) are a conversation's audit. Among the cheapest
repairs the one with the least audit is chosen:

1. A dynamic program runs over the places of a conversation and the states of the role
   pattern and gives the cost from each node to the end. All conversations of a batch go
   through it side by side.
2. Arcs that lie on a cheapest repair are kept. The arcs of one node carry different letters,
   so the letter's rank picks the least one. Nodes are then ranked by audits of length 1, 2,
   4 and so on: the rank for a doubled length comes from a node's rank and that of the node its
   pointer reaches, and the pointers double as well.
3. Conversations of equal rank have equal audits. Each distinct audit is read once, its
   letters all at a time, through the doubled pointers.

Texts take no part in this. They are read afterwards as a stream in order, so neither a long
conversation nor long texts are held in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.common import batch_of, map_groups
from landfall.llm.copies import WHITE_SPACE

RE_ROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
NEVER = 1 << 40
LETTERS = np.frombuffer(b" DIKR", np.uint8)

# States of the role pattern: nothing yet, after system, after user, after assistant. By state and
# role (system, user, assistant, other): the next state, or -1 where the role may not follow.
STEP = np.array([[1, 2, -1, -1], [-1, 2, -1, -1], [-1, -1, 3, -1], [-1, 2, -1, -1]])
# The state after the user or assistant turn that may follow.
FILL = np.array([2, 2, 3, 2])
STATES = np.arange(4)


def _insertions(costs: np.ndarray) -> np.ndarray:
    """Lower the costs of nodes from which inserting turns first is cheaper."""
    for _ in range(3):
        costs = np.minimum(costs, costs[:, FILL] + INSERT)
    return costs


def _arc_costs(after: np.ndarray, role: np.ndarray, bad: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """Cost to the end by deleting, keeping and re-roling a row: one row each of shape (places, 4).
    ``after`` holds the costs of the nodes behind the rows."""
    next_state = STEP[:, role].T
    undeleted = (cut * TRUNCATED + bad * NEVER)[:, None]
    keep = np.where(next_state < 0, NEVER, np.take_along_axis(after, np.maximum(next_state, 0), 1)) + undeleted
    return np.stack([after + DELETE, keep, after[:, FILL] + RE_ROLE + undeleted])


def cheapest_repairs(lengths: np.ndarray, role: np.ndarray, bad: np.ndarray, cut: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """Cost and least audit of each conversation.

    ``lengths`` are the conversations' numbers of rows; ``role`` (0 system, 1 user, 2 assistant,
    3 other), ``bad`` (must be deleted) and ``cut`` (truncated) hold their rows end to end.
    """
    n_places = lengths + 1
    last = np.cumsum(n_places) - 1  # the place behind each conversation's last row
    costs = np.full((int(n_places.sum()), 4), NEVER, np.int64)
    costs[last] = _insertions(np.array([[0, NEVER, NEVER, 0]]))
    row_of = np.arange(len(costs)) - np.repeat(np.arange(len(lengths)), n_places)  # the row that stands at a place
    by_length = np.argsort(-lengths, kind="stable")
    longer = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)) + 1)
    for back, active in enumerate(longer.tolist(), 1):
        place = last[by_length[:active]] - back
        row = row_of[place]
        costs[place] = _insertions(_arc_costs(costs[place + 1], role[row], bad[row], cut[row]).min(0))

    # The least letter among each node's cheapest arcs, and where that arc leads.
    place = np.setdiff1d(np.arange(len(costs)), last)
    row = row_of[place]
    delete, keep, re_role = np.full((3, *costs.shape), NEVER)
    delete[place], keep[place], re_role[place] = _arc_costs(costs[place + 1], role[row], bad[row], cut[row])
    kept_state = np.zeros(costs.shape, np.int64)
    kept_state[place] = STEP[:, role[row]].T
    here = np.arange(len(costs))[:, None] * 4
    cheapest = [delete == costs, costs[:, FILL] + INSERT == costs, keep == costs, re_role == costs]
    targets = [here + 4 + STATES, here + FILL, here + 4 + kept_state, here + 4 + FILL]
    at_end = np.zeros(costs.shape, bool)
    at_end[last] = costs[last] == 0
    letter = np.select([at_end, *cheapest], range(5)).ravel()
    pointer = np.select([at_end, *cheapest], [here + STATES, *targets]).ravel()

    start = (last - lengths) * 4
    rank, length, pointers = letter, (letter > 0).astype(np.int64), []
    while letter[pointer].any():
        pointers.append(pointer)
        length = length + length[pointer]
        rank = np.unique(rank * (rank.max(initial=0) + 1) + rank[pointer], return_inverse=True)[1]
        pointer = pointer[pointer]

    _, first, same = np.unique(rank[start], return_index=True, return_inverse=True)
    sizes = length[start[first]]
    node, ends = np.repeat(start[first], sizes), np.cumsum(sizes)
    step = np.arange(len(node)) - np.repeat(ends - sizes, sizes)
    for k, pointer in enumerate(pointers):
        node = np.where(step >> k & 1, pointer[node], node)
    text = LETTERS[letter[node]].tobytes().decode()
    audits = [text[end - size : end] for end, size in zip(ends.tolist(), sizes.tolist())]
    return costs.ravel()[start], [audits[k] for k in same.tolist()]


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
PLAN = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in COUNTS], ("audit", pa.string())])
PLAN_FIELDS = "conv_id bigint, " + ", ".join(f"{c} bigint" for c in COUNTS) + ", audit string"


def _plan(rows: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
    """Faults and cheapest repair of whole conversations, whose rows begin at ``starts``."""
    def column(name: str) -> np.ndarray:
        return rows.column(name).to_numpy()[real]

    real = np.ones(rows.num_rows, bool)
    real = column("real")
    group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, rows.num_rows)))[real]

    def per_group(mask: np.ndarray) -> np.ndarray:
        return np.bincount(group[mask], minlength=len(starts))

    role, blank, cut = column("role_code").astype(np.int64), column("blank"), column("cut")
    order = np.lexsort((np.arange(len(group)), column("h2"), column("h1"), group))
    said = np.stack([group, column("h1"), column("h2")])[:, order]
    repeated = np.zeros(len(group), bool)
    repeated[order[1:]] = (said[:, 1:] == said[:, :-1]).all(0)
    duplicate = repeated & ~blank
    cut = cut & ~blank & ~duplicate

    together = np.append(False, group[1:] == group[:-1])[: len(group)]
    before = np.append(3, role)[: len(role)]
    legal = ((before == 0) & (role == 1)) | ((before == 1) & (role == 2)) | ((before == 2) & (role == 1))
    numbered = rows.column("turn").is_valid().to_numpy()[real]
    turn = rows.column("turn").fill_null(0).to_numpy()[real][numbered]
    of = group[numbered]
    new = np.append(True, (of[1:] != of[:-1]) | (turn[1:] != turn[:-1]))[: len(of)]
    opens = np.append(True, of[1:] != of[:-1])[: len(of)]
    closes = np.append(of[1:] != of[:-1], True)[-len(of) :] if len(of) else opens
    gaps = np.zeros(len(starts), np.int64)
    gaps[of[opens]] = turn[closes] - turn[opens] + 1 - np.bincount(of[new], minlength=len(starts))[of[opens]]

    cost, audits = cheapest_repairs(np.bincount(group, minlength=len(starts)), role, blank | duplicate, cut)
    counts = [gaps, per_group(blank), per_group(duplicate), per_group(cut), per_group(together & ~legal), cost]
    return batch_of(PLAN, rows.column("conv_id").take(pa.array(starts)).combine_chunks(), *counts, audits)


def _measured(turns: DataFrame) -> DataFrame:
    """Turns with an order within their conversation: by turn, then role and text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # Rows without a conversation id form one conversation.
    conv = F.col("conv_id").cast("bigint")
    return turns.select(
        conv.alias("conv_id"), F.coalesce(conv, F.lit(-(2**63))).alias("conv"), F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text"),
        F.xxhash64(role, text).alias("h1"), F.xxhash64(text, role, F.lit(1)).alias("h2"),
    )


ORDER = ("turn", "role", "h1", "h2")


def plan_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of every conversation of ``turns`` (``conv_id, turn, role, text``).

    Returns ``conv_id``, ``gaps`` (missing turn numbers), the rows whose first fault is
    ``blank``, ``duplicate`` (role and text said before) or ``truncated`` (no end of sentence),
    ``illegal`` (neighbouring roles that may not follow each other), ``cost`` and ``audit``.
    Blank and duplicate rows are always deleted.

    Rows are ordered by turn, those without one first, and rows of one turn by role and text. A
    null role or text counts as empty. Conversations listed in ``conversations`` (``conv_id``)
    but without rows are returned with zeros and an empty audit. Repeated rows are duplicates.
    Other columns are ignored, and empty tables give an empty result. A conversation
    takes some hundred bytes of memory for each row, whatever the length of its texts.
    """
    bare, first = F.translate("text", WHITE_SPACE, ""), F.substring("role", 1, 1)
    code = F.when(first == "s", 0).when(first == "u", 1).when(first == "a", 2).otherwise(3)
    rows = _measured(turns).select(
        "conv_id", "conv", "turn", "role", "h1", "h2", code.cast("tinyint").alias("role_code"), (bare == "").alias("blank"),
        (~F.substring(bare, -1, 1).isin(".", "!", "?")).alias("cut"), F.lit(True).alias("real"),
    )
    if conversations is not None:
        listed = _measured(conversations.select("conv_id", *[F.lit(None).cast("string").alias(c) for c in ("turn", "role", "text")]).distinct())
        flags = [F.lit(3).cast("tinyint").alias("role_code"), *[F.lit(False).alias(c) for c in ("blank", "cut", "real")]]
        rows = rows.unionByName(listed.select("conv_id", "conv", "turn", "role", "h1", "h2", *flags))
    return map_groups(rows, "conv", _plan, PLAN_FIELDS, then=ORDER)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict | None, str, bytes, bytes]]:
    """Follow each conversation's audit over its rows: its plan, then every edit with the role
    and text that it leaves (none for a deleted row)."""
    audit, at, last = "", 0, b""

    def inserted() -> Iterator[tuple[None, str, bytes, bytes]]:
        nonlocal at, last
        while audit[at : at + 1] == "I":
            at, last = at + 1, b"assistant" if last[:1] == b"u" else b"user"
            yield None, "I", last, b""

    for batch in batches:
        for plan, role, text in zip(*[batch.column(c).to_pylist() for c in ("plan", "role", "text")]):
            if plan is not None:
                audit, at, last = plan["audit"], 0, b""
                yield plan, "", b"", b""
                yield from inserted()
                continue
            edit, at = audit[at], at + 1
            if edit != "D":
                last = role if edit == "K" else b"assistant" if last[:1] == b"u" else b"user"
            yield None, edit, last if edit != "D" else b"", text if edit != "D" else b""
            yield from inserted()


def _with_plans(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Each conversation's plan, followed by its rows in order."""
    plan = F.struct(*[F.col(c) for c in PLAN.names])
    heads = plans.select(F.coalesce("conv_id", F.lit(-(2**63))).alias("conv"), plan.alias("plan"))
    rows = _measured(turns).select("conv", "turn", F.col("role").cast("binary").alias("role"), F.col("text").cast("binary").alias("text"), "h1", "h2")
    both = rows.unionByName(heads, allowMissingColumns=True).repartition("conv")
    return both.sortWithinPartitions("conv", F.col("plan").isNull(), *ORDER).select("plan", "role", "text")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, place`` (from 1), ``edit, role, text``. Deleted rows
    are left out. ``plans`` comes from :func:`plan_repairs` over the same ``turns``."""
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, place, held, size = None, 0, [], 0
        for plan, edit, role, text in _edited(batches):
            if plan is not None:
                conv_id, place = plan["conv_id"], 0
            elif edit != "D":
                place, size = place + 1, size + len(text)
                held.append((conv_id, place, edit, role.decode(), text.decode()))
                if size > 1 << 22 or len(held) >= 10_000:
                    yield batch_of(schema, *zip(*held))
                    held, size = [], 0
        if held:
            yield batch_of(schema, *zip(*held))

    return _with_plans(turns, plans).mapInArrow(work, "conv_id bigint, place bigint, edit string, role string, text string")


def repair_digests(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``plans`` with ``repaired_sha256``: digest of the repaired ``role:text`` lines, joined by
    line breaks, taken as the rows stream by."""
    schema = PLAN.append(pa.field("repaired_sha256", pa.string()))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, mark, held = None, None, b"", []
        for plan, edit, role, text in _edited(batches):
            if plan is not None:
                if current is not None:
                    held.append((*current.values(), digest.hexdigest()))
                current, digest, mark = plan, hashlib.sha256(), b""
                if len(held) >= 10_000:
                    yield batch_of(schema, *zip(*held))
                    held = []
            elif edit != "D":
                digest.update(mark + role + b":")
                digest.update(text)
                mark = b"\n"
        if current is not None:
            held.append((*current.values(), digest.hexdigest()))
            yield batch_of(schema, *zip(*held))

    return _with_plans(turns, plans).mapInArrow(work, f"{PLAN_FIELDS}, repaired_sha256 string")
