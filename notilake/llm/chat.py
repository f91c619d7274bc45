"""Repair the order of roles in conversations at the least cost, and render them.

A legal conversation may open with a system message and then alternates
between user and assistant, the assistant last.  Turns that break this
are merged with the message before them, given another role, or
separated by an empty message.  Dynamic programming over the states of that
automaton finds the cheapest repair of the whole conversation.

Conversations of any length are repaired in blocks of turns, cut from one
distributed sort so that no block is larger, whatever the turns' numbers.  The costs of
getting through a block from any state to any other form a small matrix, a
conversation's matrices are chained to find where its cheapest path enters
and leaves each block, and every block then settles its own turns.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from math import inf
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notilake.llm.tables import load
from notilake.sources import storage

BLOCK_TURNS = 1000
# Characters of a text by which turns with one number and role are dealt to the tasks of the sort.
DEALT_CHARS = 256

ROLES = ["system", "user", "assistant"]
ALIASES = {"human": "user", "prompter": "user", "bot": "assistant", "gpt": "assistant", "model": "assistant", "ai": "assistant"}
START, SYSTEM, USER, ASSISTANT = range(4)

MERGE, RELABEL, INSERT, UNKNOWN = 2, 3, 4, 1
# (from, to): cost, and the empty messages put in between.  A state followed by itself is a merge.
MOVES: dict[tuple[int, int], tuple[int, list[int]]] = {
    (START, SYSTEM): (0, []), (START, USER): (0, []), (START, ASSISTANT): (INSERT, [USER]),
    (SYSTEM, SYSTEM): (MERGE, []), (SYSTEM, USER): (0, []), (SYSTEM, ASSISTANT): (INSERT, [USER]),
    (USER, USER): (MERGE, []), (USER, ASSISTANT): (0, []),
    (ASSISTANT, ASSISTANT): (MERGE, []), (ASSISTANT, USER): (0, []),
}
# What it costs to end in a state, and the empty messages that complete the conversation.
ENDS = {SYSTEM: (2 * INSERT, [USER, ASSISTANT]), USER: (INSERT, [ASSISTANT]), ASSISTANT: (0, [])}


def state_of(role: str | None) -> int | None:
    """The state that a role names, or None if it is unknown."""
    name = (role or "").strip().lower()
    name = ALIASES.get(name, name)
    return ROLES.index(name) + 1 if name in ROLES else None


def advance(costs: list[float], role: str | None) -> tuple[list[float], list[int]]:
    """Least cost of each state after one more turn, and the state before it."""
    own, after, before = state_of(role), [inf] * 4, [START] * 4
    for (a, b), (move, _) in MOVES.items():
        cost = costs[a] + move + (UNKNOWN if own is None else RELABEL * (own != b))
        if cost < after[b]:
            after[b], before[b] = cost, a
    return after, before


def cheapest(roles: list[str | None], entry: int, leave: int) -> list[int]:
    """The state of each turn on the cheapest path from ``entry`` to ``leave``."""
    costs, steps = [0 if s == entry else inf for s in range(4)], []
    for role in roles:
        costs, before = advance(costs, role)
        steps.append(before)
    path = [leave]
    for before in reversed(steps[1:]):
        path.append(before[path[-1]])
    return path[::-1]


def message(state: int, text: str = "") -> str:
    return f"<|im_start|>{ROLES[state - 1]}\n{text}"


END = "<|im_end|>\n"


def rendered(path: list[int], texts: list[str | None], entry: int, final: bool) -> Iterator[tuple[str, str, int, str]]:
    """(role, action, empty messages added, text) of each turn; the texts of all turns in order make up the conversation."""
    for i, (state, text) in enumerate(zip(path, texts)):
        if state == entry:
            action, added, piece = "merge", [], "\n" + (text or "")
        else:
            added = MOVES[entry, state][1]
            action = "insert" if added else "keep"
            piece = (END if entry != START else "") + "".join(message(s) + END for s in added) + message(state, text or "")
        if final and i == len(path) - 1:
            closing = ENDS[state][1]
            piece += END + "".join(message(s) + END for s in closing)
            added = added + closing
        entry = state
        yield ROLES[state - 1], action, len(added), piece


def groups(batches: Iterable[pa.RecordBatch], *keys: str) -> Iterator[tuple[tuple, list[dict]]]:
    """Consecutive rows with equal keys, across batches."""
    rows = chain.from_iterable(b.to_pylist() for b in batches)
    return ((k, list(g)) for k, g in groupby(rows, itemgetter(*keys)))


def block_costs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cost of passing each block, from every state to every other."""
    for (conv, block), rows in groups(batches, "conv_id", "block"):
        table = []
        for entry in range(4):
            costs = [0 if s == entry else inf for s in range(4)]
            for row in rows:
                costs, _ = advance(costs, row["role"])
            table += costs
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv, "block": block, "costs": table}],
            pa.schema([("conv_id", pa.int64()), ("block", pa.int64()), ("costs", pa.list_(pa.float64()))]))


def block_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where each conversation's cheapest path enters and leaves its blocks."""
    rows = chain.from_iterable(b.to_pylist() for b in batches)
    for conv, blocks in groupby(rows, itemgetter("conv_id")):
        costs, steps, numbers = [0, inf, inf, inf], [], []
        for row in blocks:
            table = row["costs"]
            before = [min(range(4), key=lambda a: costs[a] + table[4 * a + b]) for b in range(4)]
            costs = [costs[a] + table[4 * a + b] for b, a in enumerate(before)]
            steps.append(before)
            numbers.append(row["block"])
        leave, out = min(ENDS, key=lambda s: (costs[s] + ENDS[s][0], -s)), []
        for i in reversed(range(len(steps))):
            entry = steps[i][leave]
            out.append({"conv_id": conv, "block": numbers[i], "entry": entry, "leave": leave, "final": i == len(steps) - 1})
            leave = entry
        yield pa.RecordBatch.from_pylist(out, pa.schema([
            ("conv_id", pa.int64()), ("block", pa.int64()), ("entry", pa.int32()), ("leave", pa.int32()), ("final", pa.bool_())]))


REPAIRED = "conv_id long, turn long, place long, role string, original_role string, action string, n_added int, rendered string"


def repaired_turns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repaired and rendered turns of each block."""
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("original_role", pa.string()),
                        ("action", pa.string()), ("n_added", pa.int32()), ("rendered", pa.string())])
    for (conv, _), rows in groups(batches, "conv_id", "block"):
        first = rows[0]
        path = cheapest([r["role"] for r in rows], first["entry"], first["leave"])
        pieces = rendered(path, [r["text"] for r in rows], first["entry"], first["final"])
        out = [{"conv_id": conv, "turn": r["turn"], "place": r["place"], "role": role, "original_role": r["role"],
                "action": "relabel" if action == "keep" and state_of(r["role"]) != state else action,
                "n_added": added, "rendered": text}
               for r, state, (role, action, added, text) in zip(rows, path, pieces)]
        yield pa.RecordBatch.from_pylist(out, schema)


def in_blocks(turns: DataFrame) -> DataFrame:
    """The turns with a ``place`` in the order of all and a ``block`` of at most ``BLOCK_TURNS`` places, written once.

    Places rise over the whole table and are gapless within a task of the sort, so
    neither missing ids nor repeated turn numbers make a block larger.
    """
    start = F.left("text", F.lit(DEALT_CHARS))
    # Turns that are equal throughout can go to any task; longer texts with the same start come after them.
    spread = F.when(F.coalesce(F.length("text"), F.lit(0)) <= DEALT_CHARS, F.monotonically_increasing_id())
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text", spread.alias("spread"))
    placed = rows.repartitionByRange("conv_id", "turn", "role", start, F.asc_nulls_last("spread")).sortWithinPartitions(
        "conv_id", "turn", "role", "text").drop("spread").withColumn("place", F.monotonically_increasing_id())
    path = storage.scratch_dir(turns.sparkSession, "conversations")
    placed.withColumn("block", F.floor(F.col("place") / BLOCK_TURNS)).write.parquet(path)
    return turns.sparkSession.read.parquet(path)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Each turn with its repaired role and its part of the rendered conversation.

    The ``rendered`` texts of a conversation, joined in the order of ``place``,
    are the whole of it.  Turns with one number are ordered by role and text;
    a null turn comes first, a null text is empty, an unknown or null role
    takes whichever role costs least.  Turns without a conversation id form one
    conversation.
    """
    storage.checkpoint_root(turns.sparkSession)
    rows = in_blocks(turns)
    order = ["conv_id", "block", "place"]
    in_order = rows.select(*order, "role").repartition("conv_id", "block").sortWithinPartitions(*order)
    costs = in_order.mapInArrow(block_costs, "conv_id long, block long, costs array<double>")
    ends = costs.repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(
        block_ends, "conv_id long, block long, entry int, leave int, final boolean"
    ).withColumnsRenamed({"conv_id": "_conv", "block": "_block"}).checkpoint()
    joined = rows.join(ends, rows["conv_id"].eqNullSafe(ends["_conv"]) & (rows["block"] == ends["_block"]))
    return joined.drop("_conv", "_block").repartition("conv_id", "block").sortWithinPartitions(*order).mapInArrow(
        repaired_turns, REPAIRED)


def repaired_conversations(spark: SparkSession, root: str) -> DataFrame:
    """All conversations with legal roles, as rendered turns."""
    return repair_conversations(load(spark, root, "conversations"))
