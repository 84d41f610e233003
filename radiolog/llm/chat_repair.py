"""Repair the order of roles in chat conversations at the least cost, and render them.

A legal conversation may start with a system turn, then user and assistant take turns, and
the assistant has the last word. Dynamic programming over this automaton chooses for every
turn whether to keep it, give it another role or merge it into the turn before, and where to
insert an empty turn. The costs of a run of turns form a small table from state to state;
tables of consecutive runs combine, so a very long conversation is worked on in parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolog.llm.scratch import read_corpus_table, stored

#: States are the role of the last turn; the first is the start of the conversation.
STATES = ("start", "system", "user", "assistant")
FOLLOWERS = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
MERGE, RELABEL, INSERT = 1, 2, 3
#: A turn of an unknown role takes any role at this price.
NAME_UNKNOWN = 1
#: Turns of a conversation that are repaired together.
PART = 1 << 10
_CODES = {"system": 1, "user": 2, "human": 2, "assistant": 3, "gpt": 3, "bot": 3, "model": 3}


@lru_cache(maxsize=None)
def _moves(role: int) -> tuple[tuple[int, int, int, int, int], ...]:
    """All ways to take a turn of this role: (from state, to state, cost, inserted role or
    0, whether it is merged)."""

    def price(new: int) -> int:
        return 0 if role == new else RELABEL if role else NAME_UNKNOWN

    moves = []
    for state, following in FOLLOWERS.items():
        if state:
            moves.append((state, state, MERGE + price(state), 0, 1))
        for new in following:
            moves.append((state, new, price(new), 0, 0))
            moves += [(state, after, INSERT + price(after), new, 0) for after in FOLLOWERS[new]]
    return tuple(sorted(moves, key=lambda m: m[2]))


@lru_cache(maxsize=4096)
def run_costs(roles: str) -> tuple[float, ...]:
    """Least cost of taking the turns ``roles`` (a digit each) from any state to any."""
    table = []
    for begin in range(4):
        costs = [0.0 if s == begin else float("inf") for s in range(4)]
        for role in roles:
            after = [float("inf")] * 4
            for a, b, cost, _, _ in _moves(int(role)):
                after[b] = min(after[b], costs[a] + cost)
            costs = after
        table += costs
    return tuple(table)


@lru_cache(maxsize=4096)
def run_steps(roles: str, begin: int, end: int) -> tuple[tuple[int, int, int, int], ...]:
    """The cheapest moves from ``begin`` to ``end``: for each turn its new role, the role
    inserted before it or 0, whether it is merged, and the cost."""
    costs, back = {begin: 0}, []
    for role in roles:
        best: dict[int, tuple[int, tuple]] = {}
        for move in _moves(int(role)):
            if move[0] in costs and (move[1] not in best or costs[move[0]] + move[2] < best[move[1]][0]):
                best[move[1]] = costs[move[0]] + move[2], move
        back.append({s: m for s, (_, m) in best.items()})
        costs = {s: c for s, (c, _) in best.items()}
    steps, state = [], end
    for moves in reversed(back):
        before, _, cost, inserted, merged = moves[state]
        steps.append((state, inserted, merged, cost))
        state = before
    return tuple(reversed(steps))


def _path(tables: list[tuple[float, ...]]) -> list[int]:
    """The states at the borders of consecutive runs on the cheapest way through all. A
    conversation that ends with another role than the assistant pays for an insertion."""
    costs, back = [0.0, *[float("inf")] * 3], []
    for table in tables:
        options = [[(costs[a] + table[4 * a + b], a) for a in range(4)] for b in range(4)]
        back.append([min(o)[1] for o in options])
        costs = [min(o)[0] for o in options]
    end = min((costs[s] + (0, 2 * INSERT, INSERT, 0)[s], -s) for s in (1, 2, 3))[1] * -1
    path = [end]
    for choice in reversed(back):
        path.append(choice[path[-1]])
    return path[::-1]


def _run_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        costs = [run_costs(x) for x in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(costs, pa.list_(pa.float64()))], ["conv_key", "part", "roles", "costs"])


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = [_path([p["costs"] for p in parts]) for parts in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(paths, pa.list_(pa.int32()))], ["conv_key", "parts", "path"])


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([(c, pa.int32()) for c in ("role", "inserted", "merged", "cost")]))
    for batch in batches:
        steps = [
            [dict(zip(("role", "inserted", "merged", "cost"), s)) for s in run_steps(*x)]
            for x in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)))
        ]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(steps, kind), batch.column(5)], ["conv_key", "part", "steps", "last"])


def _turn(role, text):
    """A turn in the template, but for its closing mark."""
    return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), text)


def _plain(text):
    """A text in which the template's marks are no marks any more."""
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "< |$1|>")


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """Repair ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns a row for each turn: its place ``at`` in the order of all rows, the repaired
    ``role``, the empty turn ``inserted`` before it, whether it is ``merged`` into the turn
    before, the ``cost`` (with that of empty turns added at the end), and ``rendered``, its piece of the chat template. The pieces of a
    conversation joined in the order of ``at`` are the whole rendered conversation. Marks of
    the template inside a text get a space, as in ``< |im_end|>``, so no text makes a turn.

    Turns are ordered by ``turn``, then role and text; rows that repeat all four count once.
    Unknown and null roles take the cheapest role that fits, null texts are empty, turns
    without a number come first, and those without ``conv_id`` form one conversation. Other
    columns are ignored.
    """
    columns = ["conv_id", "turn", "role", "text"]
    role = F.lower(F.trim("role"))
    code = F.coalesce(F.create_map(*[F.lit(x) for pair in _CODES.items() for x in pair])[role], F.lit(0))
    rows = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", _plain(F.coalesce("text", F.lit(""))).alias("text")
    )
    rows = rows.distinct().withColumn("conv_key", F.coalesce("conv_id", F.lit(-(2**63)))).withColumn("code", code)
    # Range partitions deal even one huge conversation to many tasks, in order.
    turns = stored(rows.repartitionByRange("conv_key", *columns[1:]).sortWithinPartitions("conv_key", *columns[1:]).withColumn("at", F.monotonically_increasing_id()))
    turns = turns.withColumn("part", F.floor(F.col("at") / PART))

    runs = turns.groupBy("conv_key", "part").agg(F.sort_array(F.collect_list(F.struct("at", "code"))).alias("x"))
    runs = runs.select("conv_key", "part", F.array_join("x.code", "").alias("roles"))
    runs = stored(runs.mapInArrow(_run_tables, "conv_key long, part long, roles string, costs array<double>"))
    paths = runs.groupBy("conv_key").agg(F.sort_array(F.collect_list(F.struct("part", "costs"))).alias("parts"))
    paths = paths.mapInArrow(_borders, "conv_key long, parts array<struct<part:long,costs:array<double>>>, path array<int>")
    borders = paths.select("conv_key", "path", F.posexplode("parts.part").alias("i", "part")).select(
        "conv_key", "part", F.col("path")[F.col("i")].alias("begin"), F.col("path")[F.col("i") + 1].alias("end"), (F.col("i") == F.size("path") - 2).alias("last")
    )
    joined = runs.join(borders, ["conv_key", "part"]).select("conv_key", "part", "roles", "begin", "end", "last")
    steps = joined.mapInArrow(_steps, "conv_key long, part long, steps array<struct<role:int,inserted:int,merged:int,cost:int>>, last boolean")
    starts = turns.groupBy("conv_key", "part").agg(F.min("at").alias("start"))
    steps = steps.join(starts, ["conv_key", "part"]).select(
        F.posexplode("steps").alias("i", "step"), "start", (F.col("last") & (F.col("i") == F.size("steps") - 1)).alias("ends"), "conv_key", "part"
    )
    steps = steps.select((F.col("start") + F.col("i")).alias("at"), "step", "ends", (F.col("start") + F.col("i")).alias("_at"))

    names, close = F.array(*[F.lit(x) for x in STATES]), "<|im_end|>\n"
    first = F.col("turns_before") == 0
    opened = F.concat(
        F.when(first, "").otherwise(close),
        F.when(F.col("step.inserted") > 0, F.concat(_turn(names[F.col("step.inserted")], F.lit("")), F.lit(close))).otherwise(""),
        _turn(names[F.col("step.role")], F.col("text")),
    )
    missing = F.when(F.col("ends"), 3 - F.col("step.role")).otherwise(0)
    answer, question = (F.concat(_turn(F.lit(x), F.lit("")), F.lit(close)) for x in ("assistant", "user"))
    added = F.when(missing == 2, F.concat(question, answer)).when(missing == 1, answer).otherwise("")
    tail = F.when(F.col("ends"), F.concat(F.lit(close), added)).otherwise("")
    heads = turns.groupBy("conv_key").agg(F.min("at").alias("head"))
    whole = turns.join(steps, "at").join(heads, "conv_key").withColumn("turns_before", F.col("at") - F.col("head"))
    piece = F.when(F.col("step.merged") == 1, F.concat(F.lit("\n\n"), F.col("text"))).otherwise(opened)
    return whole.select(
        "conv_id",
        "turn",
        "at",
        names[F.col("step.role")].alias("role"),
        F.when(F.col("step.inserted") > 0, names[F.col("step.inserted")]).alias("inserted"),
        (F.col("step.merged") == 1).alias("merged"),
        (F.col("step.cost") + INSERT * missing).alias("cost"),
        F.concat(piece, tail).alias("rendered"),
    )


def training_chats(spark: SparkSession, root: str) -> DataFrame:
    """All conversations of a data root, repaired and rendered turn by turn."""
    return repaired_turns(read_corpus_table(spark, root, "conversations"))
