"""Repairs the order of roles in conversations at the least cost, and renders them for training.

A legal conversation follows an automaton: an optional system turn, then user and assistant in
turn, with tool results between assistant turns, and an assistant turn at the end. Dynamic
programming over its states picks, for all turns together, the cheapest mix of relabelling a turn,
merging it into the one before, and inserting empty turns.

Turns are sorted over the whole table, so a very long conversation spans partitions. The cheapest
cost from any state to any other over a stretch of turns is a small matrix; those of the stretches
at partition borders tell each partition in which states its first and last stretch begin and end.
Every turn becomes one fragment of text; a conversation is its fragments in order. A mark has one bar
behind its "<"; where a text has "<|", it gets a second bar, so no text can open or close a turn, and
taking one bar away gives the text back.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.sources.workspace import shared_dir

STATES = ["start", "system", "user", "assistant", "tool"]
FOLLOWS = {"start": ["system", "user"], "system": ["user"], "user": ["assistant"], "assistant": ["user", "tool"], "tool": ["assistant"]}
MERGE, INSERT, RELABEL = 1.0, 2.0, 3.0
OPEN, CLOSE = "<|{}|>\n", "<|end|>\n"
_COLUMNS = "conv_id long, turn long, role string, place long, new_role string, merged boolean, inserted int, fragment string"


def _ways() -> dict[tuple[int, int], list[int]]:
    """The fewest states to insert between two states, where there is a way."""
    ways: dict[tuple[int, int], list[int]] = {(a, STATES.index(x)): [] for a, s in enumerate(STATES) for x in FOLLOWS[s]}
    for _ in STATES:
        for (a, b), way in list(ways.items()):
            for x in FOLLOWS[STATES[b]]:
                ways.setdefault((a, STATES.index(x)), [*way, b])
    return ways


WAYS = _ways()
STEP = np.array([[MERGE if a == b > 0 else INSERT * len(WAYS[a, b]) if (a, b) in WAYS else np.inf for b in range(len(STATES))] for a in range(len(STATES))])
LAST = STATES.index("assistant")
FINISH = np.array([0.0 if a == LAST else INSERT * (len(WAYS[a, LAST]) + 1) for a in range(len(STATES))])


def _turn(role: int) -> np.ndarray:
    """What it costs to go from any state to any other by a turn that was given this role; 0 is an unknown one."""
    return STEP + np.where(np.arange(len(STATES)) == role, 0.0, RELABEL)


TURNS = [_turn(role) for role in range(len(STATES))]


def stretch(roles: bytes) -> np.ndarray:
    """The least cost from any state to any other over a stretch of turns."""
    cost = np.where(np.eye(len(STATES), dtype=bool), 0.0, np.inf)
    for role in roles:
        cost = (cost[:, :, None] + TURNS[role][None]).min(1)
    return cost


@lru_cache(maxsize=50_000)
def repaired(roles: bytes, begin: int = 0, end: int | None = None) -> bytes:
    """The state of every turn on the cheapest way from ``begin`` to ``end``, or to the conversation's end."""
    cost, back = np.where(np.arange(len(STATES)) == begin, 0.0, np.inf), []
    for role in roles:
        ways = cost[:, None] + TURNS[role]
        back.append(ways.argmin(0))
        cost = ways.min(0)
    states = [int((cost + FINISH).argmin()) if end is None else end]
    for came in reversed(back[1:]):
        states.append(int(came[states[-1]]))
    return bytes(reversed(states))


def _codes(roles: pa.Array) -> np.ndarray:
    known = {role: i for i, role in enumerate(STATES) if i}
    return np.array([known.get((role or "").strip().lower(), 0) for role in roles.to_pylist()], np.uint8)


def _starts(ids: pa.Array) -> np.ndarray:
    """Where conversations start in a sorted column; rows without id are one conversation."""
    missing, number = ids.is_null().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy(zero_copy_only=False)
    return np.flatnonzero(np.append(True, (number[1:] != number[:-1]) | (missing[1:] != missing[:-1])))


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Id and cost matrix of a partition's first and last stretch; one row if they are the same."""
    found, current, roles = [], None, b""
    for batch in batches:
        ids, codes = batch.column(0), _codes(batch.column(1))
        starts = _starts(ids) if batch.num_rows else []
        for a, b in zip(starts, [*starts[1:], batch.num_rows]):
            if current is not None and current != (ids[a].as_py(),):
                if not found:
                    found.append((current[0], stretch(roles)))
                roles = b""
            current, roles = (ids[a].as_py(),), roles + codes[a:b].tobytes()
    if current is not None:
        found.append((current[0], stretch(roles)))
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([TaskContext.get().partitionId()] * len(found), pa.int32()), "last": [i == len(found) - 1 for i in range(len(found))],
            "conv_id": pa.array([x for x, _ in found], pa.int64()), "cost": [x.ravel().tolist() for _, x in found]})


def _border_states(rows: list) -> dict[int, tuple[int, int | None]]:
    """Of partitions: the state in which the first stretch begins, and in which the last ends if its conversation goes on."""
    begin, end = {r["part"]: 0 for r in rows}, dict.fromkeys((r["part"] for r in rows))
    rows = sorted(rows, key=lambda r: (r["part"], r["last"]))
    chain: list = []
    for r, after in zip(rows, [*rows[1:], None]):
        chain.append(r)
        if after is not None and after["part"] != r["part"] and after["conv_id"] == r["conv_id"]:
            continue
        costs = [np.where(np.arange(len(STATES)) == 0, 0.0, np.inf)]
        for x in chain:
            costs.append((costs[-1][:, None] + np.array(x["cost"]).reshape(len(STATES), -1)).min(0))
        state = int((costs[-1] + FINISH).argmin())
        for k in range(len(chain) - 1, 0, -1):
            state = int((costs[k] + np.array(chain[k]["cost"]).reshape(len(STATES), -1)[:, state]).argmin())
            end[chain[k - 1]["part"]], begin[chain[k]["part"]] = state, state
        chain = []
    return {part: (begin[part], end[part]) for part in begin}


def repair(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """Every turn with its new role and its fragment of the rendered conversation.

    ``place`` orders the fragments: those of a conv_id in this order, put together, are the rendered
    conversation. ``inserted`` counts the empty turns that come before this one. Turns are ordered by
    turn, role and text, so repeated rows stand together and are merged; a NULL turn comes first, a
    NULL or unknown role gets the cheapest one, a NULL text is empty. Turns without conv_id make one
    conversation.
    """
    shared_dir(spark)
    order = ["conv_id", "turn", "role", "text"]
    turns = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))
    turns = turns.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()  # both passes must see the same partitions
    borders = turns.select("conv_id", "role").mapInArrow(_borders, "part int, last boolean, conv_id long, cost array<double>").collect()  # two rows a partition at most
    states = _border_states(borders)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        begin, end = states.get(part, (0, None))
        rest, place = None, part << 33
        for batch in _closed(batches):
            if batch is not None:
                rest = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            if rest is None or not len(rest):
                continue
            own = rest.combine_chunks()
            starts = _starts(own["conv_id"].combine_chunks() if own["conv_id"].num_chunks != 1 else own["conv_id"].chunk(0))
            cut = len(own) if batch is None else int(starts[-1])  # the last conversation may go on in the next batch
            rest = own.slice(cut)
            if not cut:
                continue
            own, bounds = own.slice(0, cut), [*starts[starts < cut], cut]
            codes, texts = _codes(own["role"]), own["text"].to_pylist()
            columns: list[list] = [[], [], [], []]
            for a, b in zip(bounds, bounds[1:]):
                goes_on = end if batch is None and b == cut else None
                before = begin
                for i, state in enumerate(repaired(codes[a:b].tobytes(), begin, goes_on), a):
                    merged = state == before
                    way = [] if merged else WAYS[before, state]
                    text = (texts[i] or "").replace("<|", "<||")
                    fragment = "\n" + text if merged else CLOSE * (before > 0) + "".join(OPEN.format(STATES[x]) + CLOSE for x in way) + OPEN.format(STATES[state]) + text
                    if i == b - 1 and goes_on is None:
                        final = [] if state == LAST else [*WAYS[state, LAST], LAST]
                        fragment += CLOSE + "".join(OPEN.format(STATES[x]) + CLOSE for x in final)
                    for column, x in zip(columns, (STATES[state], merged, len(way), fragment)):
                        column.append(x)
                    before = state
                begin = 0
            places = pa.array(np.arange(place, place + cut))
            place += cut
            out = pa.Table.from_arrays([own["conv_id"], own["turn"], own["role"], places, pa.array(columns[0], pa.string()), pa.array(columns[1], pa.bool_()), pa.array(columns[2], pa.int32()), pa.array(columns[3], pa.string())], names=[x.split()[0] for x in _COLUMNS.split(", ")])
            yield from out.to_batches()

    return turns.mapInArrow(run, _COLUMNS)


def _closed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches, then None."""
    yield from batches
    yield None
