"""Repair the turn structure of conversations at the least cost.

A conversation should be empty, or start with at most one system turn and go on
in pairs of a user and an assistant turn. Its rows may be kept, given another
role or deleted, and turns without text may be inserted. A grammar in Chomsky
normal form describes what a span of rows can become: a span is known by the
roles of its first and last turn, two neighbouring spans form a larger one if
the roles at the seam may follow each other, and a single row becomes one turn
or none. For each span and pair of roles the cheapest edits are kept, ties by
their letters, bottom-up by length.

Whether two turns may follow each other doesn't depend on anything further away,
so every repair of a span can be cut between any two of its rows. One cut for
each span therefore finds what all cuts would, and long conversations take time
in proportion to their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.arrow import slices

FOLLOWS = {"su", "ua", "au"}
ROLES = {"u": "user", "a": "assistant"}
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1  # costs
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
TURN = pa.struct([("role", pa.string()), ("text", pa.string())])
RESULT = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("audit", pa.string()), ("repaired", pa.list_(TURN))])

# What a span can become: its first and last role ("" for no turns), with cost and edits.
Cell = dict[str, tuple[int, str]]
INSERTED: Cell = {"": (0, ""), "uu": (INSERT, "I"), "aa": (INSERT, "I"), "ua": (2 * INSERT, "II"), "au": (2 * INSERT, "II")}


def join(left: Cell, right: Cell) -> Cell:
    """What two neighbouring spans can become together."""
    found: Cell = {}
    for a, (cost, edits) in left.items():
        for b, (more, further) in right.items():
            if not a or not b or a[1] + b[0] in FOLLOWS:
                key, new = (a[0] + b[1] if a and b else a or b), (cost + more, edits + further)
                if key not in found or new < found[key]:
                    found[key] = new
    return found


def row_cell(initial: str, fault: str) -> Cell:
    """What one row can become, with turns inserted around it."""
    cell: Cell = {"": (DELETE, "D")}
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault else 0
        cell.update({r + r: (REROLE + extra, "R") for r in ROLES})
        if initial in ("s", *ROLES):
            cell[initial * 2] = (KEEP + extra, "K")
    return join(join(INSERTED, cell), INSERTED)


CELLS = {(i, f): row_cell(i, f) for i in ("s", "u", "a", "") for f in ("", "blank", "duplicate", "truncated")}


def cheapest_edits(rows: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and letters of the edits for rows given by initial and fault."""
    spans = [CELLS[i if i in ("s", "u", "a") else "", f] for i, f in rows] or [INSERTED]
    while len(spans) > 1:
        spans = [join(*spans[i:i + 2]) if i + 1 < len(spans) else spans[i] for i in range(0, len(spans), 2)]
    return min(spans[0][key] for key in ("", "sa", "ua") if key in spans[0])


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn: blank, duplicate, truncated or none."""
    seen, found = set(), []
    for turn in turns:
        words = turn[1].rstrip(" \t\n\v\f\r")
        found.append("blank" if not words else "duplicate" if turn in seen else "" if words[-1] in ".!?" else "truncated")
        seen.add(turn)
    return found


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The turns after the edits. A system turn leads if their number is odd."""
    rows, left = iter(turns), []
    for edit in edits:
        row = ("", "") if edit == "I" else next(rows)
        if edit != "D":
            left.append((edit, row))
    return [row if edit == "K" else (ROLES["ua"[(i - len(left)) % 2]], row[1]) for i, (edit, row) in enumerate(left)]


def repair(turns: list[dict]) -> dict:
    """The columns of :func:`repair_conversations` for one conversation's rows in order."""
    numbers = {t["turn"] for t in turns} - {None}
    rows = [(t["role"], t["text"]) for t in turns]
    found, initials = faults(rows), [role[:1] for role, _ in rows]
    cost, edits = cheapest_edits([*zip(initials, found)])
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            **{fault: found.count(fault) for fault in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in FOLLOWS for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": edits, "repaired": [{"role": r, "text": t} for r, t in apply_edits(rows, edits)]}


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of each conversation.

    ``gaps``: turn numbers missing between the first and the last. ``blank``,
    ``duplicate`` and ``truncated``: rows without text, rows that repeat role
    and text of an earlier one, and rows that don't end in ``.``, ``!`` or
    ``?``; a row counts for the first of these it has. ``illegal``: neighbouring
    rows whose roles can't follow each other. ``cost`` and ``audit``: the edits'
    total cost and letters in order (Keep, Rerole, Delete, Insert).
    ``repaired``: roles and texts afterwards.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Rows are ordered by turn, nulls first, then by role and text. A
    null role or text counts as one blank. Rows without a ``conv_id`` form one
    conversation. Ids in ``conversations`` that have no rows in ``turns`` are
    returned with zeros and nothing to repair. A conversation is handled as a
    whole, so its text must fit one row.
    """
    row = F.struct("turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    rows = turns.select("conv_id", row.alias("row"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    grouped = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                yield pa.RecordBatch.from_pylist(
                    [{"conv_id": r["conv_id"], **repair(r["turns"])} for r in batch.to_pylist()], schema=RESULT)

    return grouped.mapInArrow(run, "conv_id long, " + ", ".join(f"{c} long" for c in COUNTS)
                              + ", audit string, repaired array<struct<role: string, text: string>>")


def digest_repairs(repairs: DataFrame) -> DataFrame:
    """``repairs`` with a hash of the repaired turns, one line ``role:text`` each, in their place."""
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repairs.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("repaired")
