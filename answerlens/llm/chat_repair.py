"""Repair of conversations whose turns are missing, repeated, cut off or under the wrong role.

A sound conversation is an optional system turn and then user and assistant in
turns.  Every conversation is aligned to that pattern by edit distance: one
Wagner-Fischer table against the longest pattern gives the cost of every length,
since a shorter pattern is the end of a longer one.  A quick repair gives a first
cost; cells that only a dearer repair could pass are left out (Ukkonen's band).  Of
the lengths that cost least, the edits are traced back and their initials compared.

Turns are dealt out by ranges of (conversation, turn), so one with very many turns
spreads over many tasks.  Each task cuts its turns into parts.  A part that is not a
whole conversation is aligned for every state in which the pattern can enter and
leave it, and the cheapest way through all parts of the conversation is then chosen
from those costs alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerlens.session import reuse

PART = 2048  # turns in a part
FAR = 1 << 29  # stands for a cost that can't be
KEEP, REROLE, DELETE, INSERT = "KRDI"
# Where the pattern can stand: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
END = -1
FOUND = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
TURNS = "array<struct<role:string,text:string>>"
PARTS = ("part long, whole boolean, first_turn long, last_turn long, n_turns long, first_role string, last_role string, blank long, duplicate long, "
         f"truncated long, illegal long, said {TURNS}, ways array<struct<enters:long,edits:string,leaves:long,cost:long>>")


# -- aligning one part -------------------------------------------------------------------

class Alignment:
    """Costs of turning the last turns of a part into the last characters of ``...uaua``.

    ``turns`` has one letter for each turn: the initial of its role or ``o``, upper case
    if it is truncated, or ``x`` if it must go.  What every repair pays, 4 for each ``x``
    and 3 for each truncated turn, is left out: deleting a truncated turn then costs 1.
    """

    def __init__(self, turns: str, leaves: int, closed: bool, most: int):
        self.turns, (self.last, self.other) = turns, ("ua" if leaves == USER else "au")
        rest = np.cumsum([c != "x" for c in turns[::-1]])[::-1] if turns else []
        width = (int(rest[0]) if len(turns) else 0) + most // 3 + 2
        steps = 3 * np.arange(width, dtype=np.int32)
        table = np.full((len(turns) + 1, width), FAR, np.int32)
        table[-1, 0] = 0
        if closed:  # turns may be added after the last one
            table[-1, :most // 3 + 1] = steps[:most // 3 + 1]
        for i in reversed(range(len(turns))):
            low, high = max(0, int(rest[i]) - most), min(width, int(rest[i]) + most // 3 + 1)
            row = table[i + 1, low:high] + self.deleting(i)
            if turns[i] != "x":
                said = turns[i].lower()
                swap = np.where(np.arange(low, high) % 2 == 1, 3 * (said != self.last), 3 * (said != self.other))
                before = table[i + 1, low - 1:high - 1] if low else np.concatenate([[FAR], table[i + 1, :high - 1]])
                row = np.minimum(row, before + swap)
            table[i, low:high] = np.minimum(FAR, np.minimum.accumulate(row - steps[low:high]) + steps[low:high])
        self.table = table.tolist() if table.size < 10_000 else table  # lists are faster, arrays smaller

    def deleting(self, i: int) -> int:
        return 0 if self.turns[i] == "x" else 1 if self.turns[i].isupper() else 4

    def trace(self, i: int, left: int) -> str:
        """Initials of the cheapest edits from turn ``i`` on that give ``left`` more characters; the first in the alphabet."""
        table, turns, edits = self.table, self.turns, []
        while i < len(turns) or left:
            cost = table[i][left]
            if i < len(turns) and table[i + 1][left] + self.deleting(i) == cost:
                edits.append(DELETE)
                i += 1
            elif left and table[i][left - 1] + 3 == cost:
                edits.append(INSERT)
                left -= 1
            else:
                edits.append(KEEP if turns[i].lower() == (self.last if left % 2 else self.other) else REROLE)
                i, left = i + 1, left - 1
        return "".join(edits)


def quick_cost(turns: str, state: int) -> int:
    """Cost of a repair that adds a turn wherever the expected one is missing."""
    cost = 0
    for c in turns.lower().replace("x", ""):
        expected = "a" if state == USER else "u"
        if c == "s" and state == START:
            state = SYSTEM
            continue
        cost += 3 * (c != expected)
        kept = c if c in "ua" else expected
        state = USER if kept == "u" else ASSISTANT
    return cost + 6


@lru_cache(maxsize=3)
def alignment(turns: str, leaves: int, closed: bool) -> Alignment:
    return Alignment(turns, leaves, closed, max(quick_cost(turns, state) for state in (START, SYSTEM, USER, ASSISTANT)) + 6)


def ways_to(turns: str, enters: int, leaves: int, closed: bool) -> tuple[int, str] | None:
    """Cheapest cost and edits from one state of the pattern to another; None if there is no way."""
    cost = [0]  # of deleting all turns before each one
    for i in range(len(turns)):
        cost.append(cost[-1] + (0 if turns[i] == "x" else 1 if turns[i].isupper() else 4))
    gone = cost[-1], DELETE * len(turns)
    systems = [i for i, c in enumerate(turns) if c in "sS"] if enters == START else []
    if leaves == START:
        return gone if enters == START else None
    if leaves == SYSTEM:
        kept = [(cost[i] + cost[-1] - cost[i + 1], DELETE * i + KEEP + DELETE * (len(turns) - i - 1)) for i in systems]
        return min(kept + ([gone] if enters == SYSTEM else []), default=None)
    align = alignment(turns, leaves, closed)
    # The length of the rest tells which turn it begins with.
    odd = align.last == ("a" if enters == USER else "u")
    found = [(int(c), 0, n) for n, c in enumerate(align.table[0]) if n % 2 == odd and (n or enters == leaves)]
    for i in systems:  # all before the kept system turn goes
        found += [(cost[i] + int(c), i + 1, n) for n, c in enumerate(align.table[i + 1]) if n and n % 2 == (align.last == "u")]
    least = min((f[0] for f in found), default=FAR)
    if least >= FAR:
        return None
    return least, min((DELETE * (i - 1) + KEEP if i else "") + align.trace(i, n) for c, i, n in found if c == least)


@lru_cache(maxsize=200_000)
def whole_repair(turns: str) -> tuple[int, str]:
    """Cost and edits of a whole conversation."""
    return min(ways_to(turns, START, leaves, True) for leaves in (START, ASSISTANT))


def all_ways(turns: str) -> list[dict]:
    """Every way through a part, and from it to the end of the conversation; sorted by edits for each state it enters in.

    A way through never ends with an added turn (the next part begins with it), so of
    two ways from one state neither's edits begin the other's, and their order
    decides whatever follows.
    """
    ways = []
    for enters in (START, SYSTEM, USER, ASSISTANT):
        for leaves in (START, SYSTEM, USER, ASSISTANT):
            found = ways_to(turns, enters, leaves, False)
            if found:
                ways.append((enters, found[1], leaves, found[0]))
        ends = [ways_to(turns, enters, leaves, True) for leaves in (START, ASSISTANT)]
        cost, edits = min(e for e in ends if e)
        ways.append((enters, edits, END, cost))
    return [{"enters": a, "edits": e, "leaves": b, "cost": c} for a, e, b, c in sorted(ways)]


def apply_edits(turns: list[tuple], edits: str, state: int) -> list[dict]:
    """The turns that the edits leave."""
    out, rows = [], iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(rows)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = "assistant" if state == USER else "user"
        out.append({"role": role, "text": text})
        state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
    return out


# -- parts of conversations ----------------------------------------------------------------

BLANKS = " \t\n\x0b\x0c\r"


def fault(text: str, again: bool) -> str:
    said = text.rstrip(BLANKS)
    return "blank" if not said else "duplicate" if again else "truncated" if said[-1] not in ".!?" else ""


def letter(role: str, found: str) -> str:
    """A turn as :class:`Alignment` takes it."""
    if found in ("blank", "duplicate"):
        return "x"
    initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
    return initial.upper() if found else initial


def illegal(roles: list[str]) -> int:
    return sum(a[:1] + b[:1] not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


def measured_part(rows: list[tuple], number: int, whole: bool) -> dict:
    """What is known of a part from its (turn, role, text, seen earlier) rows alone."""
    faults = [fault(text, again) for _, _, text, again in rows]
    roles, turns = [r[1] for r in rows], [r[0] for r in rows if r[0] is not None]
    said = "".join(letter(role, f) for role, f in zip(roles, faults))
    paid = 4 * said.count("x") + 3 * faults.count("truncated")
    if whole:
        cost, edits = whole_repair(said) if len(said) < 100 else whole_repair.__wrapped__(said)
        ways = [{"enters": START, "edits": edits, "leaves": END, "cost": cost + paid}]
    else:
        ways = [way | {"cost": way["cost"] + paid} for way in all_ways(said)]
    return {"part": number, "whole": whole, "first_turn": turns[0] if turns else None, "last_turn": turns[-1] if turns else None,
            "n_turns": len(set(turns)), "first_role": roles[0], "last_role": roles[-1], **{f: faults.count(f) for f in FOUND[1:4]},
            "illegal": illegal(roles), "said": [{"role": role, "text": text} for _, role, text, _ in rows], "ways": ways}


def arrow_types():
    import pyarrow as pa

    whole, text = pa.int64(), pa.string()
    turns = pa.list_(pa.struct([("role", text), ("text", text)]))
    ways = pa.list_(pa.struct([("enters", whole), ("edits", text), ("leaves", whole), ("cost", whole)]))
    return {"part": whole, "whole": pa.bool_(), "first_turn": whole, "last_turn": whole, "n_turns": whole, "first_role": text, "last_role": text,
            **dict.fromkeys(FOUND[1:5], whole), "said": turns, "ways": ways}


def part_rows(batches: Iterator, size: int) -> Iterator:
    """Sorted (key, turn, role, text, seen earlier) rows -> parts of conversations.

    The first and the last conversation of a task may go on in another one, and one that
    fills more than a part has several; all others are whole.
    """
    import pyarrow as pa
    from pyspark import TaskContext

    types, number = arrow_types(), TaskContext.get().partitionId() << 40
    key, before, rows, cut = None, None, [], True

    def written(key_type, whole: bool):
        found = measured_part(rows, number, whole)
        return pa.RecordBatch.from_arrays([pa.array([key], key_type), *[pa.array([found[n]], t) for n, t in types.items()]], ["key", *types])

    for batch in batches:
        key_type = batch.schema.field(0).type
        for row in zip(*[column.to_pylist() for column in batch.columns]):
            if rows and (row[0] != key or len(rows) >= size):
                yield written(key_type, row[0] != key and not cut)
                cut, number, rows = row[0] == key, number + 1, []
            key = row[0]
            rows.append((*row[1:4], row[4] or row[:4] == before))
            before = row[:4]
    if rows:
        yield written(key_type, False)


def chosen_ways(batches: Iterator) -> Iterator:
    """All parts of each cut conversation -> the way through every part, and what was found in all of them."""
    import pyarrow as pa

    for batch in batches:
        for parts in batch.column(0).to_pylist():
            # From the last part back: the cheapest way to the end from every state, and which one it is.
            rest, choices = {END: (0, 0)}, []
            for part in reversed(parts):
                best: dict[int, tuple] = {}
                for n, way in enumerate(part["ways"]):
                    if way["leaves"] in rest:
                        cost = way["cost"] + rest[way["leaves"]][0]
                        best[way["enters"]] = min(best.get(way["enters"], (cost, n)), (cost, n))
                choices.append(best)
                rest = best
            numbered = [p for p in parts if p["n_turns"]]
            found = {f: sum(p[f] for p in parts) for f in FOUND[1:5]} | {"cost": rest[START][0], "gaps": 0}
            found["illegal"] += sum(illegal([a["last_role"], b["first_role"]]) for a, b in zip(parts, parts[1:]))
            if numbered:
                shared = sum(a["last_turn"] == b["first_turn"] for a, b in zip(numbered, numbered[1:]))
                found["gaps"] = numbered[-1]["last_turn"] - numbered[0]["first_turn"] + 1 - sum(p["n_turns"] for p in numbered) + shared
            state, rows = START, []
            for part, best in zip(parts, reversed(choices)):
                way = best[state][1]
                rows.append({"chosen": part["part"], "way": way, **{f"all_{f}": found[f] for f in FOUND}})
                state = part["ways"][way]["leaves"]
            yield pa.RecordBatch.from_pylist(rows)


def repaired_rows(batches: Iterator) -> Iterator:
    """(key, said, edits, enters) -> the turns that the edits leave, beside all columns but ``said`` and ``enters``."""
    import pyarrow as pa

    for batch in batches:
        turns = [apply_edits([(t["role"], t["text"]) for t in said], edits, state) for said, edits, state in zip(
            *[batch.column(c).to_pylist() for c in ("said", "edits", "enters")])]
        names = [n for n in batch.schema.names if n not in ("said", "enters")]
        yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], pa.array(turns, arrow_types()["said"])], [*names, "turns"])


def repair_conversations(turns: DataFrame, *, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                         part_size: int = PART) -> DataFrame:
    """Find and mend the faults of every conversation.

    Returns, for each part of a conversation, its id, ``part`` (ascending), the
    conversation's ``gaps, blank, duplicate, truncated, illegal`` and ``cost``, the initials
    of the part's ``edits`` and the repaired ``turns``.  Nearly all conversations are one part.

    A turn's first fault counts: blank, a duplicate of an earlier turn, or truncated (its
    text doesn't end a sentence).  Turns are ordered by number (null first), role and text;
    a null role or text counts as empty, rows with a null id are one conversation, and an
    empty table gives an empty one.  Keeping a turn costs 0, another role 3, deleting 4, a
    new empty turn 3, and leaving a truncated one 3.  The cheapest repair is exact, whatever
    the size of a part.
    """
    kind = turns.schema[id_col].dataType.simpleString()
    clean = turns.select(F.col(id_col).alias("key"), F.col(turn_col).cast("long").alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                         F.coalesce(text_col, F.lit("")).alias("text"))
    marked = clean.withColumns({"h1": F.xxhash64("role", "text"), "h2": F.xxhash64(F.lit(1), "role", "text")})
    repeated = (marked.groupBy(F.col("key").alias("of"), F.col("h1").alias("r1"), F.col("h2").alias("r2"))
                .agg(F.count("*").alias("n"), F.min("turn").alias("first"), (F.count("turn") < F.count("*")).alias("at_null")).where("n > 1"))
    earlier = F.col("turn").isNotNull() & (F.col("at_null") | (F.col("turn") > F.col("first")))
    known = marked.join(repeated, F.col("key").eqNullSafe(F.col("of")) & (F.col("h1") == F.col("r1")) & (F.col("h2") == F.col("r2")), "left")
    rows = known.select("key", "turn", "role", "text", F.coalesce(earlier, F.lit(False)).alias("again"))
    ordered = (rows.repartitionByRange("key", "turn", "role", F.substring("text", 1, 40)).sortWithinPartitions("key", "turn", "role", "text"))
    parts = reuse(ordered.mapInArrow(partial(part_rows, size=part_size), f"key {kind}, {PARTS}"))

    whole = parts.where("whole").select(
        "key", "part", F.when(F.col("n_turns") > 0, F.col("last_turn") - F.col("first_turn") + 1 - F.col("n_turns")).otherwise(F.lit(0)).alias("gaps"),
        *FOUND[1:5], F.col("ways")[0]["cost"].alias("cost"), F.col("ways")[0]["edits"].alias("edits"), "said", F.lit(START).cast("long").alias("enters"))
    cut = parts.where("not whole")
    ways = F.transform("ways", lambda w: F.struct(w["enters"].alias("enters"), w["leaves"].alias("leaves"), w["cost"].alias("cost"))).alias("ways")
    facts = F.struct("part", "first_turn", "last_turn", "n_turns", "first_role", "last_role", *FOUND[1:5], ways)
    choices = (cut.groupBy("key").agg(F.array_sort(F.collect_list(facts)).alias("parts")).select("parts")
               .mapInArrow(chosen_ways, "chosen long, way long, " + ", ".join(f"all_{f} long" for f in FOUND)))
    way = F.col("ways")[F.col("way").cast("int")]
    mended = cut.join(choices, F.col("part") == F.col("chosen")).select(
        "key", "part", *[F.col(f"all_{f}").alias(f) for f in FOUND], way["edits"].alias("edits"), "said", way["enters"].alias("enters"))
    return (whole.unionByName(mended).mapInArrow(repaired_rows, f"key {kind}, part long, " + ", ".join(f"{f} long" for f in FOUND) + f", edits string, turns {TURNS}")
            .withColumnRenamed("key", id_col))


def digest_rows(batches: Iterator) -> Iterator:
    """Parts in order -> one row for each conversation; texts are hashed as they pass."""
    import pyarrow as pa

    key_type, key, found, edits, digest, first = None, None, None, [], None, True

    def written():
        return pa.RecordBatch.from_arrays([pa.array([key], key_type), *[pa.array([found[f]], pa.int64()) for f in FOUND],
                                           pa.array(["".join(edits)]), pa.array([digest.hexdigest()])], ["key", *FOUND, "audit", "repaired_sha256"])

    for batch in batches:
        key_type = batch.schema.field(0).type
        for row in batch.to_pylist():
            if found is None or row["key"] != key:
                if found is not None:
                    yield written()
                key, found, edits, digest, first = row["key"], row, [], hashlib.sha256(), True
            edits.append(row["edits"])
            for turn in row["turns"]:
                digest.update(f"{'' if first else chr(10)}{turn['role']}:{turn['text']}".encode("utf-8", "surrogatepass"))
                first = False
    if found is not None:
        yield written()


def repair_digests(repaired: DataFrame, ids: DataFrame, *, id_col: str = "conv_id") -> DataFrame:
    """One row for each of ``ids``: what was found, all edits (``audit``) and a hash of the repaired turns.

    An id without turns has zeros, no edits and the hash of an empty text.
    """
    kind = repaired.schema[id_col].dataType.simpleString()
    digests = (repaired.withColumnRenamed(id_col, "key").repartition("key").sortWithinPartitions("key", "part")
               .mapInArrow(digest_rows, f"key {kind}, " + ", ".join(f"{f} long" for f in FOUND) + ", audit string, repaired_sha256 string"))
    wanted = ids.select(id_col).distinct()
    return wanted.join(digests, F.col(id_col).eqNullSafe(F.col("key")), "left").select(
        id_col, *[F.coalesce(f, F.lit(0)).alias(f) for f in FOUND], F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
