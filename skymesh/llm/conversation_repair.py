"""Mending the order of roles in conversations at the least cost.

A sound conversation has an optional system message and then turns of user and
assistant in pairs; it may be empty. Each message is kept (cost 0), given the role that
fits its place (1) or deleted (2), and messages without text can be inserted anywhere
(5). Blank messages and those that repeat an earlier role and text must be deleted. A
message that doesn't end in ``.``, ``!`` or ``?`` is cut short and costs 5 more unless
it is deleted. Of the cheapest repairs, the one whose edits come first in ASCII order
is taken, written as K(eep), R(erole), D(elete) and I(nsert).

What a message does to the cost depends on its role and fault alone, so a conversation
is a string of symbols. A symbol is a table of least costs between the places in the
pattern before and after it. Such tables multiply (minimum of sums), and a run of equal
symbols is passed by the cached powers of two of its table. A long conversation is cut into
parts of at most 4,096 messages. Each part becomes one table, the tables are chained
per conversation, and then all parts choose their edits side by side.

Messages are ordered by turn, those without one first, then by role and text. A null
role or text counts as an empty one; a role counts by its first letter (s, u or a). All
messages without a conversation id form one conversation. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from skymesh.session import Scratch

#: A part has up to two to this power messages.
PART_BITS = 12

REROLE, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5

#: Places in the pattern: before all, after the system message, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
KEPT = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
NO_PATH = 1 << 40
#: Cost of ending at each place: what is left of the last pair is inserted.
ENDING = (0, 2 * INSERT, INSERT, 0)

#: Symbols by role (system, user, assistant, other): sound, cut short, and to be deleted.
SOUND, SHORT, FAULTY = "suao", "SUAO", "1234"
TO_ROLE = str.maketrans(SHORT + FAULTY, SOUND * 2)

WHITESPACE = " \t\n\x0b\f\r"

Table = tuple[tuple[int, ...], ...]


def _choices(symbol: str, place: int) -> list[tuple[str, int, int]]:
    """Edits of one message at a place, in ASCII order: letter, cost, next place."""
    found = [("D", DELETE, place)]
    if symbol not in FAULTY:
        role, extra = symbol.lower(), CUT_SHORT if symbol in SHORT else 0
        if (role, place) in KEPT:
            found.append(("K", extra, KEPT[role, place]))
        found.append(("R", REROLE + extra, NEXT[place]))
    return found


def _times(a: Table, b: Table) -> Table:
    return tuple(tuple(min(x + y for x, y in zip(row, column)) for column in zip(*b)) for row in a)


def _before(table: Table, costs: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost from each place before ``table``, given those after it."""
    return tuple(min(x + y for x, y in zip(row, costs)) for row in table)


@lru_cache(maxsize=None)
def _power(symbol: str, bit: int) -> Table:
    """Least costs between places over ``2 ** bit`` messages of one symbol, messages inserted before each of them included."""
    if bit:
        return _times(_power(symbol, bit - 1), _power(symbol, bit - 1))
    table = [[NO_PATH] * 4 for _ in NEXT]
    for start in range(4):
        place = start
        for inserted in range(3):
            for _, cost, after in _choices(symbol, place):
                table[start][after] = min(table[start][after], INSERT * inserted + cost)
            place = NEXT[place]
    return tuple(map(tuple, table))


def _runs(symbols: str) -> list[tuple[str, int]]:
    """Runs of symbols that cost the same; all faults that end in deletion are one."""
    return [(s, len(list(run))) for s, run in groupby("1" if s in FAULTY else s for s in symbols)]


def _pass_run(symbol: str, length: int, costs: tuple[int, ...]) -> tuple[int, ...]:
    for bit in range(length.bit_length()):
        if length >> bit & 1:
            costs = _before(_power(symbol, bit), costs)
    return costs


def part_table(symbols: str) -> Table:
    """Least costs between places over all messages of a part."""
    columns = []
    for end in range(4):
        costs = tuple(0 if place == end else NO_PATH for place in range(4))
        for symbol, length in reversed(_runs(symbols)):
            costs = _pass_run(symbol, length, costs)
        columns.append(costs)
    return tuple(zip(*columns))


@lru_cache(maxsize=4096)
def repair(symbols: str, after: tuple[int, ...] | None = None, place: int = START) -> tuple[str, int, int]:
    """The cheapest edits of a part entered at ``place``, their cost, and the place where it ends.

    ``after`` has the least cost of what follows from each place; without it, the
    conversation ends here. Inserted and reroled messages are written I and R for a
    user's, J and S for an assistant's.
    """
    runs, ends = _runs(symbols), [after or ENDING]
    for symbol, length in reversed(runs):
        ends.append(_pass_run(symbol, length, ends[-1]))
    edits, total = [], 0

    def edit(letter: str, cost: int, to: int) -> None:
        nonlocal total, place
        edits.append({"I": "J", "R": "S"}.get(letter, letter) if to == ASSISTANT else letter)
        total, place = total + cost, to

    for (symbol, length), end in zip(runs, reversed(ends[:-1])):
        costs = [end]
        for _ in range(length):
            costs.append(_before(_power(symbol, 0), costs[-1]))
        while len(costs) > 1:
            now, then = costs[-1], costs[-2]
            options = _choices(symbol, place)
            options.insert(1, ("I", INSERT, NEXT[place]))
            letter, cost, to = next(o for o in options if o[1] + (now if o[0] == "I" else then)[o[2]] == now[place])
            edit(letter, cost, to)
            if letter != "I":
                costs.pop()
    while after is None and ENDING[place]:
        edit("I", INSERT, NEXT[place])
    return "".join(edits), total, place


def _misplaced(symbols: str) -> int:
    """Neighbours whose roles can't follow each other."""
    roles = symbols.translate(TO_ROLE)
    return max(len(roles) - 1, 0) - sum(map(roles.count, ("su", "ua", "au")))


def _chain_costs(parts: pd.DataFrame) -> pd.DataFrame:
    """For each part of one conversation, the least costs of all that follows it, and whether its last role can't precede the next part's first."""
    parts = parts.sort_values("part", ascending=False)
    costs, following, rows = None, None, []
    for conversation, part, table, first, last in parts[["conversation", "part", "table", "first", "last"]].itertuples(index=False):
        rows.append((conversation, part, costs, _misplaced(last + following) if following else 0))
        costs = _before([table[i : i + 4] for i in range(0, 16, 4)], costs or ENDING)
        costs, following = [int(c) for c in costs], first
    return pd.DataFrame(rows, columns=["conversation", "part", "after", "seam"])


def _chain_places(parts: pd.DataFrame) -> pd.DataFrame:
    """The place at which each part of one conversation is entered."""
    place, rows = START, []
    for conversation, part, leaves in parts.sort_values("part")[["conversation", "part", "leaves"]].itertuples(index=False):
        rows.append((conversation, part, place))
        place = int(leaves[place])
    return pd.DataFrame(rows, columns=["conversation", "part", "entered"])


def _costs(after) -> tuple[int, ...] | None:
    return None if after is None else tuple(int(c) for c in after)


@F.pandas_udf(ArrayType(LongType()))
def _table_of(symbols: pd.Series) -> pd.Series:
    return symbols.map(lambda s: [c for row in part_table(s) for c in row])


@F.pandas_udf(ArrayType(LongType()))
def _leaves_of(symbols: pd.Series, after: pd.Series) -> pd.Series:
    return pd.Series([[repair(s, _costs(a), place)[2] for place in range(4)] for s, a in zip(symbols, after)])


@F.pandas_udf(StructType().add("path", StringType()).add("cost", LongType()).add("illegal", LongType()))
def _repair_of(symbols: pd.Series, after: pd.Series, entered: pd.Series) -> pd.DataFrame:
    rows = [(*repair(s, _costs(a), int(p))[:2], _misplaced(s)) for s, a, p in zip(symbols, after, entered)]
    return pd.DataFrame(rows, columns=["path", "cost", "illegal"])


def ordered_messages(messages: DataFrame, scratch: Scratch) -> DataFrame:
    """Messages in order, with their ``place`` in it and their ``fault``, stored."""
    order = ["conversation", "turn", "role", "text", "_copy"]
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    role = F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role")
    rows = messages.select("conv_id", F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conversation"), "turn", role, text, F.monotonically_increasing_id().alias("_copy"))
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("_copy")
    end = F.right(F.rtrim("text", F.lit(WHITESPACE)), F.lit(1))
    same = F.concat_ws(" ", F.md5("text"), "conversation", "role")
    rows = rows.select("*", F.monotonically_increasing_id().alias("place"), end.alias("end"), same.alias("same"))
    return scratch.save(rows, "ordered")


def _parts(ordered: DataFrame) -> DataFrame:
    """One row for each part of a conversation: its symbols, and how many messages have each fault."""
    slim = ordered.select("conv_id", "conversation", "place", "role", "end", "same")
    repeated = slim.groupBy("same").agg(F.min("place").alias("first_place"), F.count("*").alias("n")).where("n > 1").drop("n")
    slim = slim.join(repeated, "same", "left")
    fault = F.when(F.col("end") == "", "blank").when(F.col("place") > F.col("first_place"), "duplicate").when(~F.col("end").isin(*".!?"), "truncated")
    letter = F.left("role", F.lit(1))
    letter = F.when(letter.isin("s", "u", "a"), letter).otherwise("o")
    symbol = F.when(fault == "truncated", F.upper(letter)).when(fault.isNotNull(), F.translate(letter, SOUND, FAULTY)).otherwise(letter)
    slim = slim.select("conv_id", "conversation", "place", fault.alias("fault"), symbol.alias("symbol"))
    symbols = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "symbol"))), lambda m: m["symbol"]), "")
    return slim.groupBy("conversation", F.shiftright("place", PART_BITS).alias("part")).agg(
        F.first("conv_id").alias("conv_id"), F.min("place").alias("place"), symbols.alias("symbols"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")))


def repaired_parts(ordered: DataFrame, scratch: Scratch) -> DataFrame:
    """The parts of all conversations with their edits (``path``), ``cost`` and ``illegal`` neighbours."""
    parts = scratch.save(_parts(ordered), "parts")
    key = ["conversation", "part"]
    long = parts.groupBy("conversation").agg(F.count("*").alias("n")).where("n > 1").select("conversation")
    tables = parts.join(long, "conversation").select(*key, _table_of("symbols").alias("table"), F.left("symbols", F.lit(1)).alias("first"), F.right("symbols", F.lit(1)).alias("last"))
    after = scratch.save(tables.groupBy("conversation").applyInPandas(_chain_costs, "conversation string, part long, after array<long>, seam long"), "after")
    leaves = parts.join(after, key).select(*key, _leaves_of("symbols", "after").alias("leaves"))
    entered = leaves.groupBy("conversation").applyInPandas(_chain_places, "conversation string, part long, entered int")
    chained = parts.join(after.join(entered, key), key, "left").fillna(0, ["seam", "entered"])
    found = chained.withColumn("found", _repair_of("symbols", "after", "entered"))
    return scratch.save(found.select(*parts.columns, "found.path", "found.cost", (F.col("found.illegal") + F.col("seam")).alias("illegal")), "repaired")


def repaired_messages(ordered: DataFrame, parts: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and ``text`` of the mended conversations, ordered by ``place`` and ``nth``.

    Inserted messages have no turn. ``conversation`` is ``conv_id`` as text, never null.
    """
    steps = F.regexp_extract_all("path", F.lit("[IJ]*[DKRS]|[IJ]+"), F.lit(0))
    steps = parts.select("conv_id", "conversation", "place", F.posexplode(steps).alias("at", "edits"))
    steps = steps.select("conv_id", "conversation", (F.col("place") + F.col("at")).alias("place"), F.col("edits"), (F.right("edits", F.lit(1)).isin("I", "J")).alias("ending"))
    texts = ordered.select("place", F.lit(False).alias("ending"), "turn", "role", "text")
    edits = steps.where("edits <> 'D'").join(texts, ["place", "ending"], "left")
    edits = edits.select("*", F.posexplode(F.split("edits", "")).alias("nth", "edit")).where("edit <> 'D'")
    own = lambda name, *letters: F.when(F.col("edit").isin(*letters), F.col(name))
    role = F.coalesce(own("role", "K"), F.when(F.col("edit").isin("I", "R"), "user").otherwise("assistant"))
    text = F.coalesce(own("text", "K", "R", "S"), F.lit(""))
    return edits.select("conv_id", "conversation", "place", "nth", own("turn", "K", "R", "S").alias("turn"), role.alias("role"), text.alias("text"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines, which come in order, one after the other."""
    now, digest = None, None
    for batch in batches:
        names, digests = [], []
        for name, line in zip(batch["conversation"].to_pylist(), batch["line"].cast(pa.binary()).to_pylist()):
            if name != now:
                if digest:
                    names.append(now)
                    digests.append(digest.hexdigest())
                now, digest = name, hashlib.sha256(line)
            else:
                digest.update(b"\n" + line)
        yield pa.RecordBatch.from_pydict({"conversation": pa.array(names, pa.string()), "repaired_sha256": pa.array(digests, pa.string())})
    if digest:
        yield pa.RecordBatch.from_pydict({"conversation": [now], "repaired_sha256": [digest.hexdigest()]})


def repair_report(messages: DataFrame, scratch: Scratch) -> DataFrame:
    """One row for each conversation: faults found, the cheapest edits, and a digest of the mended text.

    ``gaps`` counts the turns missing between the first and the last. The digest covers
    ``role:text`` of all messages, one a line.
    """
    ordered = ordered_messages(messages, scratch)
    parts = repaired_parts(ordered, scratch)
    turns = ordered.groupBy("conversation").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    paths = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", "path"))), lambda p: p["path"]), "")
    sums = [F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated", "illegal", "cost")]
    found = parts.groupBy("conversation").agg(F.first("conv_id").alias("conv_id"), *sums, F.translate(paths, "JS", "IR").alias("audit"))
    lines = repaired_messages(ordered, parts).select("conversation", "place", "nth", F.concat_ws(":", "role", "text").alias("line"))
    lines = lines.repartition("conversation").sortWithinPartitions("conversation", "place", "nth").select("conversation", "line")
    digests = lines.mapInArrow(_digests, "conversation string, repaired_sha256 string")
    report = found.join(turns, "conversation").join(digests, "conversation", "left").fillna(hashlib.sha256().hexdigest(), ["repaired_sha256"])
    return report.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
