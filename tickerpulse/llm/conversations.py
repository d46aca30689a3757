"""Conversation structure repair: the cheapest edits that give a chat its proper turns.

A proper conversation is empty, or an optional system turn and then user and
assistant turns in alternation, ending with the assistant.  Every row of a
conversation is kept (K), given another role (R) or deleted (D), and turns
without text can be inserted (I); the edits of least total cost win, and of
equal ones those whose letters come first in ASCII order.

Only a row's role and fault matter for its edits, so a conversation is a short
string of symbols.  Re-Pair replaces the pairs of symbols that are frequent in
a batch by rules.  Each rule has one min-plus matrix, from the state before it
to the state after it, with the least cost and its edits as a rope; it is the
product of the matrices of the rule's two parts, and all conversations share it.

Rows are ordered by turn (nulls first), then role and text.  A conversation
passes through one task as a stream: a few bytes a row are held there, never
its texts.

Defined cases: a null role or text counts as one space, a null id is an id of
its own, rows of equal content are faults (duplicates), an empty table gives
an empty result, other columns are left out.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerpulse.worker import kept

REROLE, DELETE, INSERT, KEEP_TRUNCATED = 1, 2, 5, 5
#: What a conversation can have come to: nothing yet, the system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Each state's next user or assistant turn, and how many of them close the conversation.
NEXT, TO_CLOSE = (USER, USER, ASSISTANT, USER), (0, 2, 1, 0)
ROLES = {USER: "user", ASSISTANT: "assistant"}
PROPER_PAIRS = {("s", "u"), ("u", "a"), ("a", "u")}
STATE_OF = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
ENDED = r"[.!?][\x20\x09-\x0D]*\z"
#: Conversations that are repaired together, and rules that a worker remembers at most.
TOGETHER, REMEMBERED = 4096, 50_000


class Rope:
    """A string as a tree of its parts, so that joining two takes no copy."""

    __slots__ = ("left", "right", "size")

    def __init__(self, left: Rope | str, right: Rope | None = None):
        self.left, self.right = left, right
        self.size = len(left) if right is None else left.size + right.size

    def leaves(self) -> Iterator[str]:
        waiting = [self]
        while waiting:
            node = waiting.pop()
            if node.right is None:
                yield node.left
            else:
                waiting += (node.right, node.left)

    def __lt__(self, other: Rope) -> bool:
        """Order of the strings; parts that both share are passed over as a whole."""
        a, b = [self], [other]
        while a and b:
            x, y = a.pop(), b.pop()
            if x is y:
                continue
            if x.right is not None and (y.right is None or x.size >= y.size):
                a += (x.right, x.left)
                b.append(y)
            elif y.right is not None:
                b += (y.right, y.left)
                a.append(x)
            else:
                n = min(x.size, y.size)
                if x.left[:n] != y.left[:n]:
                    return x.left < y.left
                a += [Rope(x.left[n:])] if x.size > n else []
                b += [Rope(y.left[n:])] if y.size > n else []
        return bool(b) and not a


#: For each state before and after: the least cost and its edits, or None where no edits lead there.
Matrix = list[list[tuple[int, Rope] | None]]


def better(a: tuple[int, Rope] | None, b: tuple[int, Rope] | None) -> tuple[int, Rope] | None:
    if a is None or b is None:
        return a or b
    return b if b[0] < a[0] or (b[0] == a[0] and b[1] < a[1]) else a


def row_matrix(initial: str, fault: str) -> Matrix:
    """One row's edits (b: it must go, t: it is truncated), each after as many insertions as lead to its state.

    Insertions belong to the row after them, so no edits of the same rows begin
    with others of them, and the least ones stay least whatever follows.
    """
    matrix: Matrix = [[None] * 4 for _ in range(4)]
    for begin in range(4):
        state, truncated = begin, KEEP_TRUNCATED * (fault == "t")
        for inserted in range(3):
            edits = [(DELETE, "D", state)]
            if fault != "b":
                edits.append((REROLE + truncated, "R", NEXT[state]))
                kept_as = STATE_OF.get(initial)
                if kept_as == NEXT[state] or (kept_as, state) == (SYSTEM, START):
                    edits.append((truncated, "K", kept_as))
            for cost, letter, after in edits:
                found = (cost + INSERT * inserted, Rope("I" * inserted + letter))
                matrix[begin][after] = better(matrix[begin][after], found)
            state = NEXT[state]
    return matrix


def times(rows: Matrix, other: Matrix) -> Matrix:
    """Min-plus product: the least way through any state in between."""
    return [[reduce(better, ((x[0] + y[0], Rope(x[1], y[1])) for x, y in zip(row, column, strict=True) if x and y), None)
             for column in zip(*other, strict=True)] for row in rows]


class Grammar:
    """Symbols by number, each with its matrix: one for each kind of row, then one for each rule."""

    def __init__(self):
        self.numbers: dict[tuple, int] = {}
        self.matrices: list[Matrix] = []

    def number(self, symbol: tuple) -> int:
        """Of a row (initial, fault) or of a rule (number, number)."""
        if symbol not in self.numbers:
            a, b = symbol
            self.matrices.append(row_matrix(a, b) if isinstance(a, str) else times(self.matrices[a], self.matrices[b]))
            self.numbers[symbol] = len(self.matrices) - 1
        return self.numbers[symbol]

    def compress(self, strings: list[list[int]]) -> list[list[int]]:
        """Re-Pair: frequent pairs become rules until no pair is there twice.

        Pairs at least half as frequent as the most frequent one go in the same
        pass, so even long strings take few passes.
        """
        while True:
            counts = Counter(pair for string in strings for pair in pairwise(string))
            least = max(2, max(counts.values(), default=0) / 2)
            rules = {pair: self.number(pair) for pair, n in counts.items() if n >= least}
            if not rules:
                return strings
            out = []
            for string in strings:
                new, i = [], 0
                while i < len(string):
                    rule = rules.get((string[i], string[i + 1])) if i + 1 < len(string) else None
                    new.append(string[i] if rule is None else rule)
                    i += 1 if rule is None else 2
                out.append(new)
            strings = out

    def least_edits(self, string: list[int]) -> tuple[int, str]:
        """Cost and letters of the best edits of a whole conversation."""
        ways: Matrix = [[(0, Rope("")), None, None, None]]
        for number in string:
            ways = times(ways, self.matrices[number])
        ends = ((way[0] + INSERT * n, Rope(way[1], Rope("I" * n))) for way, n in zip(ways[0], TO_CLOSE, strict=True) if way)
        cost, edits = reduce(better, ends)
        return cost, "".join(edits.leaves())


def best_edits(conversations: list[tuple[str, str]]) -> list[tuple[int, str]]:
    """Cost and letters of the best edits of each conversation, given its rows' initials and faults."""
    grammar = kept("conversation grammar", lambda: [Grammar()])
    if len(grammar[0].matrices) > REMEMBERED:
        grammar[0] = Grammar()
    g = grammar[0]
    distinct = list(dict.fromkeys(conversations))
    strings = g.compress([[g.number(("?", "b") if f in "bd" else (i if i in STATE_OF else "?", f)) for i, f in zip(*c, strict=True)]
                          for c in distinct])
    found = {c: g.least_edits(string) for c, string in zip(distinct, strings, strict=True)}
    return [found[c] for c in conversations]


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def as_turns(df: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """conv, turn, role and text, with head and digest to order rows of the same turn."""
    turns = df.select(F.col(conversation).alias("conv"), F.col(turn).cast("long").alias("turn"),
                      F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"))
    return turns.select("*", F.substring("text", 1, 40).alias("head"), F.unhex(F.sha2("text", 256)).alias("digest"))


ORDER = ["turn", "role", "head", "digest"]


def fault(text: Column, first: Column) -> Column:
    """b (blank), d (role and text were there before), t (truncated: no sentence end) or empty; the first that applies."""
    return (F.when(~text.rlike(WORD_CHARACTER), "b").when(~first, "d").when(~text.rlike(ENDED), "t").otherwise(""))


def plan_repairs(df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its faults, and the cost and letters (audit) of its best edits.

    Columns: the conversation's id, gaps (turn numbers that are missing between
    its first and last), blank, duplicate, truncated, illegal (neighbours whose
    roles can't follow each other), cost, audit.
    """
    earlier = Window.partitionBy("conv", "role", "digest").orderBy("turn")
    turns = as_turns(df, conversation, turn, role, text)
    # the text's own faults are found before the first exchange, so that no text takes part in it
    marked = (turns.select("conv", *ORDER, fault(F.col("text"), F.lit(True)).alias("fault"))
              .withColumn("fault", F.when((F.col("fault") != "b") & (F.row_number().over(earlier) > 1), "d").otherwise(F.col("fault"))))
    ordered = (marked.repartition("conv").sortWithinPartitions("conv", *ORDER)
               .select("conv", "turn", F.substring("role", 1, 1).alias("initial"), "fault"))

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def report(rows: Iterator[tuple]) -> tuple:
            """Faults of one conversation, and what its edits depend on."""
            initials, faults, numbers = [], [], Counter()
            low = high = None
            for _, n, initial, found in rows:
                initials.append(initial or "?")
                faults.append(found or "-")
                if n is not None and n != high:
                    low, high = n if low is None else low, n
                    numbers["distinct"] += 1
            gaps = 0 if low is None else high - low + 1 - numbers["distinct"]
            illegal = sum(pair not in PROPER_PAIRS for pair in pairwise(initials))
            return (gaps, *(faults.count(f) for f in "bdt"), illegal), ("".join(initials), "".join(faults))

        first = next(batches, None)
        if first is None:
            return
        conversations = ((conv, *report(rows)) for conv, rows in groupby(rows_of(chain([first], batches)), itemgetter(0)))
        while some := list(islice(conversations, TOGETHER)):
            ids, facts, strings = zip(*some, strict=True)
            costs, audits = zip(*best_edits(list(strings)), strict=True)
            numbers = [pa.array(column, pa.int64()) for column in (*zip(*facts, strict=True), costs)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, first.schema.field(0).type), *numbers, pa.array(audits, pa.string())], names)

    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    names = ["conv", *counts, "audit"]
    schema = T.StructType([ordered.schema["conv"], *(T.StructField(n, T.LongType()) for n in counts), T.StructField("audit", T.StringType())])
    return ordered.mapInArrow(plan, schema).withColumnRenamed("conv", conversation)


def repaired_turns(df: DataFrame, plans: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """The turns that the edits of :func:`plan_repairs` leave: the conversation's id, position (from 0), role and text.

    Within a partition, the turns of a conversation come together and in order.
    """
    turns = as_turns(df, conversation, turn, role, text)
    edits = plans.select(F.col(conversation).alias("conv"), "audit")
    rows = (edits.unionByName(turns, allowMissingColumns=True).repartition("conv")
            .sortWithinPartitions("conv", F.col("audit").isNull(), *ORDER).select("conv", "audit", "role", "text"))

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, letters, state, position = None, "", START, 0

        def inserted() -> Iterator[tuple]:
            """Turns without text, as many as stand before the next row's edit."""
            nonlocal letters, state, position
            while letters[:1] == "I":
                letters, state = letters[1:], NEXT[state]
                yield conv, position, ROLES[state], ""
                position += 1

        for batch in batches:
            out = []
            for new, audit, own_role, own_text in rows_of(iter([batch])):
                if audit is not None:
                    out += inserted()
                    conv, letters, state, position = new, audit, START, 0
                    continue
                out += inserted()
                letter, letters = letters[0], letters[1:]
                if letter == "D":
                    continue
                state = STATE_OF[own_role[0]] if letter == "K" else NEXT[state]
                out.append((conv, position, own_role if letter == "K" else ROLES[state], own_text))
                position += 1
            yield as_batch(out, batch.schema.field(0).type)
        if letters:
            yield as_batch(list(inserted()), batch.schema.field(0).type)

    def as_batch(out: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        columns = zip(*out, strict=True) if out else ((),) * 4
        types = (kind, pa.int64(), pa.string(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["conv", "position", "role", "text"])

    schema = T.StructType([rows.schema["conv"], T.StructField("position", T.LongType()),
                           T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
    return rows.mapInArrow(edit, schema).withColumnRenamed("conv", conversation)
