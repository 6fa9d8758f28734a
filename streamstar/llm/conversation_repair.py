"""Finds faults in conversations and repairs them with the cheapest edits.

After repair a conversation has an optional system message and then turns of
user and assistant, or nothing at all. A message is kept, given another role,
or deleted, and empty messages may be inserted (``COSTS``). Which edits are
cheapest depends only on the sequence of roles and faults, so:

1. Messages are sorted over all tasks and cut into parts of bounded size, each
   with its sequence written as a string of symbols. A conversation of any
   length is spread over many parts.
2. The distinct sequences of all parts are compressed by Re-Pair: the most
   frequent neighbours become one new symbol, again and again.
3. Every symbol has a transfer matrix: for each state of the conversation
   before and after it, the least cost and the edits that reach it. The matrix
   of a new symbol is the min-plus product of its two halves, whose edits are
   shared as a rope, not copied. It is built once and serves every
   conversation in which the symbol occurs.
4. A conversation is the product of its few remaining symbols. Those cut into
   several parts are joined by their sequences alone; texts stay in place.

Equally cheap repairs are told apart by their edits' letters (K, R, D, I), the
first in ASCII order. That order agrees with joining, because one of two equally
dear lists of edits for the same messages never begins the other.
"""

from __future__ import annotations

import hashlib
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamstar.session import checkpoint_dir

#: Cost of each edit; a kept or re-roled message that breaks off costs TRUNCATED more.
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATED = 1

PART_MESSAGES = 512
PART_BYTES = 4 << 20
#: New symbols of the grammar in all, and in each pass over the sequences.
MAX_RULES = 512
RULES_A_PASS = 64
#: Neighbours this much rarer than the first rule's are not worth another pass.
RARE = 1000

_SPACE = " \t\n\x0b\x0c\r"
#: States: nothing yet, after system, after user, after assistant.
_NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}
_ROLES = {"u": "user", "a": "assistant"}
_FIRST_RULE = 0xE000
_DELETE = "x"

Entry = tuple  # cost, rope: a string of edits, or a pair of ropes
Matrix = dict  # (state before, state after) to Entry


def _spelled(rope) -> str:
    """The edits of a rope in order."""
    pieces, todo = [], [rope]
    while todo:
        rope = todo.pop()
        if isinstance(rope, str):
            pieces.append(rope)
        else:
            todo += [rope[1], rope[0]]
    return "".join(pieces)


def _better(new: Entry, old: Entry | None) -> bool:
    """Cheaper, or as cheap and first in ASCII order; a shared beginning is not read."""
    if old is None or new[0] != old[0]:
        return old is None or new[0] < old[0]
    a, b, after_a, after_b = new[1], old[1], [], []
    while a is not b and isinstance(a, tuple) and isinstance(b, tuple):
        after_a.append(a[1])
        after_b.append(b[1])
        a, b = a[0], b[0]
    if a is not b:
        after_a.append(a)
        after_b.append(b)
    return "".join(map(_spelled, reversed(after_a))) < "".join(map(_spelled, reversed(after_b)))


def _least(entries: Iterable[tuple[tuple[str, str], Entry]]) -> Matrix:
    matrix = {}
    for key, entry in entries:
        if _better(entry, matrix.get(key)):
            matrix[key] = entry
    return matrix


def _product(first: Matrix, second: Matrix) -> Matrix:
    return _least(((i, j), (a[0] + b[0], (a[1], b[1])))
                  for (i, k), a in first.items() for (k2, j), b in second.items() if k == k2)


def _inserts() -> Matrix:
    """None, one or two inserted messages; more would only go round in a circle."""
    still = {(s, s): (0, "") for s in ("", "s", "u", "a")}
    one = {(i, j): (COSTS["I"], "I") for (i, role), j in _NEXT.items() if role in _ROLES}
    return _least([*still.items(), *one.items(), *_product(one, one).items()])


def _edits_of(symbol: str) -> Matrix:
    """Transfer matrix of one message, with the messages inserted before it.

    ``x`` must go; other symbols are the first letter of the role (``o`` for any
    other role), in upper case if the text breaks off.
    """
    entries = [((s, s), (COSTS["D"], "D")) for s in ("", "s", "u", "a")]
    if symbol != _DELETE:
        extra = TRUNCATED if symbol.isupper() else 0
        for (i, role), j in _NEXT.items():
            if role == symbol.lower():
                entries.append(((i, j), (COSTS["K"] + extra, "K")))
            if role in _ROLES:
                entries.append(((i, j), (COSTS["R"] + extra, "R")))
    return _product(_inserts(), _least(entries))


class Grammar:
    """Re-Pair rules and the transfer matrix of every symbol."""

    def __init__(self):
        self.rules: list[tuple[str, str]] = []
        self.matrices = {symbol: _edits_of(symbol) for symbol in "suaoSUAO" + _DELETE}
        self.closing = _inserts()

    def add(self, pair: str) -> None:
        symbol = chr(_FIRST_RULE + len(self.rules))
        self.rules.append((pair, symbol))
        self.matrices[symbol] = _product(self.matrices[pair[0]], self.matrices[pair[1]])

    def compress(self, sequence: str) -> str:
        for pair, symbol in self.rules:
            if len(sequence) < 2:
                break
            sequence = sequence.replace(pair, symbol)
        return sequence

    def repair(self, sequences: Iterable[str]) -> tuple[int, str]:
        """Least cost and edits of a conversation given by the sequences of its parts."""
        reached = {("", ""): (0, "")}
        for sequence in sequences:
            for symbol in self.compress(sequence):
                reached = _product(reached, self.matrices[symbol])
        reached = _product(reached, self.closing)
        ends = _least(((), reached[key]) for key in (("", ""), ("", "a")) if key in reached)
        return ends[()][0], _spelled(ends[()][1])


def learn_grammar(sequences: DataFrame) -> Grammar:
    """Re-Pair over all rows of ``sequence``, ``n``, several rules in each pass.

    Ends when the neighbours left are rare, or after ``MAX_RULES``, which bounds
    the grammar sent to all tasks; a smaller grammar only shares less work.
    """
    grammar = Grammar()

    def neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for sequence, n in zip(batch["sequence"].to_pylist(), batch["n"].to_pylist()):
                short = grammar.compress(sequence)
                for pair in zip(short, short[1:]):
                    found["".join(pair)] += n
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["pair", "n"])

    least = 2
    while len(grammar.rules) < MAX_RULES:
        counts = sequences.mapInArrow(neighbours, "pair string, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
        best = counts.where(F.col("n") >= least).orderBy(F.desc("n"), "pair").limit(min(RULES_A_PASS, MAX_RULES - len(grammar.rules))).collect()
        taken = set()
        for row in best:
            # A symbol used up by a more frequent pair of this pass may be gone.
            if not taken & set(row.pair):
                grammar.add(row.pair)
                taken |= set(row.pair)
        if not best:
            break
        least = max(least, best[0].n // RARE)
    return grammar


def _flagged(messages: DataFrame, folder: str) -> DataFrame:
    """Messages with the fault of their text and whether an earlier turn has the same one."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    rows = messages.select("conv_id", F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text"),
                           F.unhex(F.sha2(text, 256)).alias("digest"))
    (rows.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n"))
     .where("n > 1").select("conv_id", "role", "digest", "first").write.parquet(f"{folder}/repeated"))
    repeated = messages.sparkSession.read.parquet(f"{folder}/repeated").toDF("_conv", "_role", "_digest", "_first")
    end = F.rtrim("text", F.lit(_SPACE))
    fault = F.when(end == "", "b").when(F.right(end, F.lit(1)).isin(".", "!", "?"), "").otherwise("t")
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_role")) & (F.col("digest") == F.col("_digest"))
    later = F.col("_first").isNotNull() & ~F.col("turn").eqNullSafe(F.col("_first.turn"))
    return rows.join(repeated, same, "left").select(
        "conv_id", "turn", "role", "digest", "text", fault.alias("fault"), later.alias("later"))


_PART = ("conv_id {id}, part bigint, whole boolean, sequence string, first_role string, last_role string, first_turn bigint, "
         "last_turn bigint, turns bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint")
_LEGAL = {"su", "ua", "au"}
_LEGAL_INITIALS = ("s", "u", "a")


def _cut(batches: Iterable[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Sorted messages to parts of conversations, numbered in order.

    The first and the last conversation of a task may go on in another one.
    """
    number = TaskContext.get().partitionId() << 36
    done, part, size, done_size, previous, opened = [], None, 0, 0, None, False

    def closed(whole: bool) -> None:
        part["whole"] = whole
        part["sequence"] = "".join(part["sequence"])
        done.append(part)

    for batch in batches:
        for conv, turn, role, digest, text, fault, later in zip(*(c.to_pylist() for c in batch.columns)):
            new = part is None or conv != part["conv_id"]
            if new or len(part["sequence"]) >= PART_MESSAGES or size >= PART_BYTES:
                if part is not None:
                    closed(new and opened)
                    opened = new
                    done_size += size
                    if done_size >= PART_BYTES or len(done) >= 4096:
                        yield pa.RecordBatch.from_pylist(done, schema)
                        done.clear()
                        done_size = 0
                part = dict(conv_id=conv, part=number, sequence=[], first_role=role[:1], last_role=None, first_turn=None,
                            last_turn=None, turns=0, blank=0, duplicate=0, truncated=0, illegal=0, roles=[], texts=[])
                number, size = number + 1, 0
            if fault != "b" and (later or previous == (conv, turn, role, digest)):
                fault = "d"
            if fault:
                part[{"b": "blank", "d": "duplicate", "t": "truncated"}[fault]] += 1
            initial = role[:1]
            symbol = initial if initial in _LEGAL_INITIALS else "o"
            part["sequence"].append(_DELETE if fault in ("b", "d") else symbol.upper() if fault else symbol)
            if part["roles"] and part["last_role"] + initial not in _LEGAL:
                part["illegal"] += 1
            part["last_role"] = initial
            if turn is not None and turn != part["last_turn"]:
                part["turns"] += 1
                part["last_turn"] = turn
                if part["first_turn"] is None:
                    part["first_turn"] = turn
            part["roles"].append(role)
            part["texts"].append(text)
            size += len(text)
            previous = (conv, turn, role, digest)
    if part is not None:
        closed(False)
        yield pa.RecordBatch.from_pylist(done, schema)


def _totals(parts: list[dict]) -> dict:
    """Faults of a conversation from those of its parts."""
    total = {k: sum(p[k] for p in parts) for k in ("blank", "duplicate", "truncated", "illegal", "turns")}
    low = high = None
    for before, part in zip([None, *parts], parts):
        if before and before["last_role"] + part["first_role"] not in _LEGAL:
            total["illegal"] += 1
        if part["first_turn"] is not None:
            total["turns"] -= high == part["first_turn"]
            low = part["first_turn"] if low is None else low
            high = part["last_turn"]
    total["gaps"] = 0 if low is None else high - low + 1 - total.pop("turns")
    return total


def _state_after(state: str, sequence: str, edits: str) -> str:
    at = 0
    for edit in edits:
        if edit == "K":
            state = _NEXT[state, sequence[at].lower()]
        elif edit != "D":
            state = "a" if state == "u" else "u"
        at += edit != "I"
    return state


def _split(edits: str, parts: list[dict]) -> Iterator[tuple[str, str]]:
    """Edits of each part and the state before it; inserts belong to the message after them."""
    begin, state = 0, ""
    for part in parts:
        end, left = begin, len(part["sequence"])
        while left:
            left -= edits[end] != "I"
            end += 1
        if part is parts[-1]:
            end = len(edits)
        yield edits[begin:end], state
        state = _state_after(state, part["sequence"], edits[begin:end])
        begin = end


def _edited(roles: list[str], texts: list[str], edits: str, state: str) -> list[dict]:
    """Messages of a part after its edits."""
    out, rows = [], iter(zip(roles, texts))
    for edit in edits:
        role, text = next(rows) if edit != "I" else (None, "")
        if edit == "D":
            continue
        if edit == "K":
            state = role[:1]
        else:
            state = "a" if state == "u" else "u"
            role = _ROLES[state]
        out.append({"role": role, "text": text})
    return out


_FOUND = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, edits string"


def repair_conversations(messages: DataFrame) -> DataFrame:
    """Repair every conversation of ``conv_id``, ``turn``, ``role``, ``text``.

    Messages go by turn, nulls first, equal turns by role and text digest. A null
    role or text counts as one space; rows with a null ``conv_id`` are one
    conversation; other columns are ignored. A message's first fault counts:

    * blank: nothing but white space; must be deleted;
    * duplicate: role and text as in an earlier message; must be deleted;
    * truncated: the last sign is none of ``.!?``.

    Returns one row for each part of a conversation: ``conv_id``; ``part`` from 0
    and ``parts``; for the whole conversation ``gaps`` (missing turns), ``blank``,
    ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles may not
    follow each other) and ``cost``; for this part ``edits`` (letters) and the
    repaired ``messages`` (role, text). No messages give no rows.
    """
    spark = messages.sparkSession
    folder = f"{checkpoint_dir(spark)}/conversations-{uuid.uuid4().hex}"
    id_type = messages.schema["conv_id"].dataType.simpleString()
    order = ["conv_id", "turn", "role", "digest"]
    part_type = _PART.format(id=id_type)
    full = f"{part_type}, roles array<string>, texts array<string>"
    arrow_schema = spark.createDataFrame([], full).toArrow().schema
    (_flagged(messages, folder).repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(lambda batches: _cut(batches, arrow_schema), full).write.parquet(f"{folder}/parts"))
    parts = spark.read.schema(full).parquet(f"{folder}/parts")
    parts.groupBy("sequence").agg(F.count("*").alias("n")).write.parquet(f"{folder}/sequences")
    grammar = spark.sparkContext.broadcast(learn_grammar(spark.read.schema("sequence string, n bigint").parquet(f"{folder}/sequences")))

    found_type = f"conv_id {id_type}, part bigint, parts bigint, {_FOUND}, messages array<struct<role string, text string>>"
    found_schema = spark.createDataFrame([], found_type).toArrow().schema

    def repair_whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repaired = lru_cache(100_000)(lambda sequence: grammar.value.repair([sequence]))
        for batch in batches:
            out = []
            for part in batch.to_pylist():
                cost, edits = repaired(part["sequence"])
                out.append({"conv_id": part["conv_id"], "part": 0, "parts": 1, **_totals([part]), "cost": cost, "edits": edits,
                            "messages": _edited(part["roles"], part["texts"], edits, "")})
            yield pa.RecordBatch.from_pylist(out, found_schema)

    link_type = f"number bigint, part bigint, parts bigint, {_FOUND}, state string"
    link_schema = spark.createDataFrame([], link_type).toArrow().schema

    def repair_joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sequences sorted by conversation and part to the edits of each part."""
        def finished(parts: list[dict]) -> pa.RecordBatch:
            cost, edits = grammar.value.repair(p["sequence"] for p in parts)
            total = _totals(parts)
            return pa.RecordBatch.from_pylist(
                [{"number": p["part"], "part": k, "parts": len(parts), **total, "cost": cost, "edits": own, "state": state}
                 for k, (p, (own, state)) in enumerate(zip(parts, _split(edits, parts)))], link_schema)

        held = []
        for batch in batches:
            for part in batch.to_pylist():
                if held and held[0]["conv_id"] != part["conv_id"]:
                    yield finished(held)
                    held = []
                held.append(part)
        if held:
            yield finished(held)

    def apply_edits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [row | {"messages": _edited(row["roles"], row["texts"], row["edits"], row["state"])} for row in batch.to_pylist()],
                found_schema)

    whole = parts.where("whole").mapInArrow(repair_whole, found_type)
    cut = parts.where("NOT whole")
    links = (cut.drop("roles", "texts").repartition("conv_id").sortWithinPartitions("conv_id", "part")
             .mapInArrow(repair_joined, link_type))
    joined = cut.select("conv_id", F.col("part").alias("number"), "roles", "texts").join(links, "number").mapInArrow(apply_edits, found_type)
    return whole.unionByName(joined)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """One row for each repaired conversation, with all its edits and the SHA-256 of its text.

    The text is ``role:text`` of every message, joined by newlines. A digest can
    only be taken in order, so the parts of one conversation stream through one
    task, which holds one of them at a time.
    """
    id_type = repaired.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {id_type}, {_FOUND}, sha256 string"
    arrow_schema = repaired.sparkSession.createDataFrame([], schema).toArrow().schema
    joined = F.array_join(F.transform("messages", lambda m: F.concat(m.role, F.lit(":"), m.text)), "\n")
    kept = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "edits"]

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] == 0:
                    sha, edits, begun = hashlib.sha256(), [], False
                edits.append(row["edits"])
                if row["n"]:
                    sha.update((("\n" if begun else "") + row["text"]).encode())
                    begun = True
                if row["part"] == row["parts"] - 1:
                    yield pa.RecordBatch.from_pylist([row | {"edits": "".join(edits), "sha256": sha.hexdigest()}], arrow_schema)

    single = repaired.where("parts = 1").select(*kept, F.sha2(joined, 256).alias("sha256"))
    several = (repaired.where("parts > 1").select(*kept, "part", "parts", joined.alias("text"), F.size("messages").alias("n"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(digest, schema))
    return single.unionByName(several)
