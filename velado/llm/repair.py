"""Repair of conversations with lost, empty, repeated, cut off or mislabelled turns.

Each turn becomes one symbol for its role and fault. The symbol sequences of many
conversations are compressed with one Re-Pair grammar: the most frequent pairs
of neighbouring symbols become rules, again and again. Every rule gets one
min-plus matrix, which holds the cheapest edits that lead from each state of the
wanted order of roles to each other. It is the product of the matrices of the
rule's two parts, so the work on a part that many conversations share is done
once.

The wanted order is an optional system turn, then user and assistant turns in
alternation, ending with the assistant; or no turn at all.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

#: Costs of the edits: delete, insert and rerole; and of leaving a cut off text in place.
DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3

#: For each state of the order the roles that may follow and the states they lead to.
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_ENDS = (0, 3)
#: Cheapest way between two states: its cost and the initials of its edits.
Way = tuple[int, str]
Matrix = dict[tuple[int, int], Way]

#: Symbol of a turn that must go. Others are the initial of the role (``o``: any other role), upper case if cut off.
_GONE = "x"
#: Rules are named by the code points from here on; there are more of them than rules before the last pass.
_FIRST_RULE, _MOST_RULES = 0x10000, 500_000


def _least(ways: Iterable[tuple[tuple[int, int], Way]]) -> Matrix:
    best: Matrix = {}
    for between, way in ways:
        if between not in best or way < best[between]:
            best[between] = way
    return best


def product(a: Matrix, b: Matrix) -> Matrix:
    """Cheapest ways through ``a``, then ``b``; of equally cheap ones the first in ASCII order.

    Each way through a sequence ends with the edit of its last turn. So no way is
    the beginning of another, and the first way of a whole is made of the first ways of its parts."""
    return _least(
        ((i, k), (cost + further, edits + more))
        for (i, j), (cost, edits) in a.items()
        for (start, k), (further, more) in b.items()
        if start == j
    )


def _inserts() -> Matrix:
    """Ways that only insert turns."""
    none: Matrix = {(i, i): (0, "") for i in range(len(_NEXT))}
    one = {(i, j): (INSERT, "I") for i, follow in enumerate(_NEXT) for role, j in follow.items() if role != "s"}
    return _least([*none.items(), *one.items(), *product(one, one).items()])


_INSERTS = _inserts()


def turn_matrix(symbol: str) -> Matrix:
    """Ways over one turn: inserted turns, then the edit of the turn itself."""
    ways = [((i, i), (DELETE, "D")) for i in range(len(_NEXT))]
    if symbol != _GONE:
        left = CUT_OFF if symbol.isupper() else 0
        for i, follow in enumerate(_NEXT):
            for role, j in follow.items():
                if role == symbol.lower():
                    ways.append(((i, j), (left, "K")))
                elif role != "s":
                    ways.append(((i, j), (left + REROLE, "R")))
    return product(_INSERTS, _least(ways))


def compress(sequences: list[str]) -> tuple[list[str], dict[str, tuple[str, str]]]:
    """Re-Pair over all sequences at once: the compressed sequences and the two parts of each rule.

    Each pass takes the most frequent pairs that share no symbol, so that their order does not matter."""
    text, rules = "\n".join(sequences), {}
    while len(rules) < _MOST_RULES:
        taken, new = {"\n"}, {}
        for (a, b), count in sorted(Counter(zip(text, text[1:])).items(), key=lambda x: (-x[1], x[0])):
            if count < 2:
                break
            if a not in taken and b not in taken:
                new[chr(_FIRST_RULE + len(rules) + len(new))] = (a, b)
                taken |= {a, b}
        if not new:
            break
        for symbol, (a, b) in new.items():
            text = text.replace(a + b, symbol)
        rules |= new
    return text.split("\n"), rules


def cheapest_edits(sequences: list[str]) -> list[Way]:
    """Cost and edits of the cheapest repair of each symbol sequence."""
    compressed, rules = compress(sequences)
    matrices = {symbol: turn_matrix(symbol) for symbol in {*"".join(sequences)}}
    for symbol, (a, b) in rules.items():
        matrices[symbol] = product(matrices[a], matrices[b])
    found = []
    for sequence in compressed:
        parts = [matrices[symbol] for symbol in sequence]
        while len(parts) > 1:  # neighbours first, so that long conversations join few long lists of edits
            odd = parts[len(parts) // 2 * 2 :]
            parts = [product(a, b) for a, b in zip(parts[::2], parts[1::2])] + odd
        whole = product(parts[0], _INSERTS) if parts else {(0, 0): (0, "")}
        found.append(min(way for (start, end), way in whole.items() if start == 0 and end in _ENDS))
    return found


def kept_turns(edits: str) -> list[int | None]:
    """For each turn after the edits the place that it had before them; null for inserted turns."""
    places, place = [], 0
    for edit in edits:
        if edit in "KR":
            places.append(place)
        elif edit == "I":
            places.append(None)
        place += edit != "I"
    return places


@F.arrow_udf(StructType().add("cost", LongType()).add("audit", StringType()).add("places", ArrayType(IntegerType())))
def _repair(symbols: pa.Array) -> pa.Array:
    coded = symbols.dictionary_encode()
    ways = cheapest_edits(coded.dictionary.to_pylist()) if len(symbols) else []
    columns = [
        pa.array([cost for cost, _ in ways], pa.int64()),
        pa.array([edits for _, edits in ways], pa.string()),
        pa.array([kept_turns(edits) for _, edits in ways], pa.list_(pa.int32())),
    ]
    return pa.StructArray.from_arrays([c.take(coded.indices) for c in columns], names=["cost", "audit", "places"])


def _initial(role: Column) -> Column:
    return F.substring(role, 1, 1)


def _faults(rows: DataFrame) -> DataFrame:
    """Turns with ``copy``, which counts equal ones, and their first fault: ``blank``, ``duplicate``, ``truncated`` or none."""
    text = F.btrim("text", F.lit(" \t\n\x0b\f\r"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = rows.withColumn("copy", F.row_number().over(same))
    fault = (
        F.when(text == "", "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.substring(text, -1, 1).isin(".", "!", "?"), "truncated")
    )
    return rows.withColumn("fault", fault)


def _symbol(turn: Column) -> Column:
    initial = _initial(turn["role"])
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return F.when(turn["fault"].isin("blank", "duplicate"), _GONE).when(turn["fault"] == "truncated", F.upper(role)).otherwise(role)


def _repaired(turns: Column, places: Column) -> Column:
    """The turns that stay or come in, each with the role wanted at its place."""

    def turn(place: Column, i: Column) -> Column:
        left, own = F.size(places) - i, F.get(turns, place)
        wanted = F.when((i == 0) & (left % 2 == 1), "system").when(left % 2 == 0, "user").otherwise("assistant")
        role = F.when(_initial(own["role"]) == _initial(wanted), own["role"]).otherwise(wanted)
        return F.struct(role.alias("role"), F.coalesce(own["text"], F.lit("")).alias("text"))

    return F.transform(places, turn)


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Repair each conversation of ``rows`` (``conv_id``, ``turn``, ``role``, ``text``) with the cheapest edits.

    Returns one row per conversation: ``gaps`` (numbers missing between its
    first and last turn), ``blank``, ``duplicate`` and ``truncated`` (turns by
    their first fault), ``illegal`` (neighbours whose roles may not follow each
    other), ``cost`` and ``audit`` (initials of the edits Keep, Rerole, Delete
    and Insert, in order) and ``repaired`` (the turns after them).

    Turns are ordered by ``turn`` with nulls first, then role and text. A row
    with neither role nor text is no turn; it only names its conversation, so a
    conversation without turns is reported as well. A null role or text alone
    counts as empty. Rows with a null ``conv_id`` form one conversation. Other
    columns do not matter; an empty table gives no rows. The turns of one
    conversation are brought together in one task.
    """
    named = F.col("role").isNotNull() | F.col("text").isNotNull()
    cells = [F.when(named, F.coalesce(c, F.lit(""))).alias(c) for c in ("role", "text")]
    rows = _faults(rows.select("conv_id", "turn", *cells).repartition("conv_id"))
    turn = F.when(F.col("text").isNotNull(), F.struct("turn", "role", "text", "copy", "fault"))
    numbers = F.when(F.col("text").isNotNull(), F.col("turn"))
    found = rows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"),
        (F.max(numbers) - F.min(numbers) + 1 - F.size(F.collect_set(numbers))).alias("gaps"),
    )
    found = found.withColumn("found", _repair(F.array_join(F.transform("turns", _symbol), "")))

    def faulty(fault: str) -> Column:
        return F.size(F.filter("turns", lambda t: t["fault"] == fault)).cast("bigint").alias(fault)

    roles = F.transform("turns", lambda t: _initial(t["role"]))
    pairs = F.zip_with(roles, F.slice(roles, 2, F.size(roles)), lambda a, b: F.concat(a, b))
    illegal = F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au")))
    return found.select(
        "conv_id",
        F.coalesce("gaps", F.lit(0)).cast("bigint").alias("gaps"),
        *(faulty(f) for f in ("blank", "duplicate", "truncated")),
        illegal.cast("bigint").alias("illegal"),
        "found.cost",
        "found.audit",
        _repaired(F.col("turns"), F.col("found.places")).alias("repaired"),
    )
