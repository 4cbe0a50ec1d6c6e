"""Format conversations with tool calls for training.

Results are joined to their calls by identifier, every message is put behind
what it depends on, arguments are checked against the tools' schemas, and every
message becomes one line of canonical JSON: sorted keys, no spaces, equal
numbers in one form.

A message keeps its own row throughout, and its place is a sort key. Links are
found between identifiers alone, so texts move once and no conversation is
gathered in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from greenledger.llm.shared import land

# A tool's parameters: name -> (JSON type, required).
Tools = dict[str, dict[str, tuple[str, bool]]]

STRING_END = r'[^"\\]*+(?:\\.[^"\\]*+)*+"'
TOKEN = rf'(?s)"{STRING_END}|-?[0-9][0-9.eE+-]*+|[^"0-9-]++'
# Zeros that are written out; numbers that need more have an exponent.
MOST_ZEROS = 40
CALL_KEY = ["conv_id", "call_id", "turn"]


def canonical_number(token: Column) -> Column:
    """A JSON number so that equal values are equal texts: ``1``, ``1.0`` and ``10e-1`` are all ``1``; no digit is lost."""
    whole, fraction = F.regexp_extract(token, r"^-?(\d+)", 1), F.regexp_extract(token, r"\.(\d+)", 1)
    exponent = F.regexp_extract(token, r"[eE]\+?(-?\d+)$", 1)
    digits = F.regexp_replace(F.concat(whole, fraction), "^0+", "")
    kept = F.rtrim(digits, F.lit("0"))
    # The value is ``kept`` times ten to the power of ``power``.
    power = F.when(exponent == "", F.lit(0)).otherwise(exponent.try_cast("int")).cast("long") - F.length(fraction) + (
        F.length(digits) - F.length(kept))
    point = (F.length(kept) + power).cast("int")
    plain = (
        F.when(power.between(0, MOST_ZEROS), F.concat(kept, F.repeat(F.lit("0"), power.cast("int"))))
        .when((power < 0) & (point > 0), F.concat(F.left(kept, point), F.lit("."), F.substr(kept, point + 1)))
        .when((power < 0) & (point > -MOST_ZEROS), F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), kept))
        .otherwise(F.concat(kept, F.lit("e"), power.cast("string")))
    )
    signed = F.concat(F.when(token.startswith("-"), "-").otherwise(""), plain)
    return F.when(kept == "", "0").otherwise(F.coalesce(signed, token))


def marked_json(text: Column) -> Column:
    """JSON text as a variant whose strings and keys start with ``s`` and whose numbers are strings that start with ``n``.

    Numbers thus keep all their digits. Null for a text that is no JSON.
    """
    tokens = F.transform(F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0)), lambda token: (
        F.when(token.startswith('"'), F.concat(F.lit('"s'), F.substr(token, F.lit(2))))
        .when(token.rlike("^[-0-9]"), F.concat(F.lit('"n'), canonical_number(token), F.lit('"')))
        .otherwise(token)
    ))
    return F.when(F.try_parse_json(text).isNotNull(), F.try_parse_json(F.array_join(tokens, "")))


def unmarked_json(marked: Column) -> Column:
    """Canonical JSON text of a variant from ``marked_json``."""
    return F.regexp_replace(F.to_json(marked), rf'(?s)"n([^"]*+)"|(")s({STRING_END})', "$1$2$3")


def has_type(value: Column, kind: str) -> Column:
    """Whether a value from ``marked_json`` has a JSON type; integers are numbers without a fraction, however written."""
    if kind in ("string", "integer", "number"):
        pattern = {"string": "^s", "integer": r"^n-?\d+(e\d+)?$", "number": "^n"}[kind]
        return F.schema_of_variant(value).eqNullSafe("STRING") & F.try_variant_get(value, "$", "string").rlike(pattern)
    return F.schema_of_variant(value).rlike({"boolean": "^BOOLEAN$", "array": "^ARRAY<", "object": "^OBJECT<"}[kind])


def argument_faults(name: Column, arguments: Column, tools: Tools) -> Column:
    """What is wrong with a call's arguments (from ``marked_json``), as a sorted array of texts; empty if nothing is."""
    faults = F.array(F.concat(F.lit("unknown tool "), F.coalesce(name, F.lit("null"))))
    for tool, parameters in sorted(tools.items()):
        found = []
        for field, (kind, required) in sorted(parameters.items()):
            value = F.variant_get(arguments, f"$['s{field}']", "variant")
            if required:
                found.append(F.when(value.isNull(), F.lit(f"{field} is missing")))
            found.append(F.when(value.isNotNull() & ~has_type(value, kind), F.lit(f"{field} is not of type {kind}")))
        known = F.array(*[F.lit(f"s{field}") for field in parameters]).cast("array<string>")
        given = F.map_keys(F.from_json(F.to_json(arguments), "map<string,string>"))
        extra = F.transform(F.array_except(given, known), lambda x: F.concat(F.substr(x, F.lit(2)), F.lit(" is not a parameter")))
        each = F.concat(F.array_compact(F.array(*found).cast("array<string>")), F.coalesce(extra, F.array().cast("array<string>")))
        faults = F.when(name == tool, each).otherwise(faults)
    not_object = arguments.isNull() | ~F.coalesce(F.schema_of_variant(arguments).startswith("OBJECT"), F.lit(False))
    return F.sort_array(F.when(not_object, F.array(F.lit("arguments are not a JSON object"))).otherwise(faults))


def nearest_calls(calls: DataFrame, mentions: DataFrame) -> DataFrame:
    """``mentions`` with ``call_turn``: the last call up to their turn that has their identifier, else the first after it.

    Both have distinct rows ``(conv_id, call_id, turn)``. The join settles all but mentions that stand
    between two calls of one identifier; those are read in order together with the calls.
    """
    ends = calls.groupBy("conv_id", "call_id").agg(F.min("turn").alias("first_call"), F.max("turn").alias("last_call"))
    joined = mentions.join(ends.hint("shuffle_hash"), ["conv_id", "call_id"])
    between = (F.col("first_call") <= F.col("turn")) & (F.col("turn") < F.col("last_call"))
    settled = joined.where(~between).select(
        *CALL_KEY, F.when(F.col("turn") < F.col("first_call"), F.col("first_call")).otherwise(F.col("last_call")).alias("call_turn"))
    again = ends.where("first_call < last_call").select("conv_id", "call_id")
    starts = calls.join(again, ["conv_id", "call_id"], "left_semi").withColumn("call_turn", F.col("turn"))
    in_order = joined.where(between).select(*CALL_KEY, F.lit(None).cast("long").alias("call_turn"), F.lit(True).alias("mention"))
    so_far = Window.partitionBy("conv_id", "call_id").orderBy("turn").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = in_order.unionByName(starts.withColumn("mention", F.lit(False))).withColumn("call_turn", F.max("call_turn").over(so_far))
    return settled.unionByName(found.where("mention").drop("mention"))


def step(after: int, turn: str, call_id: str) -> Column:
    """One level of a place: messages within a call come before its results."""
    return F.struct(F.lit(after).alias("after"), F.col(turn).cast("long").alias("turn"), F.col(call_id).alias("id"))


def nested_places(inner: DataFrame) -> DataFrame:
    """Places ``(conv_id, call_id, turn, steps)`` of calls made within others, given ``up_id`` and ``up_turn`` of the outer call.

    Each pass doubles the levels that a place covers. Outer calls are earlier than inner ones, so it ends.
    """
    places = inner.withColumn("steps", F.array(step(0, "turn", "call_id")))
    while True:
        places = land(places, "call-places")
        if places.where("up_turn is not null").isEmpty():
            return places.drop("up_id", "up_turn")
        above = places.select("conv_id", F.col("call_id").alias("up_id"), F.col("turn").alias("up_turn"), F.col("steps").alias("above"),
                              F.col("up_id").alias("next_id"), F.col("up_turn").alias("next_turn"))
        outermost = F.when(F.col("up_turn").isNotNull(), F.array(step(0, "up_turn", "up_id")))
        places = places.join(above, ["conv_id", "up_id", "up_turn"], "left").select(
            *CALL_KEY, F.col("next_id").alias("up_id"), F.col("next_turn").alias("up_turn"),
            F.concat(F.coalesce("above", outermost, F.array().cast("array<struct<after:int,turn:bigint,id:string>>")), "steps").alias("steps"))


def format_tool_chats(messages: DataFrame, tools: Tools) -> DataFrame:
    """One line of canonical JSON per message, every message behind what it depends on.

    ``messages`` has ``conv_id, turn, role, text`` and, null where they don't
    apply, ``call_id``, ``tool`` and ``arguments`` (JSON text) of a call or
    ``call_id`` of a result (role ``tool``). It may have ``parent_id``: the call during which a message was
    written, as when a called agent calls tools itself. Returns

    - ``conv_id`` and ``place`` (one step per level of calls): sort by both to get the conversation in order;
    - ``turn`` and ``role`` as given;
    - ``status``: ``message``, ``answered``, ``unanswered`` or ``repeated`` for calls (repeated: no
      result, and an earlier call has the id), ``result`` or ``orphan`` for results;
    - ``faults``: what the tool's schema has against the arguments; null where there is no call;
    - ``json``: the message, null fields left out. Arguments that are no JSON stand there as ``{"unparsed": text}``.

    A result answers the nearest call before it that has its id, so ids may start again at any turn. If there is
    none, it answers the first one after it. It comes behind its call and all that was written during it; one without
    a call keeps its place. A message whose parent isn't among the earlier calls keeps its place too. Rows with a
    null ``conv_id``, ``turn`` or ``call_id`` are never linked. Each input row gives one row, repeated rows included, and
    other columns are ignored.
    """
    parent = F.col("parent_id").cast("string") if "parent_id" in messages.columns else F.lit(None).cast("string")
    is_result = F.coalesce(F.col("role") == "tool", F.lit(False))
    rows = messages.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), "role", "text", F.col("call_id").cast("string").alias("call_id"), "tool",
        "arguments", is_result.alias("is_result"), F.when(~is_result, parent).alias("parent_id"))
    keys = land(rows.where("conv_id is not null and turn is not null and coalesce(call_id, parent_id) is not null").select(
        *CALL_KEY, "is_result", "parent_id").distinct(), "call-keys")
    calls = keys.where("not is_result and call_id is not null").select(*CALL_KEY).distinct()
    results = nearest_calls(calls, keys.where("is_result").select(*CALL_KEY))
    answered = results.select("conv_id", "call_id", F.col("call_turn").alias("turn")).distinct().withColumn("has_answer", F.lit(True))
    firsts = calls.groupBy("conv_id", "call_id").agg(F.min("turn").alias("first_call"))
    states = calls.join(firsts, ["conv_id", "call_id"]).join(answered, CALL_KEY, "left").select(
        *CALL_KEY, F.lit(False).alias("is_result"), F.lit(None).cast("long").alias("call_turn"),
        F.when(F.col("has_answer"), "answered").when(F.col("turn") > F.col("first_call"), "repeated").otherwise("unanswered").alias("state"))
    links = states.unionByName(results.select(*CALL_KEY, F.lit(True).alias("is_result"), "call_turn", F.lit("result").alias("state")))
    named = F.col("conv_id").isNotNull() & F.col("turn").isNotNull() & F.col("call_id").isNotNull()
    linked = rows.where(named).join(links.hint("shuffle_hash"), [*CALL_KEY, "is_result"], "left").unionByName(
        rows.where(~named), allowMissingColumns=True)
    outer = F.when(F.col("call_turn").isNotNull(), F.array(step(0, "call_turn", "call_id")))

    within = keys.where("parent_id is not null")
    if "parent_id" in messages.columns and not within.isEmpty():
        # A call that is as late as the message can't be its parent: looking from the turn before keeps links free of circles.
        seen = within.select("conv_id", F.col("parent_id").alias("call_id"), (F.col("turn") - 1).alias("turn")).distinct()
        ups = nearest_calls(calls, seen).where("call_turn <= turn").select(
            "conv_id", F.col("call_id").alias("parent_id"), (F.col("turn") + 1).alias("turn"), F.col("call_turn").alias("up_turn"))
        ups = land(ups, "outer-calls")
        inner = within.where("call_id is not null").join(ups, ["conv_id", "parent_id", "turn"]).groupBy(*CALL_KEY).agg(
            F.min(F.struct("up_turn", "parent_id")).alias("up")).select(*CALL_KEY, F.col("up.parent_id").alias("up_id"), "up.up_turn")
        places = nested_places(inner).select(
            "conv_id", F.col("call_id").alias("at_id"), F.col("turn").alias("at_turn"), F.col("steps").alias("at_steps"))
        linked = linked.join(ups, ["conv_id", "parent_id", "turn"], "left").withColumns({
            "at_id": F.when(F.col("is_result"), F.col("call_id")).otherwise(F.col("parent_id")),
            "at_turn": F.coalesce("call_turn", "up_turn")}).join(places, ["conv_id", "at_id", "at_turn"], "left")
        outer = F.coalesce("at_steps", F.when(F.col("at_turn").isNotNull(), F.array(step(0, "at_turn", "at_id"))))

    is_call = ~F.col("is_result") & F.col("call_id").isNotNull()
    answers = F.col("call_turn").isNotNull()
    own = F.array(F.when(answers, step(1, "turn", "call_id")).otherwise(step(0, "turn", "call_id")))
    # Spark would work the arguments out anew for each use; an array of one entry is worked out once.
    read = linked.withColumn("marked", F.explode(F.array(F.when(is_call, marked_json(F.col("arguments"))))))
    message = F.to_json(F.struct(
        F.when(is_call, F.struct(F.col("call_id").alias("id"), F.col("tool").alias("name"))).alias("call"),
        F.col("text").alias("content"), "role", F.when(F.col("is_result"), F.col("call_id")).alias("tool_call_id")))
    arguments = F.coalesce(unmarked_json(F.col("marked")), F.to_json(F.struct(F.col("arguments").alias("unparsed"))))
    opening = '{"call":{'
    with_arguments = F.concat(F.lit(opening + '"arguments":'), arguments, F.lit(","), F.substr(message, F.lit(len(opening) + 1)))
    return read.select(
        "conv_id", F.coalesce(F.concat(outer, own), own).alias("place"), "turn", "role",
        F.coalesce("state", F.when(F.col("is_result"), "orphan").when(is_call, "unanswered").otherwise("message")).alias("status"),
        F.when(is_call, argument_faults(F.col("tool"), F.col("marked"), tools)).alias("faults"),
        F.when(is_call, with_arguments).otherwise(message).alias("json"),
    )
