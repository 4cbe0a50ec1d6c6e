import json
import random
from decimal import Decimal

from pyspark.sql import functions as F

from greenledger.llm.toolcalls import canonical_number, format_tool_chats

TOOLS = {"find": {"text": ("string", True), "most": ("integer", False)}, "now": {}}

# A conversation made up for this test.
ROWS = [
    (1, 0, "user", "When is it?", None, None, None),
    (1, 1, "tool", "noon", "b", None, None),
    (1, 2, "assistant", None, "a", "find", '{"most": 3, "text" : "é"}'),
    (1, 3, "assistant", None, "b", "now", "{}"),
    (1, 4, "tool", "found", "a", None, None),
    (1, 5, "tool", "nothing asked", "zz", None, None),
    (1, 6, "assistant", None, "c", "find", '{"most": 1.5, "more": 1}'),
    (1, 7, "assistant", None, "d", "fly", "{broken"),
    (1, 8, "assistant", None, "e", "fly", "{}"),
    (1, 9, "assistant", None, "a", "now", None),
    (2, 2, "tool", "another conversation", "a", None, None),
    (None, 0, None, None, None, None, None),
]
SCHEMA = "conv_id long, turn long, role string, text string, call_id string, tool string, arguments string"


def test_results_follow_their_calls(spark):
    rows = format_tool_chats(spark.createDataFrame(ROWS, SCHEMA), TOOLS).orderBy("conv_id", "place").collect()
    assert len(rows) == len(ROWS)
    assert [r["turn"] for r in rows if r["conv_id"] == 1] == [0, 2, 4, 3, 1, 5, 6, 7, 8, 9]
    by_turn = {r["turn"]: r for r in rows if r["conv_id"] == 1}
    assert [by_turn[t]["status"] for t in range(10)] == [
        "message", "result", "answered", "answered", "result", "orphan", "unanswered", "unanswered", "unanswered", "repeated"]
    assert by_turn[2]["json"] == '{"call":{"arguments":{"most":3,"text":"é"},"id":"a","name":"find"},"role":"assistant"}'
    assert all(json.loads(r["json"]) is not None for r in rows)
    assert by_turn[2]["faults"] == [] and by_turn[3]["faults"] == [] and by_turn[0]["faults"] is None
    assert by_turn[6]["faults"] == ["more is not a parameter", "most is not of type integer", "text is missing"]
    assert by_turn[7]["faults"] == ["arguments are not a JSON object"] == by_turn[9]["faults"]
    assert by_turn[8]["faults"] == ["unknown tool fly"]
    assert [r["status"] for r in rows if r["conv_id"] == 2] == ["orphan"]
    assert format_tool_chats(spark.createDataFrame([], SCHEMA), TOOLS).count() == 0


def test_identifiers_may_start_again(spark):
    # A conversation made up for this test.
    calls = [(1, turn, "assistant", None, "a", "now", "{}") for turn in (1, 4, 6, 8)]
    results = [(1, turn, "tool", "noon", "a", None, None) for turn in (0, 2, 3, 5, 9)]
    rows = format_tool_chats(spark.createDataFrame(calls + results, SCHEMA), TOOLS).orderBy("conv_id", "place").collect()
    assert [r["turn"] for r in rows] == [1, 0, 2, 3, 4, 5, 6, 8, 9]
    assert [r["status"] for r in rows if r["role"] == "assistant"] == ["answered", "answered", "repeated", "answered"]


def in_order_by_hand(rows: list[tuple]) -> list[int]:
    """Turns of one conversation, each message behind what it depends on: a tree, walked from its roots."""
    calls = {(r[4], r[1]) for r in rows if r[2] != "tool" and r[4]}
    within, roots = {}, []

    def call(name, turn, later):
        own = sorted(t for i, t in calls if i == name)
        before = [t for t in own if t <= turn]
        return (name, before[-1]) if before else (name, own[0]) if own and later else None

    for _, turn, role, _, call_id, _, _, parent in rows:
        answers = role == "tool"
        outer = call(call_id, turn, True) if answers else call(parent, turn - 1, False)
        siblings = within.setdefault(outer, []) if outer else roots
        siblings.append((bool(outer) and answers, turn, None if answers else call_id))

    def walk(messages):
        for answers, turn, call_id in sorted(messages, key=lambda m: m[:2]):
            yield turn
            if not answers and call_id:
                yield from walk(within.get((call_id, turn), []))

    return list(walk(roots))


def test_order_equals_a_walk_of_the_tree(spark):
    # Conversations made up for this test: few identifiers, so they start again and nest deeply.
    rng = random.Random(3)
    rows = []
    for conv in range(60):
        names = "abcdefgh"[: rng.randrange(1, 9)]
        for turn in range(rng.randrange(1, 25)):
            role = rng.choice(["user", "assistant", "assistant", "tool"])
            call_id = rng.choice(names) if role != "user" else None
            parent = rng.choice(names) if rng.random() < 0.6 else None
            rows.append((conv, turn, role, "text", call_id, "now", "{}", parent))
    found = {}
    for r in format_tool_chats(spark.createDataFrame(rows, SCHEMA + ", parent_id string"), TOOLS).orderBy("conv_id", "place").collect():
        found.setdefault(r["conv_id"], []).append(r["turn"])
    assert found == {conv: in_order_by_hand([r for r in rows if r[0] == conv]) for conv in found}
    assert sum(map(len, found.values())) == len(rows)


def test_equal_numbers_have_one_form(spark):
    rng = random.Random(4)
    numbers = ["0", "-0", "0.0", "0e5", "1", "1e0", "1.0", "10e-1", "100", "1E2", "1e+2", "0.01", "1e-2", "12.50", "1e400", "-1e-400", "9" * 60,
               "1" + "0" * 50, "1e50", "1e99999999999"]
    numbers += [f"{rng.choice(['', '-'])}{rng.randrange(200)}.{rng.randrange(1000):03}e{rng.randrange(-60, 60)}" for _ in range(300)]
    found = spark.createDataFrame([(n,) for n in numbers], "n string").select("n", canonical_number(F.col("n")).alias("form")).collect()
    forms = {}
    for r in found:
        if r["n"] != "1e99999999999":
            assert Decimal(r["form"]) == Decimal(r["n"])
            forms.setdefault(Decimal(r["n"]), set()).add(r["form"])
    assert all(len(f) == 1 for f in forms.values())
    by_number = {r["n"]: r["form"] for r in found}
    assert by_number["1e0"] == "1" and by_number["-0"] == "0" and by_number["9" * 60] == "9" * 60 and by_number["1e99999999999"]


def test_arguments_keep_strings_and_digits(spark):
    long = "9" * 42
    odd = '{ "n1" : "n5", "s" : [1.50, "\\"7\\\\", true, null, -2e0], "é\\n" : {"b":"1", "a":' + long + '}}'
    escapes = json.dumps({"text": '"\\' * 200_000, "most": 1})
    texts = [odd, escapes, '{"text":"1","most":3.0}', '{"text":1,"most":"3"}', '{"a":1}"', '{"a":01}', None, "[1]", ""]
    rows = [(1, i, "assistant", None, f"c{i}", "find", text) for i, text in enumerate(texts)]
    found = format_tool_chats(spark.createDataFrame(rows, SCHEMA), TOOLS).orderBy("turn").collect()
    shown = [r["json"].removeprefix('{"call":{"arguments":').removesuffix(f',"id":"c{i}","name":"find"}},"role":"assistant"}}')
             for i, r in enumerate(found)]
    assert shown[0] == '{"n1":"n5","s":[1.5,"\\"7\\\\",true,null,-2],"é\\n":{"a":' + long + ',"b":"1"}}'
    assert json.loads(shown[1]) == json.loads(escapes) and found[1]["faults"] == [] == found[2]["faults"]
    assert found[3]["faults"] == ["most is not of type integer", "text is not of type string"]
    assert shown[5:7] == ['{"unparsed":"{\\"a\\":01}"}', "{}"] and shown[7] == "[1]"
    assert all(r["faults"] == ["arguments are not a JSON object"] for r in found[5:])
    assert all(json.loads(r["json"])["call"]["name"] == "find" for r in found)
