import random

from greenledger.llm.lines import drop_repeated_lines

LINES = [f"This is line number {i} of a text that is long enough to count" for i in range(40)]


def test_later_runs_go_and_the_first_stays(spark):
    text = "\n".join
    texts = {
        1: text(LINES[:10]), 2: text(["own start", *LINES[3:9], "", "own end"]), 3: text(LINES[:10]), 4: None, 5: "",
        6: text(LINES[20:22]), 7: text(["a", "b", "c", "d"]), 8: text(["a", "b", "c", "d"]),
        9: text([*LINES[30:34], "between", *LINES[30:34]]), 10: text([LINES[5], "alone", LINES[7]]),
    }
    docs = spark.createDataFrame([(i, t, 7) for i, t in texts.items()], "doc_id long, text string, doc int")
    rows = {r["doc_id"]: r for r in drop_repeated_lines(docs).collect()}
    assert len(rows) == len(texts) and all(r["doc"] == 7 for r in rows.values())
    changed = {2: text(["own start", "", "own end"]), 3: "", 9: text([*LINES[30:34], "between"])}
    assert {i: r["text"] for i, r in rows.items()} == texts | changed
    assert (rows[2]["lines_before"], rows[2]["lines_removed"]) == (9, 6)
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_a_line_in_every_document_does_not_remove_what_follows_it(spark):
    rows = [(i, "\n".join([LINES[0], *[f"{line} {i}" for line in LINES[1:6]], LINES[0]])) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert drop_repeated_lines(docs).where("lines_removed > 0").count() == 0


def test_long_lines_and_short_texts_are_repeats_too(spark):
    long = " ".join(LINES[:2])
    texts = {
        1: f"before\n{long}\nafter", 2: f"other\n{long}\nneighbours", 3: long, 4: "\n".join(LINES[10:12]),
        5: "\n".join(LINES[10:12]), 6: LINES[10],
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    changed = {2: "other\nneighbours", 3: "", 5: ""}
    assert {r["doc_id"]: r["text"] for r in drop_repeated_lines(docs).collect()} == texts | changed


def test_long_runs_of_short_lines_go_whole(spark):
    verse = [f"short line {i:03}" for i in range(60)]
    rows = [(1, "\n".join(verse)), (2, "\n".join(["own start", *verse, "own end"])), (3, "\n".join(verse[:7]))]
    found = {r["doc_id"]: r["text"] for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[0][1], 2: "own start\nown end", 3: rows[2][1]}


def test_a_run_goes_wherever_its_parts_stood_before(spark):
    heads, run = ["Contents", "Introduction"], [LINES[1], "Contents", "Introduction", LINES[2]]
    rows = [(1, "\n".join(heads)), (2, "\n".join(run)), (3, "\n".join(["own start", *run]))]
    rng = random.Random(3)
    some = ["a" * 5, "b" * 20, "c" * 40, "d" * 70, "e" * 110]
    rows += [(i, "\n".join(rng.choices(some, [4, 4, 4, 3, 1], k=rng.randint(1, 9)))) for i in range(4, 80)]
    texts = {i: text.split("\n") for i, text in rows}
    expected = {}
    for i, lines in texts.items():
        gone = set()
        for at in range(len(lines)):
            for j in range(1, i + 1):
                for other in range(at if j == i else len(texts[j])):
                    # Within one text, the earlier copy ends before the later one begins.
                    there = texts[j][other : at if j == i else None]
                    n = next((k for k, (x, y) in enumerate(zip(lines[at:], there)) if x != y), min(len(lines) - at, len(there)))
                    if sum(map(len, lines[at : at + n])) >= 100:
                        gone.update(range(at, at + n))
        expected[i] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
    assert expected[3] == "own start"
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in drop_repeated_lines(docs).collect()} == expected


def test_texts_under_one_id_lose_only_their_own_repeats(spark):
    text = "\n".join
    rows = [(1, text(LINES[:6])), (2, text(LINES[:6])), (2, text(LINES[10:16])), (3, text(LINES[20:23])), (3, text(LINES[20:23]))]
    found = [tuple(r)[:2] for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(found) == sorted([rows[0], (2, ""), *rows[2:]])


def test_blanks_around_lines_do_not_matter(spark):
    rows = [(1, "\n".join(LINES[:5])), (2, "own\r\n" + "\r\n".join(LINES[:5])), (3, "own\n\t" + " \n\t".join(LINES[1:4]))]
    found = {r["doc_id"]: r["text"] for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[0][1], 2: "own\r", 3: "own"}
