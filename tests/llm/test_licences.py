import random

from greenledger.llm.licences import TEMPLATES, align, licence_notices, rising, words


def test_longest_rising_part_and_alignment():
    rng = random.Random(1)
    for _ in range(50):
        pairs = list(enumerate(rng.sample(range(20), 9)))
        best = {}
        for i, at in pairs:
            best[i] = 1 + max([best[j] for j, other in pairs[:i] if other < at], default=0)
        chain = rising(pairs)
        assert len(chain) == max(best.values()) and all(a[1] < b[1] for a, b in zip(chain, chain[1:]))
    a, b = "x the cat sat on the mat y".split(), "the cat slept on the mat".split()
    assert [a[i] for i, _ in align(a, b)] == "the cat on the mat".split() and all(a[i] == b[j] for i, j in align(a, b))


def test_notices_are_found_whole_changed_and_twice(spark):
    long = TEMPLATES["MIT"][1]
    filler = " ".join(f"word{i} the license of a" for i in range(500))
    texts = {
        1: filler + "\nReleased under the MIT License.\n" + filler, 2: None, 3: "", 4: filler,
        5: long.replace("any person", "any one person").replace("without restriction", "freely").upper(),
        6: "Licensed under the Apache License, Version 2.0. " + filler + " Licensed under the Apache License, Version 2.0.",
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, licences string")
    found = {r["doc_id"]: [x["licence"] for x in r["licences"]] for r in licence_notices(docs).collect()}
    assert found == {1: ["MIT"], 2: [], 3: [], 4: [], 5: ["MIT"], 6: ["Apache-2.0"] * 2}
    assert licence_notices(docs.limit(0)).count() == 0


def test_similar_licences_are_told_apart_and_notices_are_whole(spark):
    gpl = TEMPLATES["GPL-2.0"][-1]
    cases = [
        ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
        ("This work is licensed under the GNU General Public License, version 4.", []),
        ("Licensed under the GNU Lesser General Public License, version 2.1.", ["LGPL-2.1"]),
        (gpl.replace("GNU General", "GNU Affero General").replace("version 2", "version 3"), ["AGPL-3.0"]),
        ("Licensed under CC BY-ND 4.0.", ["CC-BY-ND-4.0"]),
        ("Licensed under CC BY-SA 4.0. Licensed under CC BY 4.0. Licensed under CC BY-NC 4.0.",
         ["CC-BY-SA-4.0", "CC-BY-4.0", "CC-BY-NC-4.0"]),
        *[(texts[-1], [name]) for name, texts in TEMPLATES.items()],
        *[(max(texts, key=len), [name]) for name, texts in TEMPLATES.items()],
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = {r["doc_id"]: r["licences"] for r in licence_notices(docs).collect()}
    assert {i: [x["licence"] for x in hits] for i, hits in found.items()} == {i: names for i, (_, names) in enumerate(cases)}
    for i, (text, names) in enumerate(cases[6:], 6):
        assert (found[i][0]["first_word"], found[i][0]["last_word"]) == (0, len(words(text.encode())) - 1), names
