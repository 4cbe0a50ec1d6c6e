import itertools
import os

from greenledger.llm.pieces import Segmenter, encode_texts, read_vocabulary

TEXTS = ["", " ", "  two  spaces ", "The quick brown fox.\n\n\tjumps", "▁ sign ▁▁", "日本語 𝔘 \u0000 é é", "x" * 5000, "a\r\nb"]


def test_best_segmentation_by_brute_force():
    scores = {"a": -1.0, "b": -2.0, "ab": -2.5, "ba": -1.2, "aba": -2.1, "bb": -4.5}
    vocabulary = [(p, s, "text") for p, s in scores.items()] + [(f"<0x{b:02X}>", 0.0, "byte") for b in range(256)]
    segmenter = Segmenter(vocabulary)
    for n in range(1, 8):
        for text in map("".join, itertools.product("ab", repeat=n)):
            best = {0: 0.0}
            for end in range(1, n + 1):
                best[end] = max(best[end - len(p)] + s for p, s in scores.items() if text[:end].endswith(p))
            found = [vocabulary[i][0] for i in segmenter.segment(text)]
            assert "".join(found) == text and abs(sum(scores[p] for p in found) - best[n]) < 1e-9


def test_texts_survive_encoding(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate([*TEXTS, None])], "doc_id long, text string, pieces int")
    rows = {r["doc_id"]: r for r in encode_texts(docs).collect()}
    assert len(rows) == len(TEXTS) + 1 and all(r["restored"] for r in rows.values())
    segmenter = Segmenter(read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    for i, text in enumerate(TEXTS):
        assert segmenter.decode(rows[i]["pieces"]) == text and rows[i]["n_pieces"] == len(rows[i]["pieces"])
    assert rows[len(TEXTS)]["pieces"] is None
    assert encode_texts(docs.limit(0)).count() == 0
