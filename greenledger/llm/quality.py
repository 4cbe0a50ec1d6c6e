"""Document quality by weak supervision.

Simple rules each vote that a text is good, vote that it is bad, or abstain.
No rule is trusted outright: expectation-maximisation estimates how often each
one is right from how the rules agree over the whole corpus, and a text is kept
when its posterior probability of being good reaches a threshold. One odd
property therefore never removes a text by itself unless that rule has proved
reliable.

Texts are measured in Arrow batches. What reaches the driver is the number of
texts per pattern of votes, at most three to the power of the number of rules at any corpus size.
"""

from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from greenledger.llm.shared import land

SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SMALL_LETTERS = CAPITALS.lower()
BREAKS = b" \t\n\x0b\x0c\r"

MEASURES = {
    "n_words": "words in the text",
    "word_chars": "characters in those words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words inside a run of three words that occurs twice or more",
    "n_lines": "lines with a word",
    "n_capitals": "letters A to Z",
    "n_small": "letters a to z",
    "n_stops": "full stops, question and exclamation marks",
    "n_short": "words of one to three letters and nothing else, most of them function words",
}


def measure(text: bytes) -> tuple[int, ...]:
    """The MEASURES of one UTF-8 text, in their order."""
    words = text.split()
    runs = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(runs)) < len(runs):
        counts, covered = Counter(runs), 0
        for at, run in enumerate(runs):
            if counts[run] > 1:
                repeated += at + 3 - max(at, covered)
                covered = at + 3
    lines = [line for line in text.split(b"\n") if line.strip()]
    continuation = len(text) - len(text.translate(None, bytes(range(0x80, 0xC0))))
    return (
        len(words),
        len(text) - continuation - sum(text.count(b) for b in BREAKS),
        sum(text.count(b) for b in SYMBOLS),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
        len(text) - len(text.translate(None, CAPITALS)),
        len(text) - len(text.translate(None, SMALL_LETTERS)),
        text.count(b".") + text.count(b"?") + text.count(b"!"),
        sum(1 for w in words if len(w) < 4 and w.isalpha()),
    )


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and the MEASURES of its whole text (a null text counts as empty)."""
    kind = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField(id_col, kind)] + [T.StructField(m, T.LongType()) for m in MEASURES])

    def run(batches):
        for batch in batches:
            rows = [measure(t or b"") for t in batch.column(1).cast(pa.binary()).to_pylist()]
            columns = zip(*rows) if rows else [[]] * len(MEASURES)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns)], names=schema.names
            )

    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(run, schema)


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, F.lit("-")).when(good, F.lit("+")).otherwise(F.lit("0"))


def rules() -> dict[str, Column]:
    """Votes over the MEASURES: ``+`` good, ``-`` bad, ``0`` no opinion. Null-free, and defined for empty texts."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    lines = F.greatest("n_lines", F.lit(1))
    per_word = F.col("word_chars") / words
    latin = F.col("n_capitals") + F.col("n_small") >= 0.4 * F.col("word_chars")
    return {
        "function_words": _vote(F.col("n_short") >= 0.12 * words, latin & (F.col("n_short") < 0.04 * words) & (words >= 20)),
        "symbols": _vote(F.col("n_symbols") <= 0.02 * words, F.col("n_symbols") > 0.1 * words),
        "repeated_words": _vote(F.col("n_repeat_words") <= 0.15 * words, F.col("n_repeat_words") > 0.4 * words),
        "repeated_lines": _vote((F.col("n_dup_lines") == 0) & (lines >= 3), F.col("n_dup_lines") > 0.3 * lines),
        "capitals": _vote(F.col("n_capitals") <= 0.1 * chars, F.col("n_capitals") > 0.3 * chars),
        "word_length": _vote(per_word.between(3.5, 7.5), ~per_word.between(2.5, 12)),
        "sentences": _vote(
            F.col("n_stops").between(0.02 * words, 0.3 * words), (F.col("n_stops") > 0.8 * words) | (
                (F.col("n_stops") < 0.002 * words) & (words >= 100))
        ),
    }



# Share of "+", "-" and "0" votes that a rule is first believed to cast on good and on bad texts.
BELIEF = {"good": {"+": 0.85, "-": 0.02, "0": 0.13}, "bad": {"+": 0.5, "-": 0.35, "0": 0.15}}


def fit_accuracies(
    patterns: dict[str, int], rounds: int = 500, good: float = 0.9, weight: float = 0.01
) -> tuple[float, list[dict]]:
    """Share of good texts and how each rule votes on good and on bad ones.

    ``patterns`` has the number of texts per pattern of votes. The estimate
    starts from BELIEF and a share ``good`` of good texts, which also count as
    ``weight`` times the corpus throughout: a rule that never votes against a
    text keeps a defined accuracy, and a corpus without bad texts isn't split
    in two.
    """
    n = sum(patterns.values())
    width = len(next(iter(patterns), ""))
    share, accuracy = good, [BELIEF] * width
    for _ in range(rounds):
        counts = [{c: {v: p * weight * n for v, p in BELIEF[c].items()} for c in BELIEF} for _ in range(width)]
        total = good * weight * n
        for votes, k in patterns.items():
            p = posterior(votes, share, accuracy)
            total += k * p
            for rule, v in zip(counts, votes):
                rule["good"][v] += k * p
                rule["bad"][v] += k * (1 - p)
        before = share
        share = total / (n * (1 + weight)) if n else good
        if n:
            accuracy = [{c: {v: k / sum(by.values()) for v, k in by.items()} for c, by in r.items()} for r in counts]
        if abs(share - before) < 1e-9:
            break
    return share, accuracy


def posterior(votes: str, share: float, accuracy: list[dict]) -> float:
    """Probability that a text with these votes is good."""
    odds = math.log(share / (1 - share))
    for v, rule in zip(votes, accuracy):
        odds += math.log(rule["good"][v] / rule["bad"][v])
    return 1 / (1 + math.exp(-max(-700.0, min(700.0, odds))))


def quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """Measures, votes, posterior and verdict per document.

    Returns ``id_col``, the MEASURES, ``votes`` (one sign per rule, in the order of ``rules``),
    ``p_good`` and ``good`` (``p_good >= threshold``). Every input row gives one
    row: null and empty texts measure 0 throughout, repeated rows give equal
    rows, an empty table gives an empty one, and other columns are ignored.
    """
    rows = land(
        measured(docs, id_col, text_col).withColumn("votes", F.concat(*rules().values())), "quality-votes"
    )
    patterns = {r["votes"]: r["n"] for r in rows.groupBy("votes").agg(F.count("*").alias("n")).collect()}
    share, accuracy = fit_accuracies(patterns)
    log_odds = F.lit(math.log(share / (1 - share)))
    for i, rule in enumerate(accuracy):
        vote = F.substring("votes", i + 1, 1)
        for v in "+-0":
            log_odds = log_odds + F.when(vote == v, math.log(rule["good"][v] / rule["bad"][v])).otherwise(0.0)
    return rows.withColumn("p_good", 1 / (1 + F.exp(-log_odds))).withColumn("good", F.col("p_good") >= threshold)
