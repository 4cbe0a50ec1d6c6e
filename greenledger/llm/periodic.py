"""Find runs of repeated words: stretches that say the same words four times or more in a row.

A run of period q has the same words q places apart, from its first word to its
last. Short periods are found by comparing each text with itself moved by 1, 2,
... 7 words. For longer ones, comparing every distance would cost the square of a
text's length, so distances are proposed by string synchronising sets. At each
scale t = 8, 16, 32, ... a position is selected if, of the t + 1 windows of t
words that start at it or up to t later, the first or the last has the smallest
hash. The choice depends on nothing but the 2t words that follow, and some
position is selected within any t places, unless the text there already belongs
to a run of a much shorter period, which an earlier step has found. So a run with
t <= q < 2t holds two neighbouring selected positions with equal words after
them, q apart. Every such pair is extended both ways, exactly.

Equal windows are recognised by numbers given to pairs of half as long windows,
not by hashes of the text, so no two different ones are ever taken as equal.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from greenledger.llm.shingles import mixed

MIN_ROUNDS = 4
MIN_WORDS = 6
FIRST_SCALE = 8
CHUNK_WORDS = 1 << 18
RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
NEVER = np.uint64(2**64 - 1)


def _agreement(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
    """How many words agree from places ``a`` and ``b`` on, or before them; ``b`` lies behind ``a``."""
    total = np.zeros(len(a), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        width, names = 1 << level, levels[level]
        while True:
            x, y = (a - total - width, b - total - width) if back else (a + total, b + total)
            inside = (x >= 0) & (y < len(names))
            equal = inside & (names[np.where(inside, x, 0)] == names[np.where(inside, y, 0)])
            total += equal * width
            # Below the top level, one step per level is all that can still agree.
            if level < len(levels) - 1 or not equal.any():
                break
    return total


def _distinct(runs: list[np.ndarray]) -> np.ndarray:
    """Rows ``(start, length, period)`` in order, each stretch once and with its smallest period."""
    found = np.concatenate(runs)
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    first = np.ones(len(found), bool)
    first[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    return found[first]


def word_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs in a sequence of word numbers as rows ``(start, length, period)``.

    The sequence may hold many texts, each followed by a number found nowhere
    else; ``longest`` is the length of the longest one.
    """
    runs = [np.empty((0, 3), np.int64)]
    for period in range(1, min(FIRST_SCALE, longest // MIN_ROUNDS + 1)):
        equal = np.concatenate([[False], words[period:] == words[:-period], [False]])
        edges = np.flatnonzero(equal[1:] != equal[:-1])
        starts, lengths = edges[::2], edges[1::2] - edges[::2] + period
        long = lengths >= max(MIN_WORDS, MIN_ROUNDS * period)
        runs.append(np.stack([starts[long], lengths[long], np.full(long.sum(), period)], axis=1))
    levels, scale = [words.astype(np.int32)], FIRST_SCALE
    while MIN_ROUNDS * scale <= longest:
        while 1 << (len(levels) - 1) < 2 * scale:
            names, width = levels[-1].astype(np.int64), 1 << (len(levels) - 1)
            pairs = names[:-width] * (int(names.max()) + 1) + names[width:]
            levels.append(pd.factorize(pairs)[0].astype(np.int32))
        found = _distinct(runs)
        # Windows inside a run of a much shorter period are left out: there, every period's worth of places would be selected.
        short = found[(MIN_ROUNDS * found[:, 2] <= scale) & (found[:, 1] >= scale)]
        windows = mixed(levels[-2].astype(np.uint64))
        covered = np.zeros(len(windows) + 1, np.int64)
        np.add.at(covered, short[:, 0], 1)
        np.add.at(covered, short[:, 0] + short[:, 1] - scale + 1, -1)
        windows[np.cumsum(covered)[:-1] > 0] = NEVER
        least, width = windows, 1
        while width < scale:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        least = np.minimum(least[:-1], least[1:])
        selected = np.flatnonzero((least != NEVER) & ((windows[:-scale] == least) | (windows[scale:] == least)))
        context = levels[-1][selected]
        order = np.argsort(context, kind="stable")
        apart = np.diff(selected[order])
        pairs = (np.diff(context[order]) == 0) & (apart >= scale) & (apart < 2 * scale)
        first, period = selected[order][:-1][pairs], apart[pairs]
        before = _agreement(levels, first, first + period, back=True)
        length = before + _agreement(levels, first, first + period, back=False) + period
        long = length >= MIN_ROUNDS * period
        runs.append(np.stack([first - before, length, period], axis=1)[long])
        scale *= 2
    return _distinct(runs)


def _chunks(texts: list[list[bytes]]):
    """Groups of texts of like length, so that few long ones don't set the number of scales for all."""
    group, size = [], 0
    for i in sorted(range(len(texts)), key=lambda i: len(texts[i])):
        if group and size + len(texts[i]) > CHUNK_WORDS:
            yield group
            group, size = [], 0
        group.append(i)
        size += len(texts[i]) + 1
    if group:
        yield group


def text_runs(texts: list[list[bytes]]) -> list[tuple[np.ndarray, list[bytes]]]:
    """For each text, given as words: its runs, and the words that are left when each run is said once."""
    out = [(np.empty((0, 3), np.int64), words) for words in texts]
    for group in _chunks(texts):
        sizes = np.array([len(texts[i]) for i in group])
        ends = np.cumsum(sizes + 1)
        numbers = np.empty(ends[-1], np.int64)
        between = np.zeros(len(numbers), bool)
        between[ends - 1] = True
        known, _ = pd.factorize(np.array([w for i in group for w in texts[i]] + [b""], object)[:-1])
        numbers[~between] = known
        numbers[between] = len(numbers) + np.arange(len(group))
        runs = word_runs(numbers, int(sizes.max()))
        home = np.searchsorted(ends, runs[:, 0], side="right")
        for k in np.unique(home):
            mine = runs[home == k] - [ends[k] - sizes[k] - 1, 0, 0]
            words = texts[group[k]]
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, mine[:, 0] + mine[:, 2], 1)
            np.add.at(change, mine[:, 0] + mine[:, 1], -1)
            out[group[k]] = (mine, [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)])
    return out


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The runs of repeated words in each text, and the text with every run said once.

    Returns ``id_col, n_words, runs, collapsed`` for every row of ``docs``. A run is a
    stretch of words with smallest period q that is at least 4 q and 6 words long
    and can't be extended; ``runs`` lists its first word (from 0), length and
    period, by start and then period. ``collapsed`` joins the words that stay by one
    space: those after the first q words of a run go. A null or empty text has no
    word and no run. Rows are treated one by one, so repeated rows and repeated or
    null ids give a row each; other columns are left out, whatever their names.
    """

    def find(batches):
        for batch in batches:
            texts = [(text or b"").split() for text in batch.column(1).cast(pa.binary()).to_pylist()]
            found = text_runs(texts)
            sizes = [len(runs) for runs, _ in found]
            rows = np.concatenate([np.empty((0, 3), np.int64), *[runs for runs, _ in found]])
            runs = pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(3)], ["start", "length", "period"])
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, texts), pa.int64()), pa.ListArray.from_arrays(offsets, runs),
                 pa.array([b" ".join(left) for _, left in found], pa.binary()).cast(pa.string())],
                names=[id_col, "n_words", "runs", "collapsed"],
            )

    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType([rows.schema[0]]).add("n_words", "long").add("runs", T.ArrayType(RUN)).add("collapsed", "string")
    return rows.mapInArrow(find, schema)
