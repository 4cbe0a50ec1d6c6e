"""Group the spelling variants of a corpus: words that differ by one letter, under the commonest form.

Each word becomes a vector of letter counts. One edit changes at most two of its
counts by one: a replaced letter takes one from one letter and gives one to
another, an inserted letter only gives one. So the words near a given one lie
within an L1 distance of two, in a small box that k-d trees search quickly. Words
of each length are searched twice: for words of the same length, and for words
that are one letter shorter. What has fitting counts is then compared letter by
letter, so anagrams don't count.

The vocabulary is far smaller than the corpus, but it also grows with it. So the
tops of the trees, grown from a bounded sample, deal the words of each length to
cells; a word also visits the cells that its box reaches. Each cell is one task's
work: it grows its own trees over all its words. The sample decides how even the
cells are, and never what is found.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenledger.llm.shared import land

LETTERS = "[A-Za-zÀ-ÿ]+"
ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Places in a vector: a to z, then the letters from U+00C0 to U+00FF.
SIZE = 26 + 64
LEAF = 64
UNUSED = -1


class Split(NamedTuple):
    """A node of a k-d tree: words with at most ``most`` of ``letter`` lie below ``low``, the others below ``high``."""

    letter: int
    most: int
    low: Split | int
    high: Split | int


def letter_codes(words: np.ndarray, length: int) -> np.ndarray:
    """Words of one length as rows of letter places."""
    points = np.ascontiguousarray(words.astype(f"U{length}")).view(np.uint32).reshape(len(words), length).astype(np.int64)
    return np.where(points < 128, points - ord("a"), points - 0xC0 + 26)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    counts, rows = np.zeros((len(codes), SIZE), np.float32), np.arange(len(codes))
    for column in codes.T:
        counts[rows, column] += 1
    return counts


def grow(vectors: np.ndarray, leaf: int) -> tuple[Split | int, int]:
    """A k-d tree with leaves of about ``leaf`` vectors, and its number of leaves, which are numbered from 0.

    Every node splits by the letter that divides its vectors most evenly.
    """
    leaves = 0

    def node(rows):
        nonlocal leaves
        if len(rows) > leaf:
            here = vectors[rows]
            most = np.floor(np.median(here, axis=0))
            # With counts this small, the median may leave nothing above it; then one less is the other choice.
            shares = [(here <= m).mean(axis=0) for m in (most, most - 1)]
            evenness = np.abs(np.stack(shares) - 0.5)
            which, letter = np.unravel_index(np.argmin(evenness), evenness.shape)
            if evenness[which, letter] < 0.5:
                limit = int(most[letter] - which)
                below = here[:, letter] <= limit
                return Split(int(letter), limit, node(rows[below]), node(rows[~below]))
        leaves += 1
        return leaves - 1

    return node(np.arange(len(vectors))), leaves


def reach(tree: Split | int, vectors: np.ndarray, removes: bool):
    """Yield ``(leaf, rows)``: the leaves that could hold a vector's partners.

    A partner has one more of some letter and, with ``removes``, one less of
    another. So each word crosses at most one boundary up and one down, and the
    letter that it crossed by has a known count from there on.
    """
    start = np.full(len(vectors), UNUSED)
    stack = [(tree, np.arange(len(vectors)), start, start if removes else np.full(len(vectors), SIZE))]
    while stack:
        node, rows, up, down = stack.pop()
        if not len(rows):
            continue
        if not isinstance(node, Split):
            yield node, rows
            continue
        count = vectors[rows, node.letter]
        gained, lost = up == node.letter, down == node.letter
        count = count + gained - lost
        fixed = gained | lost
        below = count <= node.most
        rises = ~fixed & (count == node.most) & (up == UNUSED)
        falls = ~fixed & (count == node.most + 1) & (down == UNUSED)
        low, high = below | falls, ~below | rises
        stack.append((node.low, rows[low], up[low], np.where(falls, node.letter, down)[low]))
        stack.append((node.high, rows[high], np.where(rises, node.letter, up)[high], down[high]))


def _near(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ by exactly one replaced or, if ``long`` has one letter more, inserted letter."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    same = lambda x, y: np.logical_and.accumulate(x == y, axis=1).sum(axis=1)
    return same(short, long[:, :-1]) + same(short[:, ::-1], long[:, :0:-1]) >= short.shape[1]


def pairs(home: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``others`` and ``home`` that are one edit apart.

    ``home`` and ``others`` are words as letter places, all as long or all of
    ``others`` one letter shorter.
    """
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    removes = home.shape[1] == others.shape[1]
    points, queries = letter_counts(home), letter_counts(others)
    tree, leaves = grow(points, LEAF)
    held = [np.empty(0, np.int64)] * leaves
    # A vector's own leaf is the one it reaches without crossing a boundary.
    stack = [(tree, np.arange(len(points)))]
    while stack:
        node, rows = stack.pop()
        if isinstance(node, Split):
            low = points[rows, node.letter] <= node.most
            stack += [(node.low, rows[low]), (node.high, rows[~low])]
        else:
            held[node] = rows
    for leaf, rows in reach(tree, queries, removes):
        inside = points[held[leaf]]
        # Differences are whole numbers: one letter more is a squared distance of 1, one replaced a squared distance of 2.
        for at in range(0, len(rows), 1 << 14):
            part = rows[at : at + (1 << 14)]
            q = queries[part]
            apart = (q * q).sum(axis=1)[:, None] + (inside * inside).sum(axis=1) - 2 * (q @ inside.T)
            a, b = np.nonzero(apart == (2 if removes else 1))
            a, b = part[a], held[leaf][b]
            near = _near(others[a], home[b])
            found.append((a[near], b[near]))
    return tuple(np.concatenate(side) for side in zip(*found))


def _cell_variants(group: pd.DataFrame) -> pd.DataFrame:
    """Near words within one cell, and between its own words and its visitors.

    Gives each word with a partner here its number of partners and the commonest
    of them. Pairs of words of one length from two cells meet in just one of them.
    """
    group = group.sort_values("word", key=lambda words: words.str.encode("utf-8"), ignore_index=True)
    words, counts = group["word"].to_numpy(), group["n"].to_numpy()
    length, own = group["length"].to_numpy(), group["own"].to_numpy()
    size = int(group["cell_length"].iloc[0])
    home = np.flatnonzero(own)
    sides = [np.empty((0, 2), np.int64)]
    codes = letter_codes(words[home], size)
    for others, length_there in ((np.flatnonzero(length == size), size), (np.flatnonzero(length == size - 1), size - 1)):
        if len(home) and len(others):
            a, b = pairs(codes, letter_codes(words[others], length_there))
            a, b = others[a], home[b]
            once = ~own[a] | (a < b) if length_there == size else np.ones(len(a), bool)
            sides += [np.stack([a[once], b[once]], axis=1), np.stack([b[once], a[once]], axis=1)]
    near = np.concatenate(sides)
    # Words are in code-point order, so the first of the commonest partners is the one to name.
    near = near[np.lexsort((near[:, 1], -counts[near[:, 1]], near[:, 0]))]
    word, first, n_near = np.unique(near[:, 0], return_index=True, return_counts=True)
    best = near[first, 1]
    return pd.DataFrame({"word": words[word], "n_near": n_near, "best": words[best], "best_n": counts[best]})


def _cells(words: DataFrame, cell_words: int, sample_words: int) -> DataFrame:
    """Deal ``(word, n)`` to cells: ``(cell_length, cell, own, word, length, n)``, one row per cell that a word belongs to or visits."""
    total = words.count()
    share = min(1.0, sample_words / max(total, 1))
    some = words.select("word").sample(share, 7).limit(2 * sample_words).toPandas()["word"]
    trees = {
        int(length): grow(letter_counts(letter_codes(same.to_numpy(), int(length))), max(1, int(cell_words * share)))[0]
        for length, same in some.groupby(some.str.len())
    }

    def deal(batches):
        for batch in batches:
            for length, part in batch.groupby(batch["word"].str.len()):
                vectors = letter_counts(letter_codes(part["word"].to_numpy(), int(length)))
                own = np.zeros(len(part), np.int64)
                stack = [(trees.get(length, 0), np.arange(len(part)))]
                while stack:
                    node, rows = stack.pop()
                    if isinstance(node, Split):
                        low = vectors[rows, node.letter] <= node.most
                        stack += [(node.low, rows[low]), (node.high, rows[~low])]
                    else:
                        own[rows] = node
                rows = part.assign(length=length)
                yield rows.assign(cell_length=length, cell=own, own=True)
                for leaf, visitors in reach(trees.get(length, 0), vectors, True):
                    # Of two cells, the one with the larger number compares the words of both.
                    yield rows.iloc[visitors[own[visitors] < leaf]].assign(cell_length=length, cell=leaf, own=False)
                for leaf, visitors in reach(trees.get(length + 1, 0), vectors, False):
                    yield rows.iloc[visitors].assign(cell_length=length + 1, cell=leaf, own=False)

    return words.mapInPandas(deal, "word string, n long, length int, cell_length int, cell int, own boolean")


def word_counts(docs: DataFrame, text_col: str = "text", min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """``(word, n)``: how often each word of at least ``min_letters`` letters occurs, if at least ``min_count`` times.

    Words are runs of A to Z, a to z and U+00C0 to U+00FF; only A to Z are lower-cased.
    """
    lower = F.translate(F.col(text_col).cast("string"), ASCII_UPPER, ASCII_LOWER)
    words = docs.select(F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))
    return words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def spelling_variants(
    docs: DataFrame, text_col: str = "text", min_letters: int = 5, min_count: int = 3, times: int = 2,
    cell_words: int = 10_000, sample_words: int = 200_000,
) -> DataFrame:
    """Every word of the corpus with the commoner spelling that it is a variant of.

    Returns ``word, form, root, n, n_near, form_n``. Words are near if one letter
    is inserted, deleted or replaced. ``form`` is a word's most frequent near word (the
    first in code-point order of several) if it occurs at least ``times`` as often
    as the word, else null. ``root`` follows the forms to the last one, and is the word
    itself where there is none. Null and empty texts have no words; repeated rows
    count again; only ``text_col`` is read, so other columns may have any names. A
    table without words gives an empty one. ``times`` must be above 1, so that forms never lead in a circle.

    The trees that deal words to cells of about ``cell_words`` words are grown
    from about ``sample_words`` words; all words are searched and compared.
    """
    words = land(word_counts(docs, text_col, min_letters, min_count), "word-counts")
    cells = _cells(words, cell_words, sample_words)
    found = cells.groupBy("cell_length", "cell").applyInPandas(_cell_variants, "word string, n_near long, best string, best_n long")
    near = found.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word"))).alias("best")
    )
    kept = -F.col("best.n") >= times * F.col("n")
    forms = land(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(kept, F.col("best.word")).alias("form"),
            F.when(kept, -F.col("best.n")).alias("form_n"),
        ),
        "word-forms",
    )
    # Each step doubles how far a root lies along the forms; as every form is commoner than the last, a few steps do.
    roots, moved = forms.where("form is not null").select("word", F.col("form").alias("root")), True
    while moved:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = land(
            roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            "word-roots",
        )
        moved = not roots.where("moved").isEmpty()
        roots = roots.drop("moved")
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
