"""Remove byte strings of SPAN bytes or more that stand more than once in the corpus.

A suffix array of every position would be far larger than the corpus. This one
is sparse. Of the strings of GRAM bytes inside any SPAN bytes, the one with
the smallest hash is an anchor, and wherever the same SPAN bytes stand, the same
anchor is chosen. So repeats can be found from anchors alone:

1. Anchors whose string stands only once are dropped after a count.
2. For the others, the text on both sides is gathered by anchor string. The
   suffixes from there on are put in order by deep-shallow sorting: multikey
   quicksort to a shallow depth, then a blind trie for each group that still
   agrees.
3. Going through the order from the longest common prefixes to the shortest,
   each suffix is matched with the one whose text before the anchor agrees most.
   Where both sides together agree over SPAN bytes, the stretch is a repeat.

A long stretch with a short period, such as a row of equal characters, has an anchor
in every round. It is a repeat of itself, so its anchors are only kept near its ends.

Texts that stand in several documents are repeats as a whole; one of them takes
part for all. Anchor strings at very many places are compared by counting whole
windows instead, which needs no group in one task.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenledger.llm.shared import land
from greenledger.llm.shingles import byte_codes, mixed, powers

SPAN = 200
GRAM = 64
STEP = SPAN - GRAM + 1
PIECE = 1 << 20
SHALLOW = 96
CHUNK = 32
MOST_PLACES = 50_000
# Periodic stretches of LONG bytes or more keep the anchors within EDGE bytes of their ends.
EDGE, LONG = 3 * SPAN, 10 * SPAN


def _sliding(values: np.ndarray, width: int, best) -> np.ndarray:
    """``best`` (np.minimum or np.maximum) over every window of ``width`` values."""
    n = len(values)
    padded = np.concatenate([values, np.full(-n % width, values[-1], values.dtype)]).reshape(-1, width)
    ahead = best.accumulate(padded, axis=1).ravel()
    back = best.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(back[: n - width + 1], ahead[width - 1 : n])


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of a text's anchors. The choice depends on nothing but the SPAN bytes around it."""
    places, prints = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for core in range(0, len(text) if len(text) >= SPAN else 0, PIECE):
        start = max(0, core - SPAN)
        piece = np.frombuffer(text, np.uint8, min(len(text), core + PIECE + SPAN) - start, start)
        if len(piece) < SPAN:
            continue
        up, down = powers(PIECE + 2 * SPAN)
        total = np.cumsum(byte_codes(False)[piece] * up[: len(piece)], dtype=np.uint64)
        grams = total[GRAM - 1 :].copy()
        grams[1:] -= total[:-GRAM]
        grams = mixed(grams * down[: len(grams)])
        least = _sliding(grams, STEP, np.minimum)
        edge = np.zeros(STEP - 1, np.uint64)
        chosen = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), STEP, np.maximum) == grams)
        chosen = chosen[(chosen + start >= core) & (chosen + start < core + PIECE)]
        places.append(chosen + start)
        prints.append(grams[chosen])
    return np.concatenate(places), np.concatenate(prints)


def without_rounds(text: bytes, places: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors without those deep inside periodic stretches, and how many bytes repeat from each on.

    In a stretch of period d, every string of SPAN bytes also starts d bytes on or
    back. All its different strings stand near its ends too, where the anchors stay
    and meet those of other texts.
    """
    keep, repeat = np.ones(len(places), bool), np.zeros(len(places), np.int64)
    if len(text) >= LONG:
        gaps, same = np.diff(places), prints[1:] == prints[:-1]
        # Sequences of anchors with one hash and one distance.
        bounds = np.flatnonzero((gaps[1:] != gaps[:-1]) | ~same[1:] | ~same[:-1]) + 1
        for first, last in zip([0, *bounds], [*bounds, len(gaps)]):
            if first < last and same[first] and places[last] - places[first] >= LONG:
                period, start, end = gaps[first], places[first], places[last] + GRAM
                if text[start : end - period] == text[start + period : end]:
                    deep = np.searchsorted(places, [start + EDGE, end - EDGE])
                    keep[deep[0] : deep[1]] = False
                    repeat[deep[0] - 1] = end - places[deep[0] - 1]
    return places[keep], prints[keep], repeat[keep]


def common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    if a == b:
        return len(a)
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differ.bit_length() + 7) // 8


def suffix_order(suffixes: list[bytes]) -> tuple[list[int], list[int]]:
    """The suffixes' order, and the common prefix of each with the one before it (0 for the first)."""
    order: list[int] = []
    stack = [(list(range(len(suffixes))), 0)]
    while stack:
        group, depth = stack.pop()
        if len(group) < 2:
            order += group
        elif depth >= SHALLOW:
            order += _blind_trie(suffixes, group)
        else:
            # Ternary partition by the next CHUNK bytes; what equals the pivot goes on one step deeper.
            keys = {i: suffixes[i][depth : depth + CHUNK] for i in group}
            pivot = keys[group[len(group) // 2]]
            same = [i for i in group if keys[i] == pivot]
            stack.append(([i for i in group if keys[i] > pivot], depth))
            stack.append((same, depth + CHUNK if pivot else SHALLOW))
            stack.append(([i for i in group if keys[i] < pivot], depth))
    return order, [0, *(common(suffixes[i], suffixes[j]) for i, j in zip(order, order[1:]))]


def _blind_trie(suffixes: list[bytes], group: list[int]) -> list[int]:
    """Order suffixes with long common prefixes, comparing each with only one other.

    A node is ``[depth, children by byte, leaves that end there]``. A suffix goes
    down by the branching bytes alone, is compared with any leaf below, and
    enters where the two first differ.
    """
    root = [0, {}, []]
    for i in group:
        s, node = suffixes[i], root
        while True:
            child = node[1].get(s[node[0]] if len(s) > node[0] else -1)
            if child is None:
                break
            node = child
        leaf = node
        while not leaf[2] and leaf[1]:
            leaf = next(iter(leaf[1].values()))
        agree = common(s, suffixes[leaf[2][0]]) if leaf[2] else 0
        above, node = None, root
        while node[0] < agree:
            step = node[1].get(s[node[0]])
            if step is None:
                break
            above, node = node, step
        if node[0] > agree:
            fork = [agree, {}, []]
            below = node
            while not below[2]:
                below = next(iter(below[1].values()))
            other = suffixes[below[2][0]]
            fork[1][other[agree] if len(other) > agree else -1] = node
            above[1][s[above[0]]] = fork
            node = fork
        if len(s) == node[0]:
            node[2].append(i)
        else:
            node[1][s[node[0]]] = [len(s), {}, [i]]
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        order += node[2]
        stack += [node[1][b] for b in sorted(node[1], reverse=True)]
    return order


def repeats(sides: list[tuple[bytes, bytes]]) -> list[tuple[int, int]]:
    """How far each place repeats another, before and from its anchor on; (0, 0) if over less than SPAN bytes.

    ``sides`` has the different texts around one anchor string: what stands before it,
    reversed, and what follows from it on.
    """
    found = [(0, 0)] * len(sides)
    order, agree = suffix_order([after for _, after in sides])
    rank = {i: (sides[i][0], i) for i in order}
    # Blocks of suffixes that share the prefix looked at, each in order of the text before the anchor.
    block = {n: [rank[i]] for n, i in enumerate(order)}
    home = list(range(len(order)))

    def top(n):
        while home[n] != n:
            home[n] = n = home[home[n]]
        return n

    for n in sorted(range(1, len(order)), key=lambda n: -agree[n]):
        after = agree[n]
        if after < GRAM:
            break
        large, small = sorted((top(n - 1), top(n)), key=lambda x: -len(block[x]))
        home[small] = large
        members = block[large]
        for item in block.pop(small):
            at = bisect_left(members, item)
            for other in members[max(0, at - 1) : at + 1]:
                before = common(item[0], other[0])
                if before + after >= SPAN:
                    for i in (item[1], other[1]):
                        found[i] = (max(found[i][0], before), max(found[i][1], after))
            members.insert(at, item)
    return found


def _described(batches):
    for batch in batches:
        texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(map(len, texts), pa.int64()), pa.array([hashlib.sha256(t).hexdigest() for t in texts])],
            names=["doc", "n_bytes", "sha256"],
        )


def _anchored(batches):
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            found = [without_rounds(t or b"", *anchors(t or b"")) for t in part.column(1).cast(pa.binary()).to_pylist()]
            docs = np.repeat(part.column(0).to_numpy(zero_copy_only=False), [len(p) for p, *_ in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), pa.array(np.concatenate([np.empty(0, np.int64), *[p for p, _, _ in found]])),
                 pa.array(np.concatenate([np.empty(0, np.uint64), *[h for _, h, _ in found]]).view(np.int64)),
                 pa.array(np.concatenate([np.empty(0, np.int64), *[r for _, _, r in found]]))],
                names=["doc", "at", "print", "repeat"],
            )


SIDES = "print long, places long, doc long, at long, before binary, after binary"


def _sides(batches):
    for batch in batches:
        for row in range(batch.num_rows):
            doc, text, found = (c[0].as_py() for c in batch.slice(row, 1).columns)
            for at in range(0, len(found), 10_000):
                part = found[at : at + 10_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x["print"] for x in part]), pa.array([x["places"] for x in part]), pa.array([doc] * len(part)),
                     pa.array([x["at"] for x in part]),
                     pa.array([text[max(0, x["at"] - STEP + 1) : x["at"]][::-1] for x in part], pa.binary()),
                     pa.array([text[x["at"] : x["at"] + SPAN] for x in part], pa.binary())],
                    names=[c.split()[0] for c in SIDES.split(", ")],
                )


def _matched(batches):
    """Ranges ``(doc, start, end)`` from rows of SIDES that come sorted by ``print``, ``before`` and ``after``."""
    out: list[tuple] = []
    single: dict[tuple, tuple | None] = {}  # the sides seen for this anchor string, with the place of those seen once
    now = None

    def close():
        if len(single) > 1:
            for (sides, place), (before, after) in zip(single.items(), repeats(list(single))):
                if place and after:
                    out.append((place[0], place[1] - before, place[1] + after))
        single.clear()

    def batch_of(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["doc", "start", "end"])

    for batch in batches:
        for label, _, doc, at, before, after in zip(*(c.to_pylist() for c in batch.columns)):
            if label != now:
                close()
                now = label
            sides = (before, after)
            if sides not in single:
                single[sides] = (doc, at)
                continue
            # The same on both sides as another place: all of it is repeated, there and here.
            first, single[sides] = single[sides], None
            if len(before) + len(after) >= SPAN:
                out += [(d, p - len(before), p + len(after)) for d, p in filter(None, (first, (doc, at)))]
        if len(out) >= 10_000:
            yield batch_of(out)
            out.clear()
    close()
    if out:
        yield batch_of(out)


def _windows(batches):
    """Hash of every window of SPAN bytes around an anchor, for rows of SIDES."""
    for batch in batches:
        for _, _, doc, at, before, after in zip(*(c.to_pylist() for c in batch.columns)):
            text, start = before[::-1] + after, at - len(before)
            n = len(text) - SPAN + 1
            if n > 0:
                hashes = [int.from_bytes(hashlib.blake2b(text[i : i + SPAN], digest_size=8).digest(), signed=True) for i in range(n)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc] * n), pa.array(range(start, start + n), pa.int64()), pa.array(hashes)],
                    names=["doc", "start", "window"],
                )


def _cut(batches):
    for batch in batches:
        rows = []
        for doc, text, ranges in zip(*(c.to_pylist() for c in batch.columns)):
            kept, end, removed, spans = [], 0, 0, 0
            for first, last in sorted((r["start"], r["end"]) for r in ranges):
                if first > end or not spans:
                    kept.append(text[end:first])
                    spans += 1
                removed += max(0, last - max(first, end))
                end = max(end, last)
            kept.append(text[end:])
            rows.append((doc, removed, spans, b"".join(kept)))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                names=["doc", "n_removed", "n_spans", "kept"],
            )


def _repeated(found: DataFrame) -> DataFrame:
    """``(print, places)`` of the anchor strings at two places or more."""
    return found.groupBy("print").agg(F.count("*").alias("places")).where("places > 1")


def without_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_places: int = MOST_PLACES
) -> DataFrame:
    """Every document without the bytes that a repeated string of SPAN bytes covers.

    Returns ``id_col, n_bytes, n_removed, n_spans, kept, kept_sha256``: ``kept`` has the
    remaining bytes where some were removed, and is null where the text stays as it
    is. Repeats are judged on the input, so no copy survives; they may overlap
    or stand in the same text, but never reach from one text into another. Null texts
    count as empty. Ids are whole numbers and tell rows apart; rows without one are left out; an empty table gives an empty one, and
    other columns are ignored. Anchor strings at more than ``most_places`` places are compared by
    counting windows, with the same result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text")).where("doc is not null")
    described = land(texts.mapInArrow(_described, "doc long, n_bytes long, sha256 string"), "text-digests")
    copies = described.groupBy("sha256").agg(F.count("*").alias("copies"), F.min("doc").alias("first"))
    described = land(described.join(copies, "sha256"), "text-copies")
    firsts = described.where(f"doc = first and n_bytes >= {SPAN}").select("doc", "copies")

    # Anchor strings are counted within each task first and then joined, so that Spark can split one that is everywhere. Finding
    # the anchors twice takes less room than keeping them all.
    found = texts.mapInArrow(_anchored, "doc long, at long, print long, repeat long")
    shared = land(_repeated(found).select("print"), "shared-anchor-strings")
    found = land(found.join(shared, "print", "left_semi").join(firsts.select("doc"), "doc", "left_semi"), "shared-anchors")
    found = found.join(land(_repeated(found), "anchor-string-places"), "print")
    places = found.groupBy("doc").agg(F.collect_list(F.struct("print", "places", "at", "repeat")).alias("found"))
    held = texts.join(places.hint("shuffle_hash"), "doc").select("doc", F.col("text").cast("binary").alias("text"), "found")
    held = land(held, "anchored-texts")

    sides = held.mapInArrow(_sides, SIDES)
    few = sides.where(F.col("places") <= most_places).repartition("print").sortWithinPartitions("print", "before", "after")
    ranges = few.mapInArrow(_matched, "doc long, start long, end long")
    many = held.where(F.exists("found", lambda x: x["places"] > most_places))
    if not many.isEmpty():
        windows = many.mapInArrow(_sides, SIDES).where(F.col("places") > most_places).mapInArrow(
            _windows, "doc long, start long, window long").distinct()
        repeated = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1")
        ranges = ranges.unionByName(
            windows.join(repeated, "window").select("doc", "start", (F.col("start") + SPAN).alias("end")))
    rounds = held.select("doc", F.explode(F.filter("found", lambda x: x["repeat"] > 0)).alias("x"))
    ranges = ranges.unionByName(rounds.select("doc", F.col("x.at").alias("start"), (F.col("x.at") + F.col("x.repeat")).alias("end")))
    once = firsts.where("copies = 1").select("doc")
    ranges = ranges.join(once, "doc").groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
    cut = held.select("doc", "text").join(ranges.hint("shuffle_hash"), "doc").mapInArrow(
        _cut, "doc long, n_removed long, n_spans long, kept binary"
    )
    whole = (F.col("copies") > 1) & (F.col("n_bytes") >= SPAN)
    kept = F.when(whole, F.lit(b"")).otherwise(F.col("kept"))
    return described.join(cut.hint("shuffle_hash"), "doc", "left").select(
        F.col("doc").alias(id_col), "n_bytes",
        F.when(whole, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(whole, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        kept.alias("kept"), F.when(kept.isNull(), F.col("sha256")).otherwise(F.sha2(kept, 256)).alias("kept_sha256"),
    )
