"""Documents whose sets of five-word shingles are alike, found without missing a pair.

The join is exact: two documents are linked when their Jaccard similarity is at
least SIMILAR percent. It is size-aware and splits the work into a light and a
heavy part:

1. Linked sets share most shingles, so they share some among the smallest hashes
   of each. Only these are compared across the corpus, and a document most of
   whose shingles are its own drops out. The documents left are compared again by more of their
   hashes, which parts those that only quote the same passage.
2. Of what is left, small sets enumerate all pairs of their rarest shared
   shingles and meet where a pair is equal. Large sets, for which that would be
   too many, are entered in inverted lists by single shingles. The size that
   separates them is where the estimated cost of both parts is least.
3. Sets that meet are gathered, and inverted lists over their whole sets count the
   exact overlaps. Only the components are wanted, so a set is compared only
   while it may still join two of them, and no list of all pairs is made. Groups too
   large for one task are first split by the second step over whole sets, so pages that
   share a part of their text but aren't alike don't meet here.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from greenledger.llm.shared import components, land
from greenledger.llm.shingles import shingle_sets

SIMILAR = 75
# Shingles that one task compares at once; larger groups are cut into blocks of this size.
BLOCK_SHINGLES = 4_000_000
# The share of their size that linked sets are sure to have in common among the shingles compared: a
# twentieth over the whole corpus, a quarter over the documents left, all of it in large groups.
FIRST_PART, SECOND_PART, WHOLE = 20, 4, 1
# A shingle is frequent if this many documents of one slice have it. Its rows are dealt over many tasks.
SLICES, FREQUENT = 256, 1000
# Entries of an inverted list that are scanned in the time that one row takes to be shuffled.
ENTRIES_PER_ROW = 500


def least_overlap(n):
    """Shingles that a set of ``n`` shares with any set linked to it, at least."""
    return -(-n * SIMILAR // 100)


def early(shingles: np.ndarray, part: int) -> np.ndarray:
    """The smallest hashes of a set: so many that linked sets share 1 / ``part`` of their size there, and two at least."""
    n = len(shingles)
    return shingles[: n - least_overlap(n) + max(2, n // part)]


def _texts(batches):
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            yield part.column(0), shingle_sets(part.column(1).cast(pa.binary()).to_pylist())


def _sizes(batches):
    for ids, sets in _texts(batches):
        rows = [(len(s), xxhash.xxh3_128_digest(s.tobytes())) for s in sets]
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array([n for n, _ in rows], pa.int64()), pa.array([d for _, d in rows], pa.binary())],
            names=["doc", "n", "content"],
        )


def early_shingles(texts: DataFrame, part: int) -> DataFrame:
    """Rows ``(doc, shingle)`` with the ``early`` shingles of ``(doc, text)``."""

    def run(batches):
        for ids, sets in _texts(batches):
            found = [early(s, part) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids.to_numpy(zero_copy_only=False), [len(f) for f in found]), pa.int64()),
                 pa.array(np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64))],
                names=["doc", "shingle"],
            )

    return texts.mapInArrow(run, "doc long, shingle long")


def _whole_sets(batches):
    for batch in batches:
        sets = shingle_sets(batch.column("text").cast(pa.binary()).to_pylist())
        keep = [batch.column(c) for c in ("cluster", "block", "doc")]
        yield pa.RecordBatch.from_arrays(
            [*keep, pa.array([s.tobytes() for s in sets], pa.binary())], names=["cluster", "block", "doc", "shingles"]
        )


def link(rows: pd.DataFrame) -> pd.DataFrame:
    """Components of the sets in one group by exact overlap: ``(a, b)`` ties each to the smallest id of its own.

    Scanning the inverted lists of one set's shingles counts its overlap with all
    others at once. Once every set outside the largest component has been
    scanned, no two components can still be linked.
    """
    rows = rows.sort_values("doc").drop_duplicates("doc")
    docs = rows["doc"].to_numpy()
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
    sizes = np.array([len(s) for s in sets])
    _, terms = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    order = np.argsort(terms, kind="stable")
    lists = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order]
    heads = np.searchsorted(terms[order], np.arange(terms.max(initial=-1) + 2))
    # A set can only be linked while enough of its shingles stand in other such sets too.
    open_, before = np.ones(len(sets), bool), -1
    while open_.sum() != before:
        before = open_.sum()
        places = np.bincount(terms, weights=np.repeat(open_, sizes), minlength=len(heads))
        open_ &= 100 * np.add.reduceat(places[terms] > 1, ends - sizes, dtype=np.int64) >= SIMILAR * sizes
    label, scanned = np.arange(len(sets)), ~open_
    while True:
        outside = np.flatnonzero(~scanned & (label != np.bincount(label[open_], minlength=1).argmax()))
        if not len(outside):
            break
        at = outside[0]
        scanned[at] = True
        own = terms[ends[at] - sizes[at] : ends[at]]
        lengths = heads[own + 1] - heads[own]
        places = np.repeat(heads[own] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        shared = np.bincount(lists[places], minlength=len(sets))
        linked = 100 * shared >= SIMILAR * (sizes + sizes[at] - shared)
        joined = np.isin(label, label[linked])
        label[joined] = label[joined].min()
    return pd.DataFrame({"a": docs, "b": docs[label]})


def cheapest_border(sets: DataFrame) -> int:
    """The largest size of small sets: where enumerating pairs and scanning lists together cost least.

    ``sets`` has ``n``, the number of ``keys`` and the length ``scan`` of their lists for every set.
    """
    step = F.ceil(F.log2("n") * 2)
    by_size = sets.groupBy(step.alias("step")).agg(
        F.max("n").alias("n"), F.sum(F.col("keys") * (F.col("keys") + 1) / 2).alias("pairs"),
        F.sum(F.col("keys") + F.col("scan") / ENTRIES_PER_ROW).alias("scan"),
    ).orderBy("step").collect()
    options = [(sum(r["scan"] for r in by_size), 0)]
    for i, r in enumerate(by_size):
        cost = sum(x["pairs"] for x in by_size[: i + 1]) + sum(
            x["scan"] for x in by_size if x["n"] * 100 >= r["n"] * SIMILAR)
        options.append((cost, r["n"]))
    return min(options)[1]


def _meeting(rows: DataFrame, key: list[str]) -> DataFrame:
    """Rows ``(a, b)`` that tie every document to the smallest one with the same key."""
    first = rows.groupBy(*key).agg(F.min("doc").alias("b"), F.max("doc").alias("last")).where("last > b").drop("last")
    # Spark splits a frequent key's rows between tasks where both sides of a merge join come straight from a shuffle.
    return rows.join(land(first, "first-places").hint("merge"), key).select(F.col("doc").alias("a"), "b").where("a <> b").distinct()


def least_early(n: Column, part: int) -> Column:
    """How many early shingles a set of ``n`` shares with any set linked to it, at least."""
    return F.greatest(F.lit(2), F.floor(F.ceil(n * SIMILAR / 100) / part))


def frequent_shingles(texts: DataFrame, part: int) -> DataFrame:
    """Early shingles ``(shingle)`` that very many documents have, as one slice of the documents shows."""
    slice_ = texts.where(F.pmod(F.xxhash64("doc"), F.lit(SLICES)) == 0)
    rows = early_shingles(slice_, part).groupBy("shingle").agg(
        F.count("*").alias("places"), F.min("doc").alias("low"), F.max("doc").alias("high"))
    return land(rows.where((F.col("places") >= FREQUENT) & (F.col("low") < F.col("high"))).select("shingle"), "frequent-shingles")


def shared_shingles(texts: DataFrame, part: int, sets: DataFrame) -> DataFrame:
    """Early shingles of ``(doc, text)`` that stand in different sets: ``(doc, shingle, n, places)``.

    ``sets`` has one row ``(doc, n, first)`` per document, ``first`` being the
    smallest document with the same set, which stands for all of them here.
    """
    early_rows, frequent = early_shingles(texts, part), frequent_shingles(texts, part)
    same, known = Window.partitionBy("shingle"), F.lit(False)
    if not frequent.isEmpty():
        # Frequent shingles are known to be shared, so their rows needn't meet in one task.
        early_rows = early_rows.join(frequent.withColumn("frequent", F.lit(True)), "shingle", "left")
        known = F.coalesce("frequent", F.lit(False))
        same = Window.partitionBy("shingle", F.when(known, F.col("doc")))
    shared = early_rows.withColumn("low", F.min("doc").over(same)).withColumn("high", F.max("doc").over(same)).where(
        known | (F.col("low") < F.col("high")))
    shared = land(
        shared.select("doc", "shingle").join(sets.where("doc = first").select("doc", "n"), "doc"), "early-shingles"
    )
    common = shared.groupBy("shingle").agg(F.count("*").alias("places")).where("places > 1")
    return shared.join(land(common, "places").hint("merge"), "shingle")


def candidates(shared: DataFrame, part: int) -> DataFrame:
    """Groups of sets that may be linked, from ``shared_shingles``: ``(doc, cluster)``."""
    ranked = Window.partitionBy("doc").orderBy("places", "shingle")
    rows = (
        shared.withColumn("found", F.count("*").over(Window.partitionBy("doc")))
        .withColumn("keys", F.col("found") - least_early(F.col("n"), part) + 1)
        .where("keys >= 1")
        .withColumn("rank", F.row_number().over(ranked)).where("rank <= keys + 1")
    )
    rows = land(rows.select("doc", "n", "shingle", "places", "keys", "rank"), "rare-shingles")
    border = cheapest_border(rows.where("rank <= keys").groupBy("doc", "n", "keys").agg(F.sum("places").alias("scan")))
    small, large = rows.where(F.col("n") <= border), rows.where((F.col("n") * 100 > border * SIMILAR) & (F.col("rank") <= F.col("keys")))
    # All pairs of a small set's rarest shingles; the number of these is bounded by the border.
    listed = small.groupBy("doc").agg(F.sort_array(F.collect_list("shingle")).alias("all"))
    pairs = listed.select("doc", F.posexplode("all").alias("i", "one"), "all").select(
        "doc", "one", F.explode(F.slice("all", F.col("i") + 2, F.size("all"))).alias("other")
    )
    links = _meeting(pairs, ["one", "other"]).unionByName(_meeting(large.select("doc", "shingle"), ["shingle"]))
    return components(links).select(F.col("node").alias("doc"), F.col("component").alias("cluster"))


def split_large(found: DataFrame, texts: DataFrame, sets: DataFrame) -> DataFrame:
    """``found`` (``doc, n, cluster``) with groups too large for one task parted by their whole sets.

    Returns it with ``block``: groups that are still too large have several.
    """

    def too_large(found: DataFrame) -> DataFrame:
        total = found.groupBy("cluster").agg(F.sum("n").alias("total"))
        return land(total.where(F.col("total") > BLOCK_SHINGLES), "large-clusters")

    large = too_large(found)
    if large.isEmpty():
        return found.withColumn("block", F.lit(0).cast("long"))
    inside = land(found.join(large, "cluster", "left_semi"), "large-members").select("doc", "n")
    parted = candidates(shared_shingles(texts.join(inside.select("doc").hint("shuffle_hash"), "doc"), WHOLE, sets), WHOLE)
    found = land(found.join(large, "cluster", "left_anti").unionByName(parted.join(inside, "doc")), "parted-clusters")
    n_blocks = F.ceil(F.coalesce("total", F.lit(1)) / BLOCK_SHINGLES)
    return found.join(too_large(found), "cluster", "left").withColumn("block", F.pmod(F.xxhash64("doc"), n_blocks)).drop("total")


def _linked(grouped: DataFrame) -> DataFrame:
    """Ties ``(a, b)`` between the sets of ``(cluster, block, doc, shingles)``.

    A group in one block is compared in one task. Larger ones are compared block
    by block: all with the first block, which joins most copies of one text, and
    then only what is still apart from its group's largest component with every
    block.
    """
    columns = "a long, b long"
    several = grouped.where("block > 0").select("cluster").distinct()
    alone = grouped.join(several, "cluster", "left_anti").groupBy("cluster").applyInPandas(link, columns)
    if several.isEmpty():
        return alone
    spread = land(grouped.join(several, "cluster"), "blocks")
    n_blocks = spread.groupBy("cluster").agg(F.max("block").alias("last"))

    def against(some: DataFrame) -> DataFrame:
        """Compare the sets in ``some`` (with ``part``) with every block of their cluster."""
        key = F.explode(F.sequence(F.lit(0), "last")).alias("other")
        left = some.join(n_blocks, "cluster").select("cluster", "part", key, "doc", "shingles")
        parts = some.select("cluster", "part").distinct()
        right = spread.join(parts, "cluster").select("cluster", "part", F.col("block").alias("other"), "doc", "shingles")
        return left.unionByName(right).groupBy("cluster", "part", "other").applyInPandas(link, columns)

    ties = land(against(spread.where("block = 0").withColumn("part", F.lit(0))), "ties")
    label = components(ties)
    labelled = spread.join(label, spread["doc"] == label["node"], "left").withColumn("label", F.coalesce("component", "doc"))
    sizes = labelled.groupBy("cluster", "label").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("cluster").agg(F.max_by("label", F.struct("size", "label")).alias("largest"))
    apart = labelled.join(largest, "cluster").where("label <> largest").withColumn("part", F.col("block"))
    return alone.unionByName(ties).unionByName(against(apart.select("cluster", "part", "doc", "shingles")))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of near-duplicate documents.

    Returns ``id_col, n_shingles, component_id``: the size of the document's set
    and the smallest id that links lead to, its own included. Texts without a word, and
    null texts, have an empty set and are linked with nothing. Ids are whole
    numbers; rows that repeat one give equal rows, and rows without one are left out. An empty table gives an empty one, and other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text")).where("doc is not null")
    sizes = land(texts.mapInArrow(_sizes, "doc long, n long, content binary"), "set-sizes")
    copied = sizes.where("n > 0").groupBy("content").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
    firsts = land(copied.where("last > first").drop("last"), "copied-sets").hint("merge")
    sets = land(sizes.join(firsts, "content", "left").select("doc", "n", F.coalesce("first", "doc").alias("first")), "sets")
    found = shared_shingles(texts, FIRST_PART, sets).groupBy("doc", "n").count()
    alike = found.where(F.col("count") >= least_early(F.col("n"), FIRST_PART)).select("doc")
    texts = land(texts.join(land(alike, "alike").hint("shuffle_hash"), "doc"), "alike-texts")
    found = candidates(shared_shingles(texts, SECOND_PART, sets), SECOND_PART)
    found = land(found.join(sets.select("doc", "n").distinct(), "doc"), "clusters")
    found = land(split_large(found, texts, sets).select("cluster", "doc", "block"), "blocks-of-clusters")
    grouped = texts.join(found.hint("shuffle_hash"), "doc").select("cluster", "block", "doc", "text").mapInArrow(
        _whole_sets, "cluster long, block long, doc long, shingles binary"
    )
    label = components(_linked(land(grouped, "whole-sets")))
    return sets.join(label, sets["first"] == label["node"], "left").select(
        F.col("doc").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "first").alias("component_id")
    )
