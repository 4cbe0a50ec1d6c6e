"""Mix sources to target weights by fitting whole documents into word budgets.

Each source gets a word budget. Its documents are taken whole, zero, one or two
times. The question which documents to take is solved on counts alone: how many
documents of each exact length to take is a bounded subset-sum, solved by
dynamic programming for the last part of the budget. A seeded hash then picks
that many documents of each length, so a rerun picks the same ones.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greenledger.llm.shared import land, word_array

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
# Documents of one source and length are spread over this many groups by hash, so that a source or a
# length with very many documents is ranked in parallel.
SPLITS = 512


def source_targets(sources: DataFrame, weights=WEIGHTS, share=SHARE, most_copies=MOST_COPIES) -> DataFrame:
    """Word budget per source from rows ``(source, source_size)``.

    Sources take the weights in turn, ordered by code point with null last. All
    budgets together are ``share`` times all words. None exceeds ``most_copies``
    times its source's size; what is cut off goes to the others by weight until
    none is above. That is the level at which ``least(cap, level * weight)``
    adds up to the whole, found by filling sources in the order in which they
    reach their caps.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    w = F.array(*[F.lit(float(x)) for x in weights])
    rows = sources.withColumn("weight", F.element_at(w, ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")))
    rows = rows.withColumn("cap", F.col("source_size") * float(most_copies)).withColumn("full_at", F.col("cap") / F.col("weight"))
    everything = Window.partitionBy()
    by_cap = Window.orderBy("full_at", F.col("source").isNull(), "source")
    filling = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    rows = (
        rows.withColumn("left", share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(filling), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filling), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.col("open"))
        .withColumn("place", F.row_number().over(by_cap))
    )
    # The first source that doesn't reach its cap fixes the level for itself and all after it.
    level = F.min(F.when(F.col("level") < F.col("full_at"), F.struct("place", "level"))).over(everything)["level"]
    return rows.withColumn("final", level).select(
        "source",
        "source_size",
        F.coalesce(F.least("cap", F.col("final") * F.col("weight")), F.col("cap")).alias("target"),
    )


def fit_counts(sizes: list[int], counts: list[int], budget: int, most_bits: int = 1 << 18) -> list[int]:
    """How many documents of each size to take so that their sizes add up to nearly ``budget``.

    An even share of every size comes first. Single documents, largest first,
    then fill up until no more than the largest size is left over, and a bounded
    subset-sum over the documents still free closes that rest: exactly if any
    choice does, otherwise as nearly as possible from below. Sizes above
    ``most_bits`` words leave the subset-sum to that many words.
    """
    total = sum(s * c for s, c in zip(sizes, counts))
    if budget >= total:
        return list(counts)
    taken = [c * budget // total for c in counts]
    rest = budget - sum(s * t for s, t in zip(sizes, taken))
    order = sorted((i for i, s in enumerate(sizes) if s > 0), key=lambda i: -sizes[i])
    room = min(most_bits, 4 * max(sizes[i] for i in order)) if order else 0
    for i in order:
        if rest <= room:
            break
        extra = min(counts[i] - taken[i], (rest - room) // sizes[i] + 1, rest // sizes[i])
        taken[i] += extra
        rest -= extra * sizes[i]
    # reach: bit k is set when the documents tried so far can add up to k words.
    span = min(rest, most_bits)
    reach, mask, steps = 1, (1 << (span + 1)) - 1, []
    for i in order:
        free, batch = min(counts[i] - taken[i], span // sizes[i]), 1
        while free > 0 and not reach >> span & 1:
            n = min(batch, free)
            steps.append((i, n, reach))
            reach |= reach << n * sizes[i] & mask
            free, batch = free - n, batch * 2
    at = reach.bit_length() - 1
    for i, n, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += n
            at -= n * sizes[i]
    return taken


def _fit_source(lengths: pd.DataFrame) -> pd.DataFrame:
    """Whole passes and the number of extra documents per length, for one source's ``(size, n, target)``."""
    lengths = lengths.sort_values("size")
    total = int((lengths["size"] * lengths["n"]).sum())
    target = round(float(lengths["target"].iloc[0]))
    passes = target // total if total else 0
    extra = fit_counts(lengths["size"].tolist(), lengths["n"].tolist(), target - passes * total)
    return pd.DataFrame({
        "group": lengths["group"], "size": lengths["size"], "passes": passes, "extra": extra,
    })


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 7,
    weights=WEIGHTS,
    share: float = SHARE,
) -> DataFrame:
    """How often each document enters the mix.

    Returns ``id_col, size, source_size, target, copies, taken`` with one row per
    input row. A null or empty text has size 0 and costs no budget; such texts enter
    in about the same share as their source's others. A null source is a source of its own, last in order. Documents
    of equal length are ranked by a seeded hash of their id, so repeated rows
    are told apart only by their number. An empty table gives an empty one, and
    other columns are ignored.
    """
    rows = land(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).cast("string").alias("source"),
            F.size(word_array(F.col(text_col))).cast("long").alias("size"),
            F.xxhash64(F.col(id_col), F.lit(seed)).alias("draw"),
        ).withColumn("split", F.shiftrightunsigned("draw", 55)),
        "mix-sizes",
    )
    cells = land(rows.groupBy("source", "size", "split").agg(F.count("*").alias("n")), "mix-counts")
    lengths = cells.groupBy("source", "size").agg(F.sum("n").alias("n"))
    targets = source_targets(lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")))
    # Null and text sources never meet: the group key carries a mark before the name.
    group = F.when(F.col("source").isNull(), F.lit("-")).otherwise(F.concat(F.lit("+"), "source"))
    targets = land(targets.withColumn("group", group).drop("source"), "mix-targets")
    taken = (
        lengths.withColumn("group", group)
        .join(targets, "group")
        .select("group", "size", "n", "target")
        .groupBy("group")
        .applyInPandas(_fit_source, "group string, size long, passes long, extra long")
    )
    # Splits are taken whole in order of hash; only the one where the number runs out ranks its documents.
    before = Window.partitionBy("group", "size").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    quota = (
        cells.withColumn("group", group)
        .withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .join(taken, ["group", "size"])
        .join(targets, "group")
        .select("group", "size", "split", "source_size", "target", "passes", (F.col("extra") - F.col("earlier")).alias("quota"))
    )
    rank = F.row_number().over(Window.partitionBy("group", "size", "split").orderBy("draw", "id"))
    copies = F.col("passes") + (F.col("rank") <= F.col("quota")).cast("long")
    return (
        rows.withColumn("group", group)
        .withColumn("rank", rank)
        .join(quota, ["group", "size", "split"])
        .select(F.col("id").alias(id_col), "size", "source_size", "target", copies.alias("copies"),
                (copies * F.col("size")).alias("taken"))
    )
