"""Delete runs of lines that an earlier place in the corpus already has.

Winnowing finds them. A window is the fewest lines, from some line on or up to it,
that hold ``min_chars`` characters, and its line of smallest hash is selected as a
fingerprint. Two copies of a run with ``min_chars`` characters or more have the same
windows, so they have the same fingerprints. Then:

1. Fingerprints are joined by hash. Where one stands at a single place, its windows
   can't be repeats, and they are dropped; that is most of a corpus.
2. A match extends both ways for as long as the lines agree: each further window
   around a fingerprint is matched with the first place that has all of it.
3. Windows found at an earlier place, taken together, are the runs to delete.

All of it is DataFrame work. First places are minima, which are combined before they
are shuffled, so a line that is in very many documents meets one first place, never
all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from greenledger.llm.shared import land

BLANKS = " \t\r\x0b\x0c"


def _text_key(text: Column) -> Column:
    """Tells apart different texts under one id."""
    return F.xxhash64(text)


def _windows(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """Rows ``(doc, text, print, chars, first, last, mark, row, at)``.

    A window's hash and length, its first and last line, and the hash and place of
    its fingerprint. Lines are compared without the blanks around them, and those
    without a word are passed over.
    """
    # Rows may be repeated, so each gets a number; written once, the numbers can't change when a task is repeated.
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc"), _text_key(F.col(text_col)).alias("text"),
        F.split(F.col(text_col), "\n").alias("lines"),
    )
    words = F.btrim("words", F.lit(BLANKS))
    lines = texts.select("row", "doc", "text", F.posexplode("lines").alias("line", "words")).select(
        "row", "doc", "text", "line", F.xxhash64(words).alias("hash"), F.length(words).alias("n")
    )
    lines = land(lines.where("n > 0"), "lines")
    text = Window.partitionBy("row")
    lines = lines.withColumn("end", F.sum("n").over(text.orderBy("line"))).withColumn("start", F.col("end") - F.col("n"))
    onward = text.orderBy("start").rangeBetween(0, min_chars - 1)
    back = text.orderBy("end").rangeBetween(1 - min_chars, 0)
    windows = [
        F.struct(
            F.xxhash64(F.collect_list("hash").over(frame)).alias("print"), F.sum("n").over(frame).alias("chars"),
            F.min("line").over(frame).alias("first"), F.max("line").over(frame).alias("last"),
            F.min(F.struct("hash", "line")).over(frame).alias("mark"),
        )
        for frame in (onward, back)
    ]
    both = lines.select("row", "doc", "text", F.array(*windows).alias("both"))
    found = both.select("row", "doc", "text", F.explode(F.array_distinct("both")).alias("w")).where(F.col("w.chars") >= min_chars)
    return found.select("row", "doc", "text", "w.print", "w.chars", "w.first", "w.last", F.col("w.mark.hash").alias("mark"), F.col("w.mark.line").alias("at"))


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 100) -> DataFrame:
    """Runs of lines whose content an earlier place has: ``(doc, text, first, last)``, numbered from 0.

    ``text`` is a hash that tells apart different texts under one id. Earlier means a
    smaller id, then a smaller hash, or further up in the same text without
    overlap. Repeats with fewer than ``min_chars`` characters are left out, and those
    that overlap are one run.
    """
    found = land(_windows(docs, id_col, text_col, max(min_chars, 1)), "line-windows")
    place = F.struct("row", "at")
    shared = found.groupBy("mark").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a <> b").select("mark")
    found = found.join(shared, "mark", "left_semi").select("doc", "text", "print", "chars", "first", "last")
    origins = found.groupBy("print", "chars").agg(
        F.min(F.struct("doc", "text", "first", "last")).alias("origin"), F.count("*").alias("places")
    )
    later = found.join(origins.where("places > 1"), ["print", "chars"]).where(
        "struct(doc, text) > struct(origin.doc, origin.text) or (doc = origin.doc and text = origin.text and first > origin.last)"
    )
    text = Window.partitionBy("doc", "text").orderBy("first", "last")
    reach = F.max("last").over(text.rowsBetween(Window.unboundedPreceding, -1))
    apart = later.select("doc", "text", "first", "last", F.coalesce(F.col("first") > reach, F.lit(True)).cast("int").alias("apart"))
    runs = apart.withColumn("run", F.sum("apart").over(text.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("doc", "text", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 100
) -> DataFrame:
    """``docs`` with later repeated runs of lines deleted from the text.

    All columns stay as they are but for the text; ``lines_before`` and
    ``lines_removed`` are added, in place of any that have these names. Every
    run of lines with ``min_chars`` characters or more that also stands at an
    earlier place loses its later copy, be it one long line or many short ones;
    of each deleted line an earlier copy stays. Blanks around a line, such as the
    carriage return of some line ends, don't matter. A text whose lines are all
    repeats becomes empty. Different texts under one id are treated as texts of
    their own; rows equal in both id and text count as one text and are treated
    alike. Null texts stay null, rows with a null id are left alone, and an empty
    table gives an empty one.
    """
    removed = repeated_runs(docs, id_col, text_col, min_chars).groupBy("doc", F.col("text").alias("text_key")).agg(
        F.flatten(F.collect_list(F.sequence("first", "last"))).alias("removed")
    )
    old = F.col("row")[text_col]
    lines = F.split(old, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed"))
    text = F.when(F.col("removed").isNull(), old).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    )
    rows = docs.select(F.col(id_col).alias("doc"), _text_key(F.col(text_col)).alias("text_key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    others = [c for c in docs.columns if c not in ("lines_before", "lines_removed")]
    return rows.join(removed.hint("shuffle_hash"), ["doc", "text_key"], "left").select(
        *[(text if c == text_col else F.col("row")[c]).alias(c) for c in others],
        F.when(old.isNull(), 0).otherwise(F.size(lines)).alias("lines_before"),
        F.coalesce(F.size("removed"), F.lit(0)).alias("lines_removed"),
    )
