"""Labels that a project lacks, suggested by projects like it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greenledger.operators.billing import project_label_pairs


def _up_to_three(values: Column) -> Column:
    """All sets of one to three elements of a sorted array."""
    behind = lambda i: F.slice(values, i + 2, F.greatest(F.size(values) - i - 1, F.lit(0)))
    ones = F.transform(values, lambda x: F.array(x))
    twos = F.flatten(F.transform(values, lambda x, i: F.transform(behind(i), lambda y: F.array(x, y))))
    threes = F.flatten(F.transform(values, lambda x, i: F.flatten(F.transform(
        behind(i), lambda y, j: F.transform(behind(i + j + 1), lambda z: F.array(x, y, z))
    ))))
    return F.concat(ones, twos, threes)


def label_suggestions(billing: DataFrame, min_hits: int = 3, min_confidence: float = 0.5) -> DataFrame:
    """For each label key that a project lacks, the value that projects with the same traits have most surely.

    A project's traits are the accounts, services and locations on its lines. One to
    three traits suggest a value if, of the projects that have them all and the
    key, at least ``min_hits`` and a share of ``min_confidence`` have that value. Of all
    suggestions for a key, the surest one is given, then the one with most hits,
    then the smallest value.

    Lines are reduced to distinct traits and labels first. Traits come from three
    short lists, so a project has few sets of them; counting is by set, and
    projects are never compared with each other.
    """
    rows = billing.where("project.number is not null").select(
        F.col("project.number").alias("project_number"),
        F.explode(F.array(
            F.struct(F.lit("account").alias("kind"), F.col("billing_account_id").alias("value")),
            F.struct(F.lit("service").alias("kind"), F.col("service.id").alias("value")),
            F.struct(F.lit("location").alias("kind"), F.col("location.location").alias("value")),
        )).alias("trait"),
    ).where("trait.value is not null").distinct()
    traits = rows.groupBy("project_number").agg(F.sort_array(F.collect_list("trait")).alias("traits"))
    sets = traits.select("project_number", F.explode(_up_to_three(F.col("traits"))).alias("traits"))
    pairs = project_label_pairs(billing).dropna()
    keys = pairs.groupBy("project_number").agg(F.collect_set("key").alias("own_keys"))

    # Each key counts once for the base, without a value, and once for each of its values.
    values = pairs.unionByName(pairs.select("project_number", "key", F.lit(None).cast("string").alias("value")).distinct())
    counts = sets.join(values, "project_number").groupBy("traits", "key", "value").agg(F.count("*").alias("n"))
    # Of one key's values, the most frequent and then the smallest.
    best = F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("n"), "value")))
    rules = counts.groupBy("traits", "key").agg(F.max(F.when(F.col("value").isNull(), F.col("n"))).alias("base"), best.alias("best")).select(
        "traits", "key", (-F.col("best.n")).alias("hits"), F.col("best.value").alias("label_value"), (-F.col("best.n") / F.col("base")).alias("confidence")
    ).where((F.col("hits") >= min_hits) & (F.col("confidence") >= min_confidence))

    lacking = sets.join(rules, "traits").join(keys, "project_number", "left").where(
        ~F.coalesce(F.array_contains("own_keys", F.col("key")), F.lit(False))
    )
    surest = F.min(F.struct(
        (-F.col("confidence")).alias("confidence"), (-F.col("hits")).alias("hits"), "label_value", F.col("traits.value").alias("traits")
    ))
    found = lacking.groupBy("project_number", F.col("key").alias("label_key")).agg(surest.alias("s"))
    return found.select(
        "project_number", "label_key", "s.label_value", (-F.col("s.hits")).alias("hits"), (-F.col("s.confidence")).alias("confidence"), "s.traits"
    )


# DuckDB statement of label_suggestions but for the traits behind each, where ties are free.
LABEL_SUGGESTIONS_SQL = """
WITH lines AS (SELECT * FROM billing_export WHERE project.number IS NOT NULL
), traits AS (
    SELECT project.number AS p, 'a' || billing_account_id AS t FROM lines WHERE billing_account_id IS NOT NULL
    UNION SELECT project.number, 's' || service.id FROM lines WHERE service.id IS NOT NULL
    UNION SELECT project.number, 'l' || location.location FROM lines WHERE location.location IS NOT NULL
), labels AS (
    SELECT DISTINCT project.number AS p, l.key AS k, l.value AS v
    FROM lines, UNNEST(project.labels) AS u(l) WHERE l.key IS NOT NULL AND l.value IS NOT NULL
), sets AS (
    SELECT a.p, a.t, b.t AS t2, c.t AS t3 FROM traits a JOIN traits b ON b.p = a.p AND b.t >= a.t
    JOIN traits c ON c.p = a.p AND c.t >= b.t AND (c.t > b.t OR a.t = b.t OR b.t = c.t)
), base AS (SELECT t, t2, t3, k, count(DISTINCT p) AS base FROM sets JOIN labels USING (p) GROUP BY ALL
), hits AS (SELECT t, t2, t3, k, v, count(DISTINCT p) AS hits FROM sets JOIN labels USING (p) GROUP BY ALL
), rules AS (
    SELECT t, t2, t3, k, v, hits, hits / base AS confidence FROM hits JOIN base USING (t, t2, t3, k)
    WHERE hits >= 3 AND hits / base >= 0.5
)
SELECT p AS project_number, k AS label_key, v AS label_value, hits, confidence
FROM sets JOIN rules USING (t, t2, t3) ANTI JOIN labels USING (p, k)
QUALIFY row_number() OVER (PARTITION BY p, k ORDER BY confidence DESC, hits DESC, v) = 1
"""
