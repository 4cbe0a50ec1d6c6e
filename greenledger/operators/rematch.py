"""Emissions that drop out of the report, matched with the spend they probably belong to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from greenledger.functions import exact
from greenledger.operators.billing import billed_keys
from greenledger.operators.carbon import carbon_latest_version, carbon_scopes
from greenledger.schemas import K5, SCOPE_COLUMNS

MOST_EDITS = 2
NAMES = {"billing_account_id": "account_id", "service_id": "service_id", "project_number": "project_number", "location": "location", "usage_month": "month"}


def _plain(column: str) -> Column:
    """A key part without surrounding white space, in lower case."""
    return F.lower(F.regexp_replace(column, r"\A\s+|\s+\z", ""))


def _blocks(side: str) -> Column:
    """Keys of which near project numbers share at least one.

    Two edits leave one of three separate pieces of a number as it is: the first
    four characters, the next four, and the last four. The middle piece may have
    moved by one, so the spend side offers its neighbours too. Numbers with fewer
    than twelve characters are too short for that. For those, one of the three key parts is equal.
    """
    number = F.col(f"{side}_number")
    length = F.length(number)
    shifts = (4, 5, 6) if side == "spend" else (5,)
    pieces = F.array(
        F.concat(F.lit("first "), F.left(number, F.lit(4))), F.concat(F.lit("last "), F.right(number, F.lit(4))),
        *[F.concat(F.lit("middle "), F.substring(number, at, 4)) for at in shifts],
    )
    parts = F.array(*[F.concat(F.lit(f"{name} "), F.col(f"{side}_{name}")) for name in ("account", "service", "number")])
    if side == "carbon":
        return F.when(length >= 12, pieces).otherwise(parts)
    return F.array_distinct(F.when(length >= 12 + MOST_EDITS, pieces).otherwise(F.concat(pieces, parts)))


def dropped_emissions_rematch(billing: DataFrame, carbon: DataFrame, currency: str) -> DataFrame:
    """For each carbon key without spend, the spend keys without emissions that it nearly equals.

    Near keys lie in the same calendar month and location, and account, service and
    project number differ by at most two edits in all; case and surrounding white
    space never count. Only the spend keys of fewest edits are given, all of them on ties.
    Keys with a NULL part are left out.
    """
    rows = carbon_scopes(carbon_latest_version(carbon)).dropna(subset=K5)
    emitted = rows.groupBy(*K5).agg(F.sum(exact(SCOPE_COLUMNS[3])).cast("double").alias("emissions_kg"))
    spend = billed_keys(billing, currency)

    def side(keys: DataFrame, name: str, *more: str) -> DataFrame:
        plain = {"account": "billing_account_id", "service": "service_id", "number": "project_number", "place": "location"}
        named = keys.select(
            *[F.col(k).alias(f"{name}_{new}") for k, new in NAMES.items()], *more,
            *[_plain(k).alias(f"{name}_{short}") for short, k in plain.items() if short != "place"],
            _plain("location").alias("place"), F.trunc("usage_month", "month").alias("same_month"),
        )
        return named.withColumn("block", F.explode(_blocks(name)))

    lost = side(emitted.join(spend, K5, "left_anti"), "carbon", "emissions_kg")
    free = side(spend.join(emitted, K5, "left_anti"), "spend")
    edits = [F.levenshtein(f"carbon_{part}", f"spend_{part}", MOST_EDITS) for part in ("account", "service", "number")]
    pairs = lost.join(free, ["place", "same_month", "block"]).select("*", F.array(*edits).alias("edits"))
    # Strings further apart than the limit give -1.
    pairs = pairs.where(F.array_min("edits") >= 0).withColumn("edits", sum(F.get("edits", F.lit(i)) for i in range(3)).cast("long")).where(F.col("edits") <= MOST_EDITS)
    carbon_key = [f"carbon_{new}" for new in NAMES.values()]
    fewest = F.min("edits").over(Window.partitionBy(*carbon_key))
    columns = [*carbon_key, *[f"spend_{new}" for new in NAMES.values()], "edits", "emissions_kg"]
    # A pair can share several blocks.
    return pairs.select(*columns).distinct().withColumn("fewest", fewest).where("edits = fewest").select(*columns)


# DuckDB statement of dropped_emissions_rematch for USD, over the exports registered
# as views named billing_export and carbon_export. It compares all keys of a month and location.
DROPPED_EMISSIONS_REMATCH_SQL = """
WITH spend AS (
    SELECT DISTINCT billing_account_id AS a, service.id AS s, project.number AS p, location.location AS l,
           strptime(invoice.month, '%Y%m')::DATE AS m
    FROM billing_export WHERE currency = 'USD'
), newest AS (
    SELECT billing_account_id AS a, service.id AS s, project.number AS p, location.location AS l, usage_month AS m,
           ROUND(CAST(carbon_footprint_total_kgCO2e.location_based AS DECIMAL(28, 9)), 3) AS kg
    FROM carbon_export
    QUALIFY carbon_model_version = MAX(carbon_model_version) OVER (PARTITION BY a, s, p, l, m)
), emitted AS (SELECT a, s, p, l, m, SUM(kg)::DOUBLE AS kg FROM newest GROUP BY ALL
), lost AS (SELECT * FROM emitted ANTI JOIN spend USING (a, s, p, l, m) WHERE a || s || p || l IS NOT NULL AND m IS NOT NULL
), free AS (SELECT * FROM spend ANTI JOIN emitted USING (a, s, p, l, m) WHERE a || s || p || l IS NOT NULL AND m IS NOT NULL
), pairs AS (
    SELECT c.a, c.s, c.p, c.l, c.m, b.a AS a2, b.s AS s2, b.p AS p2, b.l AS l2, b.m AS m2, c.kg,
           levenshtein(lower(trim(c.a)), lower(trim(b.a))) + levenshtein(lower(trim(c.s)), lower(trim(b.s)))
               + levenshtein(lower(trim(c.p)), lower(trim(b.p))) AS edits
    FROM lost c JOIN free b ON lower(trim(c.l)) = lower(trim(b.l)) AND date_trunc('month', c.m) = date_trunc('month', b.m)
)
SELECT a AS carbon_account_id, s AS carbon_service_id, p AS carbon_project_number, l AS carbon_location, m AS carbon_month,
       a2 AS spend_account_id, s2 AS spend_service_id, p2 AS spend_project_number, l2 AS spend_location, m2 AS spend_month,
       edits, kg AS emissions_kg
FROM pairs WHERE edits <= 2
QUALIFY edits = MIN(edits) OVER (PARTITION BY a, s, p, l, m)
"""
