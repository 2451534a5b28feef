"""The coming day's chance of an alert, per city and hour.

Alerts follow the time of day (heat in the afternoon, frost before dawn), so the
forecast for an hour is the share of the city's earlier records in that hour of
the day that were not normal. Few records make for a poor share: it borrows from
the hours beside it and from the city's share at all hours. How much it borrows
is learned by forecasting each earlier day from the other days.

Records are first counted per city, day and hour; everything after that grows
with the cities and the days, not with the records.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from weatherline.plans.views import as_of_column
from weatherline.session import reuse

LEARN_UNTIL = "2026-03-08 00:00:00"
HOUR_US = 3_600_000_000
# What is tried: the weight of a record in a neighbouring hour, and how many records the city's overall share counts for.
BESIDE_WEIGHTS = (0.0, 0.25, 0.5, 1.0)
OVERALL_RECORDS = (0.3, 1.0, 3.0, 10.0, 30.0, 100.0, 1000.0)


def _chance(counts: dict[str, Column], beside: float, overall: float) -> Column:
    """The share of alerts, from counts of records (``n``) and alerts (``y``) in the hour, beside it and at all hours."""
    alerts = counts["y"] + F.lit(beside) * counts["y_beside"] + F.lit(overall) * counts["y_all"] / counts["n_all"]
    return alerts / (counts["n"] + F.lit(beside) * counts["n_beside"] + F.lit(overall))


def _hourly_counts(levels: DataFrame, until: Column) -> DataFrame:
    """Records and alerts per city, day and hour of the day, both counted from ``until``, and those of the hours beside it."""
    hours = F.floor((F.unix_micros("timestamp") - F.unix_micros(until)) / F.lit(HOUR_US))
    cells = (levels.where(F.col("timestamp") < until)
             .groupBy("city", F.floor(hours / 24).alias("day"), F.pmod(hours, F.lit(24)).cast("int").alias("hour"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("alert_level") != "normal").alias("y")))
    none = F.lit(0).cast("bigint")

    def given_to(step: int) -> Column:
        own = step == 0
        return F.struct(F.pmod(F.col("hour") + step, F.lit(24)).alias("hour"),
                        *[(F.col(c) if own else none).alias(c) for c in ("n", "y")],
                        *[(none if own else F.col(c)).alias(f"{c}_beside") for c in ("n", "y")])

    return (cells.select("city", "day", F.inline(F.array(*map(given_to, (-1, 0, 1))))).groupBy("city", "day", "hour")
            .agg(*[F.sum(c).alias(c) for c in ("n", "y", "n_beside", "y_beside")]))


def fit(cells: DataFrame) -> tuple[float, float]:
    """The pair of weights with the least squared error when each day is forecast from the others."""
    same_hour, city = Window.partitionBy("city", "hour"), Window.partitionBy("city")
    day = Window.partitionBy("city", "day")
    others = cells.withColumns({
        **{f"_{c}": F.sum(c).over(same_hour) - F.col(c) for c in ("n", "y", "n_beside", "y_beside")},
        **{f"_{c}_all": F.sum(c).over(city) - F.sum(c).over(day) for c in ("n", "y")},
    }).where("_n_all > 0 AND n > 0")
    counts = {c: F.col(f"_{c}") for c in ("n", "y", "n_beside", "y_beside", "n_all", "y_all")}
    tried = list(product(BESIDE_WEIGHTS, OVERALL_RECORDS))

    def error(chance: Column) -> Column:
        return F.sum(F.col("y") * F.pow(1 - chance, 2) + (F.col("n") - F.col("y")) * F.pow(chance, 2))

    errors = others.agg(*[error(_chance(counts, *pair)) for pair in tried]).first()
    # With a single day there is nothing to learn from, and the overall share stands.
    return tried[-1] if errors[0] is None else min(zip(errors, tried))[1]


def alert_forecast(levels: DataFrame, learn_until: str = LEARN_UNTIL) -> DataFrame:
    """The chance of an alert in each of the 24 hours from ``learn_until`` on, for every city with an earlier record.

    ``levels`` holds ``city``, ``timestamp`` and ``alert_level``. Later records play no part.
    """
    until = as_of_column(learn_until)
    cells = reuse(_hourly_counts(levels, until))
    beside, overall = fit(cells)
    names = ("n", "y", "n_beside", "y_beside")
    by_hour = cells.groupBy("city", "hour").agg(*[F.sum(c).alias(c) for c in names])
    hours = (cells.groupBy("city").agg(F.sum("n").alias("n_all"), F.sum("y").alias("y_all"))
             .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23)))))
    known = hours.join(by_hour, ["city", "hour"], "left").fillna(0, list(names))
    counts = {c: F.col(c) for c in (*names, "n_all", "y_all")}
    return known.select("city", F.timestamp_micros(F.unix_micros(until) + F.col("hour") * F.lit(HOUR_US)).alias("hour"),
                        _chance(counts, beside, overall).alias("p_alert"))
