"""Estimates of temperature and wind measures from the rest of the record.

Each measure has a partner that moves with it: temperature and apparent
temperature, wind speed and gusts. The training period teaches how far a
measure usually lies from its partner, for each range of the partner's values
(in logarithms for wind, whose spread grows with its speed). Where the partner
is missing or no weather can have produced it, the city's median stands in, and
for cities never seen before the median of all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherline.plans.views import as_of_column
from weatherline.session import reuse

LEARN_UNTIL = "2026-03-08 00:00:00"
PARTNERS = {
    "temperature_c": "apparent_temperature_c",
    "apparent_temperature_c": "temperature_c",
    "wind_speed_kmh": "wind_gusts_kmh",
    "wind_gusts_kmh": "wind_speed_kmh",
}
# Readings outside these limits come from faulty sensors and count as missing partners.
PLAUSIBLE = {"temperature_c": (-95, 65), "apparent_temperature_c": (-120, 90),
             "wind_speed_kmh": (0, 450), "wind_gusts_kmh": (0, 450)}
ACCURACY = 1000


def _scaled(measure: str, value: Column) -> Column:
    return F.log1p(value) if measure.startswith("wind") else value


def _by_measure(observations: DataFrame) -> DataFrame:
    """One row per record and measure, with the partner on the measure's scale and its range."""
    def entry(measure: str, partner: str) -> Column:
        known = F.when(F.col(partner).between(*PLAUSIBLE[partner]), F.col(partner))
        usable = F.when(F.col(measure).between(*PLAUSIBLE[measure]), F.col(measure))
        return F.struct(F.lit(measure).alias("measure"), F.col(measure).alias("value"),
                        _scaled(measure, usable).alias("scaled"), _scaled(measure, known).alias("partner"),
                        F.floor(known / 5).alias("range"))

    return observations.select("partition", "seq", "city", "timestamp",
                               F.inline(F.array(*[entry(*pair) for pair in PARTNERS.items()])))


def measure_estimates(observations: DataFrame, learn_until: str = LEARN_UNTIL) -> DataFrame:
    """An estimate of each measure for every record at or after ``learn_until``.

    ``value`` is the measure as sent; the estimate does not depend on it.
    """
    rows = _by_measure(reuse(observations.select("partition", "seq", "city", "timestamp", *PARTNERS)))
    split = as_of_column(learn_until)
    seen = rows.where((F.col("timestamp") < split) & F.col("scaled").isNotNull())

    def median(value: Column | str, name: str) -> Column:
        return F.percentile_approx(value, 0.5, ACCURACY).alias(name)

    apart = F.col("scaled") - F.col("partner")
    by_range = seen.where("partner is not null").groupBy("measure", "range").agg(median(apart, "range_apart"))
    overall = seen.groupBy("measure").agg(median(apart, "apart"), median("scaled", "typical"))
    by_city = seen.groupBy("city", "measure").agg(median("scaled", "city_typical"))
    known = (rows.where(F.col("timestamp") >= split).join(by_range, ["measure", "range"], "left")
             .join(by_city, ["city", "measure"], "left").join(overall, "measure", "left"))
    scaled = F.coalesce(F.col("partner") + F.coalesce("range_apart", "apart"), "city_typical", "typical", F.lit(0.0))
    estimate = F.when(F.col("measure").startswith("wind"), F.greatest(F.expm1(scaled), F.lit(0.0))).otherwise(scaled)
    return known.select("partition", "seq", "city", "timestamp", "measure", "value", estimate.alias("estimate"))
