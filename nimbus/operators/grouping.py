"""Groups of stations with a similar climate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.operators.climate import valid_kelvin
from nimbus.operators.seasonal import EXACT_KELVIN, exact_mean
from nimbus.runtime import checkpoint_root

TOLERANCE = 1e-6


def monthly_profiles(localized: DataFrame) -> DataFrame:
    """``station, profile``: the mean temperature of each calendar month, for stations that have all twelve."""
    months = valid_kelvin(localized).groupBy("station", "month").agg(F.sum(F.col("kelvin").cast(EXACT_KELVIN)).alias("total"), F.count("*").alias("n"))
    listed = months.groupBy("station").agg(F.sort_array(F.collect_list(F.struct("month", exact_mean("total", "n").alias("mean")))).alias("months"))
    return listed.filter(F.size("months") == 12).select("station", F.col("months.mean").alias("profile"))


def _distance(profile: Column | str, centre: Column) -> Column:
    return F.sqrt(F.aggregate(F.zip_with(profile, centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, d: s + d))


def _nearest(profile: str, centres: list[list[float]]) -> Column:
    """(distance, number) of the nearest of a few centres."""
    return F.array_min(F.array(*[F.struct(_distance(profile, F.array(*map(F.lit, c))).alias("distance"), F.lit(n).alias("number")) for n, c in enumerate(centres)]))


def _spread_centres(profiles: DataFrame, k: int) -> list[list[float]]:
    """Up to ``k`` different profiles, each as far as possible from those before."""
    row = profiles.agg(F.min_by("profile", "station").alias("profile")).first()
    centres = [] if row["profile"] is None else [row["profile"]]
    while centres and len(centres) < k:
        far = profiles.select("profile", "station", _nearest("profile", centres)["distance"].alias("away")).agg(F.max(F.struct("away", "station", "profile")).alias("m")).first()["m"]
        if far["away"] == 0:
            break
        centres.append(far["profile"])
    return centres


def climate_groups(profiles: DataFrame, k: int = 8, misplaced: float = 0.01) -> DataFrame:
    """Divide ``profiles`` (station, profile) into ``k`` groups: ``station, group_no, distance``.

    A group's centre is the mean of its profiles.  Centres and groups are
    improved in turn until at most the share ``misplaced`` of the stations is
    nearer to another centre.  ``group_no`` counts from 1 by rising mean of the
    centre; ``distance`` is that to the own centre.  There are fewer groups if
    there are fewer different profiles.

    Each step reads the per-station table once and brings ``k`` centres back.
    """
    checkpoint_root(profiles.sparkSession)
    profiles = profiles.checkpoint()
    former = _spread_centres(profiles, k)
    if not former:
        return profiles.select("station", F.lit(0).alias("group_no"), F.lit(0.0).alias("distance"))
    while True:
        placed = profiles.select("station", "profile", _nearest("profile", former).alias("at"))
        means = placed.groupBy("at.number").agg(
            F.array(*[F.avg(F.col("profile")[i]) for i in range(len(former[0]))]).alias("centre"), F.max(F.struct("at.distance", "station", "profile")).alias("farthest")
        ).collect()
        centres = {r["number"]: r["centre"] for r in means}
        if len(centres) < len(former):
            # an empty group starts anew from the profile farthest from its centre
            far = max((r["farthest"] for r in means), key=lambda f: (f["distance"], f["station"]))["profile"]
            former = [centres.get(n, far) for n in range(len(former))]
            continue
        new = [centres[n] for n in range(len(former))]
        own = _distance("profile", F.get(F.array(*[F.array(*map(F.lit, c)) for c in new]), F.col("at.number")))
        placed = placed.select("station", "profile", F.col("at.number").alias("number"), own.alias("distance"))
        wrong = F.count_if(F.col("distance") > _nearest("profile", new)["distance"] + TOLERANCE)
        n, n_wrong = placed.agg(F.count("*"), wrong).first()
        if n_wrong <= int(n * misplaced):
            break
        former = new
    order = {number: place for place, number in enumerate(sorted(range(len(new)), key=lambda n: (sum(new[n]), n)), 1)}
    return placed.select("station", F.get(F.array(*[F.lit(order[n]) for n in range(len(new))]), F.col("number")).alias("group_no"), "distance")
