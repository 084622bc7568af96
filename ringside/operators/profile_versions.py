"""The history of each fighter's profile as it was scraped over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringside.functions import parse as P


def profile_versions(fighter_tott: DataFrame) -> DataFrame:
    """One row per url and version: a longest run of copies that agree in all six profile columns.

    ``valid_from`` is the time of a version's first copy, ``valid_to`` that of
    the next version, NULL for the last. Unknown and malformed values are NULL,
    and NULL equals NULL. Copies scraped at the same time count as one, with the
    largest known value of each column. A value that changes back starts a new
    version.
    """
    stance = P.squish(F.col("stance"))
    typed = {
        "fighter": P.squish(F.col("fighter")), "height": P.height_inches(F.col("height")),
        "weight": P.weight_pounds(F.col("weight")), "reach": P.reach_inches(F.col("reach")),
        "stance": F.when(stance != "", stance), "dob": P.birth_date(F.col("dob")),
    }
    copies = fighter_tott.select("url", "scraped_at", *[c.alias(n) for n, c in typed.items()]).groupBy(
        "url", "scraped_at").agg(*[F.max(n).alias(n) for n in typed])
    in_time = Window.partitionBy("url").orderBy("scraped_at")
    profile = F.struct(*typed)
    first = copies.withColumn("_new", ~F.lag(profile).over(in_time).eqNullSafe(profile)).where("_new")
    return first.select(
        "url", F.row_number().over(in_time).alias("version"), F.col("scraped_at").alias("valid_from"),
        F.lead("scraped_at").over(in_time).alias("valid_to"), *typed)
