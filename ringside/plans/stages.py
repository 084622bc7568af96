"""The layered tables of one raw snapshot, built lazily from a folder of Parquet tables.

``Stages(spark, base)`` names each layer once: raw tables, the four typed
tables, bout sides and the bout-side table. Each attribute is a lazy
DataFrame; reading two attributes in one query lets Spark reuse the common
exchanges rather than recompute them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringside.functions import parse as P
from ringside.operators import bouts as B
from ringside.operators import clean as C
from ringside.session import shared_dir
from ringside.sources.raw import read_raw


class Stages:
    def __init__(self, spark: SparkSession, base: str, deny: tuple[str, ...] = (),
                 divisions: dict[str, int] | None = None, materialize: bool = True,
                 tables: dict[str, DataFrame] | None = None):
        """Layers of the raw tables below ``base``; ``tables`` replaces some of them."""
        self.spark = spark
        self.tables = tables or {}
        self.materialize = materialize
        # Constraint inference over the wide cleaning plans is exponential in
        # planning memory; every filter here is explicit, so it gains nothing.
        spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
        self.base = base
        self.deny = tuple(deny)
        self.divisions = divisions or C.FEATURE_DIVISIONS

    def raw(self, name: str) -> DataFrame:
        if name in self.tables:
            return self.tables[name]
        return read_raw(self.spark, self.base, name)

    @cached_property
    def events(self) -> DataFrame:
        return C.clean_events(self.raw("event_details"))

    @cached_property
    def results(self) -> DataFrame:
        return C.clean_results(self.raw("fight_results"), self.events, self.divisions)

    @cached_property
    def profiles(self) -> DataFrame:
        return C.clean_profiles(self.raw("fighter_tott"), self.deny)

    @cached_property
    def rounds(self) -> DataFrame:
        return C.clean_rounds(self.raw("fight_stats"))

    def materialized(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once to the shared checkpoint folder and read it from there.

        Bout sides feed several branches of one plan (own and opponent side,
        daily history and the join back); reading them from a checkpoint
        computes the round roll-up once instead of once per branch, keeps
        plans short, and survives the loss of executors that held shuffle
        output.
        """
        if not self.materialize:
            return df
        shared_dir(self.spark)
        return df.checkpoint(eager=True)

    @cached_property
    def totals(self) -> DataFrame:
        return self.materialized(B.bout_side_totals(self.rounds, self.results))

    @cached_property
    def bouts(self) -> DataFrame:
        """The 120-column bout-side table every history feature reads."""
        return self.materialized(B.bout_table(self.totals, self.profiles))

    def requests(self) -> DataFrame:
        """Upcoming matchups as cleaned (fighter, opponent, date) requests, once each."""
        up = self.raw("upcoming_bouts")
        return up.select(
            P.squish(F.col("fighter")).alias("fighter"),
            P.squish(F.col("opponent")).alias("opponent"),
            P.iso_date(F.col("date")).alias("date"),
        ).where(F.col("fighter").isNotNull() & F.col("opponent").isNotNull()
                & F.col("date").isNotNull()).distinct()

    def fighter_requests(self) -> DataFrame:
        """Every fighter and opponent of the upcoming matchups with its date, once each."""
        r = self.requests()
        return r.select("fighter", "date").unionByName(
            r.select(F.col("opponent").alias("fighter"), "date")
        ).distinct()
