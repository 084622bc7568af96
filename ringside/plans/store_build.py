"""Building and seeding the statistics store from one raw snapshot."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringside.functions import parse as P
from ringside.operators import bouts as B
from ringside.operators import clean as C
from ringside.operators import store as S
from ringside.plans import artifacts as A
from ringside.plans.stages import Stages

STORE_TABLES = ["fighters", "fighter_stats", "fights", "fight_stats"]
# A fight's id stands for its date and pair, whichever side is written first.
STORE_KEYS = {"fighters": ["name"], "fighter_stats": ["fighter_id", "property", "type"], "fights": ["id"],
              "fight_stats": ["fight_id", "fighter_id", "property", "modifier", "type"]}

# Raw tables behind each store table, and the store tables that it refers to.
RAW_TABLES = {"fighters": ["fighter_tott"], "fighter_stats": ["fighter_tott"],
              "fights": ["fighter_tott", "event_details", "fight_results"],
              "fight_stats": ["fighter_tott", "event_details", "fight_results", "fight_stats"]}
NEEDED = {"fighters": [], "fighter_stats": ["fighters"], "fights": ["fighters"], "fight_stats": ["fighters", "fights"]}


class StoreBuild:
    """Candidate rows of the store tables ``names``, optionally upserted onto a previous store."""

    def __init__(self, stages: Stages, previous: dict[str, DataFrame] | None = None, names: Sequence[str] = STORE_TABLES):
        self.s = stages
        self.previous = previous or {}
        self.names = names
        # Tables that this load leaves alone are read as they are stored.
        self.__dict__.update({n: df for n, df in self.previous.items() if n not in names})

    @cached_property
    def profiles_with_class(self) -> DataFrame:
        p = self.s.profiles
        return p.select("*", P.weight_class(F.col("weight")).alias("weight_class"))

    @cached_property
    def fighters(self) -> DataFrame:
        # Read by every other store table: checkpointed once (see Stages.materialized).
        return self.s.materialized(S.without_collisions(
            S.fighters(self.profiles_with_class, self.previous.get("fighters")), self.previous.get("fighters")))

    @cached_property
    def fighter_stats(self) -> DataFrame:
        kept = self.profiles_with_class.join(
            self.fighters.select(F.col("name").alias("fighter")), "fighter", "left_semi")
        return S.fighter_stats(kept, self.previous.get("fighter_stats"))

    @cached_property
    def results(self) -> DataFrame:
        return C.results_with_scrape(self.s.raw("fight_results"), self.s.events,
                                     C.STORE_DIVISIONS)

    @cached_property
    def fights(self) -> DataFrame:
        cand = S.fight_candidates(self.results, self.fighters)
        return self.s.materialized(S.fights(cand, self.previous.get("fights")))

    @cached_property
    def fight_stats(self) -> DataFrame:
        totals = B.bout_side_totals(self.s.rounds, self.results.drop("scraped_at"), keep_url=True)
        cand = S.fight_fact_candidates(totals, self.fights, self.s.profiles, self.fighters)
        return self.s.materialized(S.fight_stats(cand, self.previous.get("fight_stats")))

    def rejects(self) -> DataFrame:
        """Rows of the loaded tables that break a constraint."""
        tables = self.tables()
        return S.constraint_rejects(*[tables.get(n) for n in STORE_TABLES]).where(F.col("table").isin(list(self.names)))

    def tables(self) -> dict[str, DataFrame]:
        """The loaded tables and those stored before."""
        return {n: getattr(self, n) for n in STORE_TABLES if n in self.names or n in self.previous}


def valid_rows(build: StoreBuild, rejects: DataFrame) -> dict[str, DataFrame]:
    """The store tables without rows named in ``rejects`` and without rows that refer to those."""
    keys = {
        "fighters": F.col("name"),
        "fighter_stats": F.concat_ws("|", F.col("fighter_id").cast("string"), "property", "type"),
        "fights": F.concat_ws("|", F.col("date").cast("string"),
                              F.least("fighter_id", "opponent_id").cast("string"),
                              F.greatest("fighter_id", "opponent_id").cast("string")),
        "fight_stats": F.concat_ws("|", F.col("fight_id").cast("string"),
                                   F.col("fighter_id").cast("string"), "property",
                                   F.coalesce("modifier", F.lit("")), "type"),
    }
    out = {}
    for name, df in build.tables().items():
        bad = rejects.where(F.col("table") == name).select(F.col("natural_key").alias("_k"))
        out[name] = df.withColumn("_key", keys[name]).join(
            bad, F.col("_key").eqNullSafe(F.col("_k")), "left_anti").drop("_key")
    fighters = out["fighters"].select("id")
    if "fighter_stats" in out:
        out["fighter_stats"] = out["fighter_stats"].join(
            fighters.withColumnRenamed("id", "fighter_id"), "fighter_id", "left_semi")
    if "fights" in out:
        fights = out["fights"]
        for side in ("fighter_id", "opponent_id"):
            fights = fights.join(fighters.withColumnRenamed("id", side), side, "left_semi")
        out["fights"] = fights.select(*out["fights"].columns)
    if "fight_stats" in out:
        facts = out["fight_stats"]
        out["fight_stats"] = S.by_side(facts).join(
            out["fights"].select(F.col("id").alias("fight_id")), "fight_id", "left_semi").select(
            "fight_id", "fighter_id", F.inline("facts")).select(*facts.columns)
    return out


def _upserted(name: str, stored: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` and all stored rows of other keys, so a load never takes a stored row away."""
    if name == "fight_stats":
        return S.fight_stats(rows, stored)
    return S.upsert(stored, rows, STORE_KEYS[name])


def _version(spark: SparkSession, root: str) -> dict:
    """What the store's current version says: the folder and the raw files behind each table."""
    folder = A.latest_version(spark, root)
    return A.read_meta(spark, folder) if folder else {"tables": {}, "sources": {}}


def stored_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the store's current version under ``root``; none before the first load."""
    return {name: spark.read.parquet(folder) for name, folder in _version(spark, root)["tables"].items()}


def _source(stages: Stages, name: str) -> str | None:
    """A digest of the raw files that a store table comes from; none for tables given by hand."""
    return None if stages.tables else A.input_key([stages.raw(n) for n in RAW_TABLES[name]])


def load(spark: SparkSession, stages: Stages, root: str, names: Sequence[str] = STORE_TABLES) -> None:
    """Load ``names`` from the raw tables on top of the store's current version and publish the next one.

    Stored ids and fights stay as they are, profiles and facts are replaced,
    rows that break a constraint go to the version's table ``rejects``. Tables
    not named stay the files that they are. All become current together, by a
    mark written last; a stopped run leaves the version before it current. Runs
    must follow one another.
    """
    version, previous = _version(spark, root), stored_tables(spark, root)
    folder = A.next_version(root)
    build = StoreBuild(stages, previous, names)
    build.rejects().write.mode("errorifexists").parquet(f"{folder}/rejects")
    valid = valid_rows(build, spark.read.parquet(f"{folder}/rejects"))
    for name in names:
        rows = _upserted(name, previous[name], valid[name]) if name in previous else valid[name]
        rows.write.mode("errorifexists").parquet(f"{folder}/{name}")
        version["tables"][name] = f"{folder}/{name}"
        version["sources"][name] = _source(stages, name)
    A.mark_done(spark, folder, version)


class Store:
    """The store kept under ``root``, read table by table.

    A table is loaded when it is read for the first time or when its raw files
    have changed since; otherwise a query costs no more than the stored rows.
    """

    def __init__(self, stages: Stages, root: str):
        self.s, self.root = stages, root

    def table(self, name: str) -> DataFrame:
        sources = _version(self.s.spark, self.root)["sources"]
        old = [n for n in (*NEEDED[name], name) if sources.get(n) is None or sources[n] != _source(self.s, n)]
        if old:
            load(self.s.spark, self.s, self.root, old)
        return stored_tables(self.s.spark, self.root)[name]

    @cached_property
    def fighters(self) -> DataFrame:
        return self.table("fighters")

    @cached_property
    def fighter_stats(self) -> DataFrame:
        return self.table("fighter_stats")

    @cached_property
    def fights(self) -> DataFrame:
        return self.table("fights")

    @cached_property
    def fight_stats(self) -> DataFrame:
        return self.table("fight_stats")

    def sql(self, text: str, args: dict | None = None, **tables: DataFrame) -> DataFrame:
        """Run a query with ``:name`` parameters in which ``{fights}`` stands for that store table.

        ``tables`` are further tables, such as requests, named in braces as well.
        """
        used = {name: getattr(self, name) for name in STORE_TABLES if f"{{{name}}}" in text}
        return self.s.spark.sql(text, args=args, **used, **tables)


def seed(spark: SparkSession, stages: Stages, root: str) -> DataFrame:
    """Load all four tables (see ``load``); one row per table with its row count."""
    load(spark, stages, root)
    counts = [(name, df.count()) for name, df in stored_tables(spark, root).items()]
    return spark.createDataFrame(counts, "table string, rows long")


def update(spark: SparkSession, stages: Stages, root: str) -> DataFrame:
    """Load the raw tables into a store in use and report what changed in each table.

    Returns table, rows_before, added, changed and rows_after.
    """
    before = stored_tables(spark, root)
    seed(spark, stages, root)
    after = stored_tables(spark, root)
    rows = [(name, *S.changes(before[name], after[name], STORE_KEYS[name]).first()) for name in STORE_TABLES]
    return spark.createDataFrame(rows, "table string, rows_before long, added long, changed long, rows_after long")
