"""Table-level entry points: each takes a session and a folder of Parquet tables.

Every function here reads the raw tables it needs from ``base`` (one
``<name>.parquet`` per table), runs one query of the package over the whole
tables and returns the resulting DataFrame without collecting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringside.operators import bouts as B
from ringside.operators import clean as C
from ringside.operators import features as FT
from ringside.operators import records as RC
from ringside.plans.stages import Stages


def clean_events(spark: SparkSession, base: str) -> DataFrame:
    return Stages(spark, base).events


def clean_results(spark: SparkSession, base: str) -> DataFrame:
    return Stages(spark, base).results


def clean_profiles(spark: SparkSession, base: str) -> DataFrame:
    return Stages(spark, base).profiles


def clean_rounds(spark: SparkSession, base: str) -> DataFrame:
    return Stages(spark, base).rounds


def raw_row_rejects(spark: SparkSession, base: str) -> DataFrame:
    s = Stages(spark, base)
    return C.raw_row_rejects(s.raw("event_details"), s.raw("fight_results"),
                             s.raw("fighter_tott"), s.raw("fight_stats"), s.deny)


def fighter_weight_classes(spark: SparkSession, base: str) -> DataFrame:
    return C.fighter_weight_classes(Stages(spark, base).profiles)


def bout_durations(spark: SparkSession, base: str) -> DataFrame:
    return C.bout_durations(Stages(spark, base).results)


def bout_side_totals(spark: SparkSession, base: str) -> DataFrame:
    return Stages(spark, base).totals


def bout_sides_with_profiles(spark: SparkSession, base: str) -> DataFrame:
    s = Stages(spark, base)
    return B.bout_sides_with_profiles(s.totals, s.profiles)


def feature_drop_report(spark: SparkSession, base: str) -> DataFrame:
    s = Stages(spark, base)
    return B.feature_drop_report(s.results, s.totals, s.profiles)


def career_record(spark: SparkSession, base: str) -> DataFrame:
    return FT.career_record(Stages(spark, base).bouts)


def method_record(spark: SparkSession, base: str) -> DataFrame:
    return FT.method_record(Stages(spark, base).bouts)


def career_means(spark: SparkSession, base: str) -> DataFrame:
    return FT.career_means(Stages(spark, base).bouts)


def peak_valley_form(spark: SparkSession, base: str) -> DataFrame:
    return FT.peak_valley_form(Stages(spark, base).bouts)


def opponent_history_gaps(spark: SparkSession, base: str) -> DataFrame:
    return FT.opponent_history_gaps(Stages(spark, base).bouts)


def days_since_last_bout(spark: SparkSession, base: str) -> DataFrame:
    return FT.days_since_last_bout(Stages(spark, base).bouts)


def cumulative_fight_time(spark: SparkSession, base: str) -> DataFrame:
    s = Stages(spark, base)
    return FT.cumulative_fight_time(B.bout_side_totals(s.rounds, s.results, keep_url=True),
                                    s.results)


def referee_finish_rates(spark: SparkSession, base: str) -> DataFrame:
    s = Stages(spark, base)
    raw = s.raw("fight_results")
    return RC.referee_finish_rates(C.results_with_scrape(raw, s.events, every_division=True), raw)


def title_bout_record(spark: SparkSession, base: str) -> DataFrame:
    s = Stages(spark, base)
    return RC.title_bout_record(s.bouts, s.results, s.raw("fight_results"))


def rest_adjusted_form(spark: SparkSession, base: str) -> DataFrame:
    return RC.rest_adjusted_form(Stages(spark, base).bouts)


def hot_fighter_career(spark: SparkSession, base: str) -> DataFrame:
    return FT.hot_fighter_career(Stages(spark, base).bouts)


def build_feature_table(spark: SparkSession, base: str) -> DataFrame:
    return FT.feature_table(Stages(spark, base).bouts)


def matchup_history(spark: SparkSession, base: str) -> DataFrame:
    s = Stages(spark, base)
    return FT.matchup_history(s.requests(), s.bouts)


def as_of_snapshot(spark: SparkSession, base: str) -> DataFrame:
    s = Stages(spark, base)
    return FT.as_of_snapshot(s.fighter_requests(), s.bouts)


def _parsed(spark: SparkSession, base: str) -> DataFrame:
    from ringside.sources import pages as PG

    return PG.parsed_pages(Stages(spark, base).raw("web_pages"))


def extract_event_index(spark: SparkSession, base: str) -> DataFrame:
    from ringside.sources import pages as PG

    return PG.event_index(_parsed(spark, base)).drop("fetched_at")


def extract_event_bouts(spark: SparkSession, base: str) -> DataFrame:
    from ringside.sources import pages as PG

    return PG.event_bouts(_parsed(spark, base)).drop("fetched_at")


def extract_fight_results(spark: SparkSession, base: str) -> DataFrame:
    from ringside.sources import pages as PG

    return PG.fight_results(_parsed(spark, base)).drop("fetched_at")


def extract_round_stats(spark: SparkSession, base: str) -> DataFrame:
    from ringside.sources import pages as PG

    return PG.round_stats(_parsed(spark, base)).drop("fetched_at")


def extract_fighter_index(spark: SparkSession, base: str) -> DataFrame:
    from ringside.sources import pages as PG

    return PG.fighter_index(_parsed(spark, base)).drop("fetched_at")


def extract_fighter_profiles(spark: SparkSession, base: str) -> DataFrame:
    from ringside.sources import pages as PG

    return PG.fighter_profiles(_parsed(spark, base)).drop("fetched_at")


def quarantine_bad_pages(spark: SparkSession, base: str) -> DataFrame:
    from ringside.sources import pages as PG

    return PG.bad_pages(_parsed(spark, base))


def unseen_fighters(spark: SparkSession, base: str) -> DataFrame:
    from ringside.plans import extraction as X

    s = Stages(spark, base)
    return X.unseen_fighters(s.raw("web_pages"), s.raw("fighter_details"))


def unseen_events(spark: SparkSession, base: str) -> DataFrame:
    from ringside.plans import extraction as X
    from ringside.sources import pages as PG

    s = Stages(spark, base)
    pages = s.raw("web_pages")
    return X.unseen_events(PG.event_index(PG.parsed_pages(pages)), s.raw("event_details"), pages)


def refresh_raw_tables(spark: SparkSession, base: str) -> DataFrame:
    """Add what stored pages hold beyond the raw tables; a second run finds nothing new."""
    from ringside.plans import extraction as X

    s = Stages(spark, base)
    return X.refresh(spark, s.raw("web_pages"), {n: s.raw(n) for n in X.RAW_FROM_PAGES})


def scrape_gap_report(spark: SparkSession, base: str) -> DataFrame:
    from ringside.operators.raw_reports import scrape_gaps
    from ringside.plans.extraction import RAW_FROM_PAGES

    s = Stages(spark, base)
    return scrape_gaps({n: s.raw(n) for n in RAW_FROM_PAGES}, s.raw("web_pages"))


def shared_name_report(spark: SparkSession, base: str) -> DataFrame:
    from ringside.operators.raw_reports import shared_names

    s = Stages(spark, base)
    return shared_names(s.raw("fighter_tott"), s.results)


def profile_versions(spark: SparkSession, base: str) -> DataFrame:
    """What was known of each fighter's size, stance and birth date over time."""
    from ringside.operators.profile_versions import profile_versions as versions

    return versions(Stages(spark, base).raw("fighter_tott"))


def common_opponents(spark: SparkSession, base: str) -> DataFrame:
    """Records of both sides of each upcoming matchup against the opponents they share, in every division."""
    from ringside.operators.common_opponents import common_opponents as compare

    s = Stages(spark, base)
    return compare(C.results_with_scrape(s.raw("fight_results"), s.events, every_division=True), s.requests())


def fighter_strength(spark: SparkSession, base: str) -> DataFrame:
    """Strength of all fighters from their decided bouts in every division."""
    from ringside.operators.strength import fighter_strength as rate

    s = Stages(spark, base)
    return rate(C.results_with_scrape(s.raw("fight_results"), s.events, every_division=True))


def backfill_raw_tables(spark: SparkSession, base: str) -> DataFrame:
    from ringside.plans import extraction as X

    return X.backfill(spark, Stages(spark, base).raw("web_pages"))


def _raw_log(stages: Stages, name: str = "raw_log"):
    from ringside.plans import extraction as X

    return X.raw_log(stages.spark, {n: stages.raw(n) for n in X.RAW_FROM_PAGES}, name)


def _stream(stages: Stages, log) -> DataFrame:
    from ringside.sources.raw import table_path
    from ringside.streaming.raw_tables import stream_raw_tables as stream

    # A pattern, since a stream takes a table that is one file only by a pattern.
    return stream(stages.spark, table_path(stages.base, "web_page[s]"), log, f"{log.folder}/_progress")


def stream_raw_tables(spark: SparkSession, base: str) -> DataFrame:
    """Stream the stored pages into all six raw tables; a further run goes on where the last one ended."""
    s = Stages(spark, base)
    return _stream(s, _raw_log(s, "raw_stream"))


def stream_new_fight_results(spark: SparkSession, base: str) -> DataFrame:
    """Stream the stored pages into the raw tables and return the results that they added."""
    from ringside.sources.pages import RESULT_COLUMNS

    s = Stages(spark, base)
    log = _raw_log(s, "raw_stream")
    _stream(s, log)
    return log.added("fight_results").select(*RESULT_COLUMNS)


def features_with_new_pages(spark: SparkSession, base: str) -> DataFrame:
    """Take new pages into the raw tables and bring every fighter's record up to date."""
    from ringside.plans.incremental import record_with_pages

    s = Stages(spark, base)
    return record_with_pages(_raw_log(s), s.raw("web_pages"))


def _store(spark: SparkSession, base: str):
    """The store kept for this folder of raw tables."""
    from ringside.plans.store_build import Store
    from ringside.session import shared_dir

    return Store(Stages(spark, base), f"{shared_dir(spark)}/store/{_folder_key(base)}")


def _name_requests(stages: Stages) -> DataFrame:
    return stages.fighter_requests().select(F.col("fighter").alias("name")).distinct()


def load_store_fighters(spark: SparkSession, base: str) -> DataFrame:
    return _store(spark, base).fighters


def load_store_fighter_stats(spark: SparkSession, base: str) -> DataFrame:
    return _store(spark, base).fighter_stats


def load_store_fights(spark: SparkSession, base: str) -> DataFrame:
    from ringside.operators.store import FIGHT_COLUMNS

    return _store(spark, base).fights.select(*FIGHT_COLUMNS)


def load_store_fight_stats(spark: SparkSession, base: str) -> DataFrame:
    return _store(spark, base).fight_stats


def store_constraint_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the raw tables that a load of an empty store would reject."""
    from ringside.plans.store_build import StoreBuild

    return StoreBuild(Stages(spark, base)).rejects()


def _folder_key(base: str) -> str:
    """A name for what is kept about one folder of raw tables."""
    import hashlib

    return hashlib.sha256(base.rstrip("/").encode()).hexdigest()[:16]


def seed_store(spark: SparkSession, base: str) -> DataFrame:
    """Load the raw tables into the store kept for this folder; a second load changes nothing."""
    from ringside.plans.store_build import seed

    store = _store(spark, base)
    return seed(spark, store.s, store.root)


def update_store(spark: SparkSession, base: str, cut_off: str = "2022-01-01") -> DataFrame:
    """Seed a new store from the rows scraped before ``cut_off``, then load all rows on top of it."""
    from ringside.plans.raw_log import RAW_TABLES
    from ringside.plans.store_build import seed, update
    from ringside.session import new_version_path

    s = Stages(spark, base)
    root = new_version_path(spark, "updated_store")
    early = {name: s.raw(name).where(F.col("scraped_at") < F.lit(cut_off).cast("timestamp")) for name in RAW_TABLES}
    seed(spark, Stages(spark, base, tables=early), root)
    return update(spark, s, root)


def fighter_lookup(spark: SparkSession, base: str) -> DataFrame:
    from ringside.operators import store_queries as SQ

    st = _store(spark, base)
    return SQ.fighter_lookup(_name_requests(st.s), st.fighters)


def fighter_profile_wide(spark: SparkSession, base: str) -> DataFrame:
    from ringside.operators import store_queries as SQ

    st = _store(spark, base)
    return SQ.fighter_profile_wide(st.fighters, st.fighter_stats)


def fighters_by_name(spark: SparkSession, base: str) -> DataFrame:
    from ringside.operators import store_queries as SQ

    st = _store(spark, base)
    return SQ.fighters_by_name(SQ.fighter_profile_wide(st.fighters, st.fighter_stats))


def fighter_fights_before(spark: SparkSession, base: str) -> DataFrame:
    from ringside.operators import store_queries as SQ

    st = _store(spark, base)
    req = st.s.fighter_requests().select(F.col("fighter").alias("name"),
                                         F.col("date").alias("as_of"))
    return SQ.fighter_fights_before(req, st.fighters, st.fights)


def earlier_fight_facts(spark: SparkSession, base: str) -> DataFrame:
    from ringside.operators import store_queries as SQ

    st = _store(spark, base)
    req = st.s.fighter_requests().select(F.col("fighter").alias("name"), F.col("date").alias("as_of"))
    return SQ.earlier_fight_facts(req, st.fighters, st.fights, st.fight_stats)


def fact_averages_before(spark: SparkSession, base: str) -> DataFrame:
    from ringside.operators import store_queries as SQ

    st = _store(spark, base)
    req = st.s.fighter_requests().select("fighter", F.col("date").alias("as_of"))
    return SQ.fact_averages_before(req, st.fighters, st.fight_stats, st.fights)


def long_differentials(spark: SparkSession, base: str) -> DataFrame:
    from ringside.operators import store_queries as SQ

    return SQ.long_differentials(_store(spark, base).fight_stats)


def long_history_summary(spark: SparkSession, base: str) -> DataFrame:
    from ringside.operators import store_queries as SQ

    st = _store(spark, base)
    req = st.s.fighter_requests().select("fighter", F.col("date").alias("as_of"))
    facts = SQ.facts_of_fighters(req, st.fighters, st.fights, st.fight_stats)
    return SQ.long_history_summary(req, st.fighters, SQ.long_differentials(facts), st.fights)


def class_histograms(spark: SparkSession, base: str) -> DataFrame:
    from ringside.operators import store_queries as SQ

    st = _store(spark, base)
    return SQ.class_histograms(st.fight_stats, st.fighter_stats, st.fighters)


def facts_by_weight_class(spark: SparkSession, base: str) -> DataFrame:
    from ringside.operators import store_queries as SQ

    st = _store(spark, base)
    return SQ.facts_by_weight_class(st.fight_stats, st.fighters)


def fight_full_view(spark: SparkSession, base: str) -> DataFrame:
    from ringside.operators import store_queries as SQ

    st = _store(spark, base)
    return SQ.fight_full_view(st.fights, st.fighters, st.fight_stats)


def fights_latest_first(spark: SparkSession, base: str) -> DataFrame:
    from ringside.operators import store_queries as SQ

    st = _store(spark, base)
    return SQ.fights_latest_first(st.fights, st.fighters)


def weight_class_percentiles(spark: SparkSession, base: str) -> DataFrame:
    from ringside.operators import store_queries as SQ
    from ringside.plans.store_build import StoreBuild

    return SQ.weight_class_percentiles(StoreBuild(Stages(spark, base)).profiles_with_class)


def clean_all_tables(spark: SparkSession, base: str) -> DataFrame:
    """Write the four typed tables as a new version; one row per table with its row count."""
    from ringside.plans.cleaning import clean_all

    rows, _ = clean_all(Stages(spark, base))
    return rows


def feature_table_summary(spark: SparkSession, base: str) -> DataFrame:
    from ringside.operators import profile as PR

    s = Stages(spark, base)
    diffs = B.bout_differentials(s.totals, s.profiles)
    return PR.summary(diffs.join(s.totals, ["event", "bout", "fighter"]))


def approx_feature_quantiles(spark: SparkSession, base: str) -> DataFrame:
    from ringside.operators import profile as PR

    s = Stages(spark, base)
    totals = B.bout_side_totals(s.rounds, s.results, keep_url=True)
    return PR.quartiles_by_class(totals.join(s.results.select("url", "weightclass"), "url"))


def odds_flatten(spark: SparkSession, base: str) -> DataFrame:
    from ringside.operators import odds as OD

    return OD.flatten_odds(Stages(spark, base).raw("odds_feed"))


def odds_consensus(spark: SparkSession, base: str) -> DataFrame:
    from ringside.operators import odds as OD

    return OD.odds_consensus(Stages(spark, base).raw("odds_feed"))


def time_split(spark: SparkSession, base: str) -> DataFrame:
    from ringside.operators import model as M

    rows = Stages(spark, base).bouts.select("event", "bout", "fighter", "date")
    return M.time_split(rows)


def train_logistic(spark: SparkSession, base: str) -> DataFrame:
    from ringside.plans import modelling as ML

    return ML.test_scores(Stages(spark, base), "logistic")


def train_random_forest(spark: SparkSession, base: str) -> DataFrame:
    from ringside.plans import modelling as ML

    return ML.test_scores(Stages(spark, base), "forest")


def train_boosted_trees(spark: SparkSession, base: str) -> DataFrame:
    from ringside.plans import modelling as ML

    return ML.test_scores(Stages(spark, base), "boosted")


def holdout_accuracy(spark: SparkSession, base: str) -> DataFrame:
    from ringside.plans import modelling as ML

    return ML.holdout_accuracy(Stages(spark, base), "boosted")


def top_feature_importance(spark: SparkSession, base: str) -> DataFrame:
    from ringside.plans import modelling as ML

    return ML.top_feature_importance(Stages(spark, base))


def score_matchups(spark: SparkSession, base: str) -> DataFrame:
    from ringside.plans import modelling as ML

    s = Stages(spark, base)
    model, meta = ML.trained(s, "boosted")
    return ML.score_matchups(s, model, meta["semantics"])


def score_card_both_ways(spark: SparkSession, base: str) -> DataFrame:
    from ringside.plans import modelling as ML

    s = Stages(spark, base)
    model, meta = ML.trained(s, "boosted")
    return ML.score_card_both_ways(s, model, meta["semantics"])


def expected_value(spark: SparkSession, base: str) -> DataFrame:
    from ringside.operators import odds as OD
    from ringside.plans import modelling as ML

    s = Stages(spark, base)
    model, meta = ML.trained(s, "boosted")
    card = ML.score_card_both_ways(s, model, meta["semantics"])
    return OD.expected_value(card, OD.odds_consensus(s.raw("odds_feed")))


def tune_boosted_trees(spark: SparkSession, base: str) -> DataFrame:
    """The trial table of the seeded search; the best setting is refit and saved."""
    from ringside.plans import modelling as ML

    s = Stages(spark, base)
    trials = ML.tune(s)
    ML.trained(s, "tuned", setting=ML.best_setting(trials))
    return trials


def train_and_predict(spark: SparkSession, base: str) -> DataFrame:
    from ringside.plans import modelling as ML

    rows, _ = ML.train_and_predict(Stages(spark, base))
    return rows


def incremental_feature_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Refresh the stored point-in-time record of this table folder with what is new."""
    from ringside.plans.incremental import refresh_record
    from ringside.session import shared_dir

    rows, _ = refresh_record(spark, f"{shared_dir(spark)}/record_state/{_folder_key(base)}",
                             Stages(spark, base).bouts)
    return rows
