"""A store in use: later loads keep ids and fights, and loading the same rows again changes nothing."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from ringside.operators import store as S
from ringside.plans import artifacts as A
from ringside.plans.stages import Stages
from ringside.plans.store_build import STORE_TABLES, Store, seed, stored_tables, update
from tests.conftest import rows_of_spark


def test_updates_of_a_store_in_use(spark, small_dir, monkeypatch):
    root = tempfile.mkdtemp(prefix="store-")
    stages = Stages(spark, small_dir)
    early = {n: stages.raw(n).where("scraped_at < '2015-01-01'")
             for n in ("event_details", "fight_results", "fight_stats", "fighter_tott")}
    counts = {r["table"]: r["rows"] for r in seed(spark, Stages(spark, small_dir, tables=early), root).collect()}
    old = stored_tables(spark, root)
    found = {r["table"]: r for r in update(spark, stages, root).collect()}
    for name in STORE_TABLES:
        assert found[name].rows_before == counts[name] > 0 and found[name].added > 0
        assert found[name].rows_after == counts[name] + found[name].added
    assert found["fights"].changed == 0
    new = stored_tables(spark, root)
    ids = ["name", "id"]
    assert old["fighters"].select(*ids).exceptAll(new["fighters"].select(*ids)).isEmpty()
    assert old["fights"].exceptAll(new["fights"]).isEmpty()
    # Fewer rows than before take nothing away.
    again = update(spark, Stages(spark, small_dir, tables=early), root).collect()
    assert all(r.added == 0 and r.rows_before == r.rows_after for r in again)
    update(spark, stages, root)
    assert all(r.added == r.changed == 0 for r in update(spark, stages, root).collect())

    current = A.latest_version(spark, root)

    def stop(*_):
        raise RuntimeError("stopped before the mark")

    monkeypatch.setattr(A, "mark_done", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        seed(spark, stages, root)
    assert A.latest_version(spark, root) == current


def test_tables_are_loaded_once_and_when_raw_files_change(spark, small_dir, tmp_path):
    folder, root = str(tmp_path / "raw"), str(tmp_path / "store")
    names = ["fighter_tott", "event_details", "fight_results", "fight_stats"]
    for name in names:
        spark.read.parquet(f"{small_dir}/{name}.parquet").where("scraped_at < '2015-01-01'").write.parquet(f"{folder}/{name}.parquet")
    known = Store(Stages(spark, folder), root).fighters.count()
    assert set(stored_tables(spark, root)) == {"fighters"}
    facts = Store(Stages(spark, folder), root).fight_stats.count()
    assert facts > 0 and set(stored_tables(spark, root)) == {"fighters", "fights", "fight_stats"}
    version = A.latest_version(spark, root)
    store = Store(Stages(spark, folder), root)
    assert (store.fighters.count(), store.fight_stats.count()) == (known, facts)
    assert A.latest_version(spark, root) == version

    spark.read.parquet(f"{small_dir}/fighter_tott.parquet").where("scraped_at >= '2015-01-01'").write.mode(
        "append").parquet(f"{folder}/fighter_tott.parquet")
    later = Store(Stages(spark, folder), root)
    assert later.fighters.count() > known and A.latest_version(spark, root) != version
    requests = later.fighters.orderBy("name").limit(3).select("name")
    found = later.sql("select f.name, s.value from {asked} join {fighters} f using (name) join {fighter_stats} s "
                      "on s.fighter_id = f.id where s.property = :property and s.type = 'total'",
                      {"property": "reach"}, asked=requests)
    assert sorted(r.name for r in found.collect()) == sorted(r.name for r in requests.collect())


def test_changes_between_versions(spark):
    kind = "k int, m string, v double, t string"
    before = spark.createDataFrame([(1, None, 1.0, "a"), (2, "x", 2.0, "a"), (3, "x", None, "a"), (4, "x", 0.0, "a")], kind)
    after = spark.createDataFrame([(1, None, 1.0 + 1e-12, "a"), (2, "x", 2.001, "a"), (3, "x", None, "b"),
                                   (4, "x", 0.0, "a"), (5, None, None, None)], kind)
    assert rows_of_spark(S.changes(before, after, ["k", "m"])) == [(4, 1, 2, 5)]


def test_a_new_name_never_takes_a_stored_id(spark):
    both = spark.createDataFrame([(7, "Stored"), (7, "New"), (8, "Other")], "id long, name string")
    stored = both.where(F.col("name") == "Stored")
    assert {r.name for r in S.without_collisions(both, stored).collect()} == {"Stored", "Other"}
