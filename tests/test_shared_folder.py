"""The shared folder and the keys of written artifacts."""

from __future__ import annotations

from ringside.plans.artifacts import input_key
from ringside.session import shared_dir


def test_shared_folder_is_the_same_on_every_call(spark):
    assert shared_dir(spark) == shared_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_a_replaced_file_and_a_changed_setting_give_new_keys(spark, tmp_path):
    path = str(tmp_path / "table.csv")
    keys = set()
    for text, deny in (("a\n1\n", []), ("a\n1\n2\n", []), ("a\n1\n2\n", ["x"])):
        (tmp_path / "table.csv").write_text(text)
        keys.add(input_key([spark.read.csv(path)], {"deny": deny}))
    assert len(keys) == 3 and input_key([spark.read.csv(path)], {"deny": ["x"]}) in keys
