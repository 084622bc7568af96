"""Import of CSV files: text to the letter, records with a wrong number of fields apart."""

from __future__ import annotations

import tempfile
from pathlib import Path

from ringside.plans.csv_import import column_report, read_csv_records
from tests.conftest import rows_of_spark


def test_records_to_the_letter(spark):
    # Made-up records.
    folder = Path(tempfile.mkdtemp(prefix="csv-"))
    (folder / "a.csv").write_bytes(
        'EVENT,BOUT,URL\n One ,"A, ""X"" vs. B\r\n ",u1\nNA,--,\nshort,1\nlong,1,2,3\n,,\n'.encode())
    (folder / "b.csv").write_bytes(b'EVENT,BOUT,URL\n"5\' 11""",\\,"u,2"\n"",\t,u3')
    records = read_csv_records(spark, str(folder), "fight_details").cache()
    good = records.where("_record is null").drop("_record")
    assert set(map(tuple, good.collect())) == {
        (" One ", 'A, "X" vs. B\r\n ', "u1"), ("NA", "--", None), (None, None, None),
        ("5' 11\"", "\\", "u,2"), (None, "\t", "u3")}
    bad = records.where("_record is not null").select("_record")
    assert sorted(r[0].strip() for r in bad.collect()) == ["long,1,2,3", "short,1"]
    assert rows_of_spark(column_report(good, "t", bad)) == [
        ("t", "bout", 5, 2, 4, 4, 19), ("t", "event", 5, 2, 3, 3, 13), ("t", "url", 5, 2, 3, 3, 7)]
    assert rows_of_spark(column_report(good.limit(0), "t", bad.limit(0)))[0] == ("t", "bout", 0, 0, 0, 0, 0)
