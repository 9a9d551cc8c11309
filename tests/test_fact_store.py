"""The clean daily fact through late, corrected and repeated deliveries. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from contentscope.operators.deliveries import checked_daily
from contentscope.operators.fact_store import FactStore, month_states
from contentscope.operators.warehouse import DAILY_COLUMNS
from contentscope.sources.sinks import write_folders
from contentscope.sources.warehouse import read_daily
from pyspark.sql import functions as F

from table_checks import data_root

Y = dt.date


@pytest.fixture(scope="module")
def deliveries(spark):
    columns = read_daily(spark, data_root("sf0.001")).schema
    blank = dict.fromkeys(columns.names)

    def rows(*days):
        return spark.createDataFrame([blank | {"report_date": d, "client_hash_id": "c", "content_hash_id": page, "gsc_impressions": n,
                                               "gsc_clicks": 0, "month": "wrong"} for d, page, n in days], columns)

    return [rows((Y(2026, 1, 5), "p", 10), (Y(2026, 2, 5), "p", 20), (Y(2026, 2, 27), "p", 30), (Y(2026, 3, 1), "p", 40)),
            rows((Y(2026, 1, 5), "p", 11), (Y(2026, 3, 9), "q", 50)),  # restates January's only row and makes old rows final
            rows((Y(2026, 1, 5), "p", 11), (Y(2026, 3, 9), "q", 50)),
            rows()]


def files(path):
    return {os.path.join(folder, f) for folder, _, names in os.walk(path) for f in names}


def test_deliveries_change_only_their_months(spark, deliveries, tmp_path):
    clients = spark.createDataFrame([("c", Y(2025, 1, 1))], "client_hash_id string, gsc_data_start date")
    store, so_far, kept = FactStore(spark, str(tmp_path / "fact"), deliveries[0].schema), None, set()
    for number, rows in enumerate(deliveries, 1):
        so_far = rows if so_far is None else so_far.unionByName(rows)
        store.take(rows, clients, number)
        latest = so_far.agg(F.max("report_date")).first()[0]
        expected = checked_daily(so_far, clients, latest)
        for found, wanted in ((store.clean(number), expected.where("size(reasons) = 0").select(*DAILY_COLUMNS)),
                              (store.aside(number), expected.where("size(reasons) > 0"))):
            assert sorted(map(str, found.collect())) == sorted(map(str, wanted.select(found.columns).collect()))
        assert kept <= files(tmp_path / "fact" / "clean")  # nothing is removed or written again
        kept = files(tmp_path / "fact" / "clean")
    changed = {(r["delivery"], r["month"]): (r["clean_rows"], r["rewritten"]) for r in store.log(4).collect()}
    assert changed[1, "2026-01"] == (1, True) and changed[1, "2026-02"] == (1, True)
    assert changed[2, "2026-01"] == (0, True) and changed[2, "2026-02"] == (2, True)
    assert not any(rewritten for (delivery, _), (_, rewritten) in changed.items() if delivery > 2)
    assert {month for delivery, month in changed if delivery == 4} == {"2026-01", "2026-02", "2026-03"}


def test_only_rows_with_repeated_keys_are_shuffled(spark, deliveries, monkeypatch, capsys):
    clients = spark.createDataFrame([("c", Y(2025, 1, 1))], "client_hash_id string, gsc_data_start date")
    rows = deliveries[0].unionByName(deliveries[1]).unionByName(deliveries[1])
    found = checked_daily(rows, clients, Y(2026, 3, 9))
    found.explain()
    assert re.search(r"BroadcastHashJoin .*LeftAnti", capsys.readouterr().out)
    restated = [r["gsc_impressions"] for r in found.where(F.array_contains("reasons", "restated")).collect()]
    assert sorted(restated) == [10, 11] and found.count() == 6
    monkeypatch.setattr("contentscope.operators.deliveries.SENT_KEYS", 0)
    assert sorted(map(str, checked_daily(rows, clients, Y(2026, 3, 9)).collect())) == sorted(map(str, found.collect()))


def test_deliveries_are_written_as_they_come(spark, deliveries, tmp_path, monkeypatch):
    clients = spark.createDataFrame([("c", Y(2025, 1, 1))], "client_hash_id string, gsc_data_start date")
    written = []
    monkeypatch.setattr("contentscope.operators.fact_store.write_folders",
                        lambda rows, path, **options: (written.append(path), write_folders(rows, path, **options)))
    FactStore(spark, str(tmp_path), deliveries[0].schema).take(deliveries[0], clients, 1)
    assert written == [f"{tmp_path}/{kind}/1" for kind in ("delivered", "clean", "aside")]


def test_repeated_rows_are_compared_once_for_each_delivery(spark, deliveries, tmp_path, monkeypatch, capsys):
    clients = spark.createDataFrame([("c", Y(2025, 1, 1))], "client_hash_id string, gsc_data_start date")
    checked = []
    monkeypatch.setattr("contentscope.operators.fact_store.month_states", lambda rows: checked.append(rows) or month_states(rows))
    store = FactStore(spark, str(tmp_path / "fact"), deliveries[0].schema)
    for number in (1, 2):
        store.take(deliveries[number], clients, number)
        capsys.readouterr()
        checked[-1].explain()
        assert "Window" not in capsys.readouterr().out  # versions are counted there
    assert {(r["month"], r["clean_rows"], r["rewritten"]) for r in store.log(2).where("delivery = 2").collect()} == {
        ("2026-01", 1, False), ("2026-03", 0, False)}


def test_repeated_rows_are_shuffled_once(spark, deliveries, capsys):
    clients = spark.createDataFrame([("c", Y(2025, 1, 1))], "client_hash_id string, gsc_data_start date")
    found = checked_daily(deliveries[1].unionByName(deliveries[2]), clients, Y(2026, 3, 9))
    capsys.readouterr()
    found.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(report_date") == 1
    assert found.count() == 2


def test_rows_without_a_date_are_refused(spark, deliveries, tmp_path):
    clients = spark.createDataFrame([("c", Y(2025, 1, 1))], "client_hash_id string, gsc_data_start date")
    undated = deliveries[0].withColumn("report_date", F.lit(None).cast("date"))
    store = FactStore(spark, str(tmp_path / "fact"), undated.schema)
    with pytest.raises(TypeError):
        store.take(deliveries[0].unionByName(undated), clients, 1)
    assert not (tmp_path / "fact" / "log").exists()
