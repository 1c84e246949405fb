"""Erasing inactive customers changes their names and e-mails only, and survives a stop at any point."""

import glob
import os

import pytest

from tests.compare import assert_same, duck
from vitrine.plans import erasure, erasure_sql
from vitrine.schemas import FEEDS
from vitrine.sources import lake
from vitrine.sources.feeds import feed_path, read_feed


def copied(spark, source, root):
    for resource in ("customers", "orders"):
        lake.write_partitioned(read_feed(spark, source, resource), feed_path(root, resource), ["data_extracao"])
    return feed_path(root, "customers")


def files(path):
    return {f: os.path.getmtime(f) for f in glob.glob(f"{path}/data_extracao=*/*.parquet")}


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_feed_matches_sql_and_a_rerun_writes_nothing(spark, request, scratch, scale):
    folder = request.getfixturevalue(scale)
    path = copied(spark, folder, scratch)
    found = erasure.erase_inactive_customers(spark, scratch)
    assert found.columns == FEEDS["customers"].schema.fieldNames()
    assert_same(found, duck(folder), erasure_sql.ERASED_CUSTOMERS_SQL)
    before = files(path)
    assert_same(erasure.erase_inactive_customers(spark, scratch), duck(folder), erasure_sql.ERASED_CUSTOMERS_SQL)
    assert files(path) == before


def test_only_extractions_with_something_to_erase_are_rewritten(spark, sf0001, scratch):
    path = copied(spark, sf0001, scratch)
    before = files(path)
    # With an early cutoff, the few inactive customers stand in the first extraction only.
    expected = erasure.inactive_ids(read_feed(spark, scratch, "customers"), read_feed(spark, scratch, "orders"),
                                    "2025-01-20 00:00:00", "2026-01-06 00:00:00")
    ids = {r.customer_id for r in expected.collect()}
    dates = {r.data_extracao for r in read_feed(spark, scratch, "customers").collect()
             if r.customer_id in ids or (r.customer_id is None and (r.created_at or "9") < "2025-01-20")}
    erasure.erase_inactive_customers(spark, scratch, cutoff="2025-01-20 00:00:00")
    kept = {f for f, at in files(path).items() if before.get(f) == at}
    assert {f.split("data_extracao=")[1][:10] for f in before if f not in kept} == dates


@pytest.mark.parametrize("stop_at", ["staging", "journal", "replacing"])
def test_a_stop_at_any_point_loses_nothing(spark, sf0001, scratch, monkeypatch, stop_at):
    path = copied(spark, sf0001, scratch)
    whole = read_feed(spark, scratch, "customers").count()
    write, note = lake.write_partitioned, lake._note_swap

    def stopping_write(df, target, cols=None, replace="table"):
        if (replace == "table") == (stop_at == "staging") and stop_at != "journal":
            if replace == "partitions":  # as if the old files were gone and no new ones written yet
                write(df.limit(1), target, cols, replace)
            raise RuntimeError("stopped")
        write(df, target, cols, replace)

    def stopping_note(*args, **kwargs):
        if stop_at == "journal":
            raise RuntimeError("stopped")
        note(*args, **kwargs)

    monkeypatch.setattr(lake, "write_partitioned", stopping_write)
    monkeypatch.setattr(lake, "_note_swap", stopping_note)
    with pytest.raises(RuntimeError):
        erasure.erase_inactive_customers(spark, scratch)
    monkeypatch.undo()
    if stop_at != "replacing":
        assert read_feed(spark, scratch, "customers").count() == whole
    else:
        lake.finish_swaps(spark, path)
    assert_same(erasure.erase_inactive_customers(spark, scratch), duck(sf0001), erasure_sql.ERASED_CUSTOMERS_SQL)
