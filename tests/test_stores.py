from datetime import datetime

import pytest

from tests.support import (
    get_query_plan,
    read_text,
    row,
    collect_tuples,
    write_parquet,
    write_text,
)
from threadmill.plans.stores import reputations
from threadmill.schemas import STORE_ENTRIES_SCHEMA, USERS
from threadmill.sources.redis_store import RedisStore
from threadmill.sources.stores import Location, TableStore, get_hash_locations


@pytest.fixture
def users(spark):
    rows = [
        (3, 7, 30, datetime(2013, 2, 1)),
        (1, 7, 10, datetime(2011, 2, 9)),
        (2, 7, 20, datetime(2012, 12, 1)),
    ]
    rows += [
        (4, 8, 40, None),
        (5, 8, None, datetime(2012, 12, 1)),
        (6, None, 1, datetime(2012, 12, 1)),
    ]
    return spark.createDataFrame(
        rows, "line_no long, id long, reputation long, last_access_date timestamp_ntz"
    )


@pytest.fixture(params=["table", "redis"])
def store(request, spark, out):
    return (
        TableStore(spark, out)
        if request.param == "table"
        else RedisStore(spark, "tests.fake_redis:FolderClient")
    )


def make_host_paths(base_dir, running) -> list[str]:
    for index in running:
        (base_dir / str(index)).mkdir()
    return [str(base_dir / str(index)) for index in range(6)]


def test_write_routes_latest_value_by_key_hash_and_is_idempotent(
    users, store, tmp_path
):
    hosts = make_host_paths(tmp_path, range(6))
    for _ in range(2):
        reputations.write_reputations(users, store, hosts, "karma")
    # The key "7" hashes to 31 + 55 = 86, and 86 % 6 = 2.
    expected = [(hosts[2], "karma", "7", "30"), (hosts[3], "karma", "8", "40")]
    assert collect_tuples(store.read(get_hash_locations(hosts, "karma"))) == expected


def test_read_months_only_queries_hosts_for_requested_months(users, store, tmp_path):
    hosts = make_host_paths(tmp_path, running=[0, 5])
    reputations.write_by_month(users, store, hosts)
    assert collect_tuples(reputations.read_months(store, hosts, "JAN,FEB,DEC,FEB")) == [
        (2, "7", "30"),
        (12, "7", "20"),
    ]


def test_table_store_prunes_partitions_by_host_and_hash(spark, users, out):
    store = TableStore(spark, out)
    for hash_name in ("a", "b"):
        reputations.write_reputations(users, store, "x,y", hash_name)
    filters = [
        line
        for line in get_query_plan(store.read([Location("x", "a")])).splitlines()
        if "PartitionFilters" in line
    ]
    assert len(filters) == 2 and all(
        "= x" in line and "= a" in line for line in filters
    )


@pytest.mark.parametrize(
    "hosts, name", [("", "a"), (None, "a"), ("x,,y", "a"), ("x", ""), ("x", None)]
)
def test_rejects_missing_host_or_hash_name(hosts, name):
    with pytest.raises(ValueError):
        get_hash_locations(hosts, name)


def test_sync_reconciles_hash_and_is_idempotent(
    spark, store, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(reputations, "_open", lambda *_: store)
    hosts = make_host_paths(tmp_path, range(6))
    initial_rows = [
        (2, "karma", "7", "30"),
        (0, "karma", "7", "30"),
        (3, "karma", "8", "4 "),
        (1, "karma", "6", "1"),
    ]
    initial_rows = [
        (hosts[host_index], *entry)
        for host_index, *entry in [*initial_rows, (0, "other", "7", "1")]
    ]
    store.write(spark.createDataFrame(initial_rows, STORE_ENTRIES_SCHEMA).coalesce(1))
    user_rows = [
        dict(id=6),
        dict(id=7, reputation=30),
        dict(id=8, reputation=4),
        dict(id=9, reputation=-5),
    ]
    job_args = (
        write_parquet(tmp_path / "users.parquet", USERS.ddl, user_rows),
        ",".join(hosts),
        "karma",
    )
    report = reputations.store_sync_reputation_job(
        spark, *job_args, str(tmp_path / "changes")
    )
    assert report == dict(inserted=1, deleted=2, updated=1, unchanged=1)
    changes_df = spark.read.parquet(str(tmp_path / "changes")).select(
        "entry_key", "outcome"
    )
    assert collect_tuples(changes_df) == [
        ("6", "deleted"),
        ("7", "deleted"),
        ("8", "updated"),
        ("9", "inserted"),
    ]
    rerun_report = reputations.store_sync_reputation_job(
        spark, *job_args, str(tmp_path / "again")
    )
    assert rerun_report == dict(inserted=0, deleted=0, updated=0, unchanged=3)
    assert (
        collect_tuples(store.read([Location(hosts[0], "other")])) == initial_rows[-1:]
    )


def test_sync_retry_after_partial_repair_preserves_all_changes(
    spark, tmp_path, out, monkeypatch
):
    def repair_one_key_then_fail(store, hash_name, changes):
        monkeypatch.undo()
        reputations.repair(store, hash_name, changes.filter("entry_key = '7'"))
        raise ConnectionError

    users_path = write_parquet(
        tmp_path / "users",
        USERS.ddl,
        [dict(id=7, reputation=30), dict(id=8, reputation=4)],
    )
    job_args = spark, users_path, "a,b", "karma", out, str(tmp_path / "store")
    monkeypatch.setattr(reputations, "repair", repair_one_key_then_fail)
    with pytest.raises(ConnectionError):
        reputations.store_sync_reputation_job(*job_args)
    assert reputations.store_sync_reputation_job(*job_args) == dict(
        inserted=1, deleted=0, updated=0, unchanged=1
    )
    assert collect_tuples(spark.read.parquet(out).select("entry_key", "outcome")) == [
        ("7", "inserted"),
        ("8", "inserted"),
    ]


def test_jobs_populate_and_export_store(spark, store, tmp_path, out, monkeypatch):
    monkeypatch.setattr(reputations, "RedisStore", lambda _: store)
    hosts = ",".join(make_host_paths(tmp_path, range(6)))
    store_dir = out if isinstance(store, TableStore) else None
    lines = [
        row(Id=7, Reputation=30, LastAccessDate="2013-03-01T00:00:00.000"),
        row(Id=8, Reputation=4),
        "<row",
    ]
    dump_dir = write_text(tmp_path / "users" / "0.xml", lines)
    counts = {"users_read": 2, "users_malformed": 1, "users_framing": 0}
    assert (
        reputations.store_write_reputation_job(
            spark, dump_dir, hosts, "karma", store_dir
        )
        == counts
    )
    assert reputations.store_write_by_month_job(
        spark, dump_dir, hosts, store_dir
    ) == counts | {"bad_dates": 1}
    assert reputations.store_read_hash_job(
        spark, hosts, "karma", str(tmp_path / "hash"), store_dir
    ) == {"written": 2}
    assert reputations.store_read_months_job(
        spark, "MAR", str(tmp_path / "months"), hosts, store_dir
    ) == {"written": 1}
    assert sorted(read_text(tmp_path / "hash")) == ["7\t30", "8\t4"]
    assert read_text(tmp_path / "months") == ["3\t7\t30"]
