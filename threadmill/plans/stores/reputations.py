"""Read and write reputations in a key-value store, as one hash sharded across all hosts or one hash per month.

Only the latest value of each entry is written, so writes are idempotent and independent of task
order. Jobs use Redis hosts unless ``store_folder`` points to a Parquet-backed store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, element_at, lit, max_by, when

from threadmill.functions import all_not_null
from threadmill.functions.text import escape_field
from threadmill.functions.times import MONTH_NAMES, parse_month_numbers
from threadmill.plans import batch_job
from threadmill.runtime.counters import Counters, Report
from threadmill.runtime.files import exists, rename
from threadmill.runtime.workspace import materialize, new_scratch_path
from threadmill.schemas import USERS
from threadmill.sources.dumps import Dump, read_entity
from threadmill.sources.redis_store import RedisStore
from threadmill.sources.sinks import write_tsv
from threadmill.sources.stores import (
    Location,
    Store,
    TableStore,
    get_hash_locations,
    parse_hosts,
    route_entries,
)
from threadmill.sources.tables import read_table

SITE_HOSTS = ",".join(f"kv{number}.example" for number in range(6))
REPUTATION_HASH = "reputation"
SYNC_OUTCOMES = INSERTED, DELETED, UPDATED, UNCHANGED = (
    "inserted",
    "deleted",
    "updated",
    "unchanged",
)


def get_month_locations(hosts: str | Sequence[str]) -> list[Location]:
    """Return each month's host and hash, January first. Months are range-partitioned: two per host on six hosts."""
    hosts = parse_hosts(hosts)
    return [
        Location(hosts[i * len(hosts) // len(MONTH_NAMES)], name)
        for i, name in enumerate(MONTH_NAMES)
    ]


def _get_latest_reputations(users: DataFrame, *group_cols: Column) -> DataFrame:
    valid_users = users.filter(all_not_null("id", "reputation"))
    latest = valid_users.groupBy("id", *group_cols).agg(
        max_by("reputation", "line_no").cast("string").alias("entry_value")
    )
    return latest.withColumn("entry_key", col("id").cast("string"))


def write_reputations(
    users: DataFrame, store: Store, hosts: str | Sequence[str], hash_name: str
) -> None:
    """Upsert each user's reputation into the given hash, sharded across the hosts by user id."""
    store.write(route_entries(_get_latest_reputations(users), hosts, hash_name))


def diff_reputations(
    users: DataFrame, store: Store, hosts: str | Sequence[str], hash_name: str
) -> DataFrame:
    """Compare the hash with its expected state, returning ``old_value``, ``new_value`` and ``outcome`` per entry.

    The expected state is exactly one entry per user with a reputation, on the host that the id routes to.
    """
    valid_users = users.filter(all_not_null("reputation"))
    entries = valid_users.selectExpr(
        "string(id) as entry_key", "string(reputation) as entry_value"
    )
    expected = route_entries(entries, hosts, hash_name).selectExpr(
        "host", "entry_key", "entry_value as new_value"
    )
    actual = store.read(get_hash_locations(hosts, hash_name)).selectExpr(
        "host", "entry_key", "entry_value as old_value"
    )
    old, new = col("old_value"), col("new_value")
    outcome = (
        when(old.isNull(), INSERTED)
        .when(new.isNull(), DELETED)
        .when(old != new, UPDATED)
        .otherwise(UNCHANGED)
    )
    return actual.join(expected, ["host", "entry_key"], "full").withColumn(
        "outcome", outcome
    )


def repair(store: Store, hash_name: str, materialized_diff: DataFrame) -> None:
    """Apply a diff to the store. It must be materialized, since recomputing it would read the repaired entries."""
    changes = materialized_diff.filter(col("outcome") != UNCHANGED).withColumn(
        "hash_name", lit(hash_name)
    )
    store.write(
        changes.selectExpr("host", "hash_name", "entry_key", "new_value as entry_value")
    )


def write_by_month(users: DataFrame, store: Store, hosts: str | Sequence[str]) -> None:
    """Upsert each user's reputation into the hash for their last access month, ignoring the year."""
    valid_users = users.filter(all_not_null("last_access_date"))
    entries = _get_latest_reputations(
        valid_users, F.month("last_access_date").alias("month")
    )
    location_fields = zip(Location._fields, zip(*get_month_locations(hosts)))
    location_cols = (
        element_at(lit(list(values)), col("month")).alias(name)
        for name, values in location_fields
    )
    store.write(entries.select(*location_cols, "entry_key", "entry_value"))


def read_months(
    store: Store, hosts: str | Sequence[str], months: str | Sequence[str]
) -> DataFrame:
    """Read the entries for the given months, querying only the host assigned to each month."""
    locations = get_month_locations(hosts)
    entries = store.read(
        [locations[month - 1] for month in parse_month_numbers(months)]
    )
    month = array_position(lit(list(MONTH_NAMES)), col("hash_name")).cast("int")
    return entries.select(month.alias("access_month"), "entry_key", "entry_value")


def _build_site_store(spark: SparkSession, tables: str) -> Store:
    """Build a table-backed store from a snapshot of the hosts' contents. Writes go to a separate scratch directory."""
    return TableStore(
        spark,
        new_scratch_path(spark, "store"),
        read_table(spark, tables, "store_entries"),
    )


def store_read_hash(spark: SparkSession, tables: str) -> DataFrame:
    """Read the reputation hash from all hosts. A key stored on two hosts yields two rows."""
    return (
        _build_site_store(spark, tables)
        .read(get_hash_locations(SITE_HOSTS, REPUTATION_HASH))
        .drop("hash_name")
    )


def store_read_months(
    spark: SparkSession, tables: str, months: str = "MAR,APR,NOV,APR"
) -> DataFrame:
    """Read reputations for the given months without querying other hosts. Duplicate months are read once."""
    return read_months(_build_site_store(spark, tables), SITE_HOSTS, months)


def store_write_reputation(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the dump's reputations into the reputation hash, and return the updated hash."""
    store = _build_site_store(spark, tables)
    write_reputations(
        Dump.from_table(spark, tables, "user_dump").records,
        store,
        SITE_HOSTS,
        REPUTATION_HASH,
    )
    return store.read(get_hash_locations(SITE_HOSTS, REPUTATION_HASH)).drop("hash_name")


def store_write_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the dump's reputations by month, and return the updated monthly hashes from all hosts."""
    store = _build_site_store(spark, tables)
    write_by_month(
        Dump.from_table(spark, tables, "user_dump").records, store, SITE_HOSTS
    )
    return store.read(
        [
            location
            for name in MONTH_NAMES
            for location in get_hash_locations(SITE_HOSTS, name)
        ]
    )


def store_sync_reputation(spark: SparkSession, tables: str) -> DataFrame:
    """Sync the reputation hash with the user table, and return the outcome for each entry."""
    store = _build_site_store(spark, tables)
    diff = materialize(
        diff_reputations(
            read_table(spark, tables, "site_users"), store, SITE_HOSTS, REPUTATION_HASH
        )
    )
    repair(store, REPUTATION_HASH, diff)
    return diff


def _open(spark: SparkSession, store_folder: str | None) -> Store:
    return (
        RedisStore(spark) if store_folder is None else TableStore(spark, store_folder)
    )


def _export_entries(entries: DataFrame, output: str) -> Report:
    counters = Counters()
    escaped = entries.withColumns(
        {name: escape_field(name) for name in ("entry_key", "entry_value")}
    )
    write_tsv(counters.watch_all(escaped), output)
    return counters.report()


@batch_job
def store_read_hash_job(
    spark: SparkSession,
    hosts: str,
    hash_name: str,
    output: str,
    store_folder: str | None = None,
) -> Report:
    """Export one hash from a comma-separated list of hosts as TSV rows of key and value."""
    entries = _open(spark, store_folder).read(get_hash_locations(hosts, hash_name))
    return _export_entries(entries.select("entry_key", "entry_value"), output)


@batch_job
def store_read_months_job(
    spark: SparkSession,
    months: str,
    output: str,
    hosts: str = SITE_HOSTS,
    store_folder: str | None = None,
) -> Report:
    """Export months such as ``MAR,APR`` as TSV rows of month, key and value, querying only their hosts."""
    return _export_entries(
        read_months(_open(spark, store_folder), hosts, months), output
    )


@batch_job
def store_write_reputation_job(
    spark: SparkSession,
    users: str,
    hosts: str,
    hash_name: str,
    store_folder: str | None = None,
) -> Report:
    """Upsert the reputations from a user dump into a hash sharded across the hosts."""
    counters = Counters()
    records = Dump.from_files(spark, users, USERS, counters, numbered=True).records
    write_reputations(records, _open(spark, store_folder), hosts, hash_name)
    return counters.report()


@batch_job
def store_sync_reputation_job(
    spark: SparkSession,
    users: str,
    hosts: str,
    hash_name: str,
    output: str,
    store_folder: str | None = None,
) -> Report:
    """Repair missing, stale, misrouted and orphaned entries in a hash, and write the changes as a table.

    Changes go to a write-ahead log at ``<output>.pending`` before they are applied. A rerun after an interruption
    appends to that log, so the output contains every change even though the rerun detects only the remaining ones.
    """
    counters = Counters()
    store = _open(spark, store_folder)
    diff = diff_reputations(read_entity(spark, users, USERS), store, hosts, hash_name)
    changes = materialize(
        counters.watch_values(diff, "outcome", SYNC_OUTCOMES).filter(
            col("outcome") != UNCHANGED
        )
    )
    report = counters.report()
    pending_path = f"{output.rstrip('/')}.pending"
    unlogged_changes = changes
    if exists(spark, pending_path):
        unlogged_changes = changes.subtract(
            spark.read.schema(changes.schema).parquet(pending_path)
        )
    unlogged_changes.write.mode("append").parquet(pending_path)
    repair(store, hash_name, changes)
    rename(spark, pending_path, output)
    return report


@batch_job
def store_write_by_month_job(
    spark: SparkSession,
    users: str,
    hosts: str = SITE_HOSTS,
    store_folder: str | None = None,
) -> Report:
    """Upsert the reputations from a user dump into the hash for each user's last access month."""
    counters = Counters()
    records = Dump.from_files(spark, users, USERS, counters, numbered=True).records
    records = counters.watch(records, {"bad_dates": col("last_access_date").isNull()})
    write_by_month(records, _open(spark, store_folder), hosts)
    return counters.report()
