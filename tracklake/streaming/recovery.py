"""Second delivery of diverted records, once the producer has sent corrected bodies.

A ledger beside the error folder lists the records that were recovered. They count
as delivered from then on, and the error folder's content is what the ledger does
not list. As in ordinary delivery, a run is first staged, then decided, then moved,
so its lines and their ledger entries appear together, exactly once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators import delivery
from tracklake.sources.store import Store
from tracklake.streaming import deliver

KEY = ["shard_id", "seq_no"]
OUTCOME = "shard_id string, seq_no bigint, first_error string, year string, month string, line string, error_type string"


def _ledger(folders: deliver.LakeFolders) -> str:
    return f"{folders.root}/recovered"


def read_ledger(spark: SparkSession, folders: deliver.LakeFolders) -> DataFrame:
    """Recovered records with the lines that were delivered for them."""
    return spark.read.schema(OUTCOME).parquet(_ledger(folders))


def read_failing(spark: SparkSession, folders: deliver.LakeFolders) -> DataFrame:
    """The diverted records that were not recovered yet, one row per record."""
    errors = deliver.read_errors(spark, folders.errors).dropDuplicates(KEY)
    return errors.join(read_ledger(spark, folders), KEY, "left_anti")


def recover_diverted(
    spark: SparkSession,
    folders: deliver.LakeFolders,
    fixes: DataFrame,
    route: delivery.Route = delivery.route_by_release_date,
) -> DataFrame:
    """Deliver the diverted records that decode now, and return the state of every diverted record.

    ``fixes`` (``shard_id``, ``seq_no``, ``fixed_at``, ``data``) holds corrected bodies. A record's
    latest one counts; a record without any is tried again as it is. Returns a row per
    record: ``first_error``, and either ``year``, ``month`` and ``line`` or the ``error_type`` found
    now. A second run delivers nothing twice.
    """
    store = Store(spark, folders.root)
    decided = f"{folders.staging}/recovery"
    for folder in (folders.raw, folders.errors, _ledger(folders)):
        store.make_folder(folder)
    if store.exists(decided):  # a run was cut off while its files moved
        _hand_over(store, decided, folders)

    latest = fixes.groupBy(*KEY).agg(F.max_by("data", "fixed_at").alias("fixed"))
    tried = read_failing(spark, folders).join(latest, KEY, "left").select(
        *KEY, "partition_key", "arrival_ts", F.col("error_type").alias("first_error"), F.coalesce("fixed", "data").alias("data")
    )
    part = deliver.LakeFolders(f"{folders.staging}/{uuid.uuid4().hex}")
    columns = [name.split()[0] for name in OUTCOME.split(", ")]
    outcomes = f"{folders.staging}/outcomes-{uuid.uuid4().hex}"
    delivery.classify(tried, route).select(columns).write.parquet(outcomes)
    found = spark.read.schema(OUTCOME).parquet(outcomes)
    recovered = found.where("error_type is null")
    recovered.write.parquet(_ledger(part))
    deliver.write_lines(recovered, part.raw)
    store.move(part.root, decided)
    _hand_over(store, decided, folders)
    return read_ledger(spark, folders).unionByName(found.where("error_type is not null"))


def _hand_over(store: Store, decided: str, folders: deliver.LakeFolders) -> None:
    store.move_data_files(decided, folders.root)
    store.move(decided, f"{folders.staging}/done-{uuid.uuid4().hex}")


def recovery_report(outcomes: DataFrame) -> DataFrame:
    """Records and recovered records by the error that first diverted them."""
    return outcomes.groupBy("first_error").agg(
        F.count("*").alias("n_records"), F.count_if(F.col("error_type").isNull()).alias("n_recovered")
    )
