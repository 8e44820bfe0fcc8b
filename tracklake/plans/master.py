"""The master table of tracks: one current row per track, kept up to date by later listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.plans import catalog
from tracklake.session import new_work_dir, read_table

COLUMNS = [
    "track_id", "row_no", "track_name", "artist_name", "album_id", "album_name", "album_release_date",
    "track_popularity", "track_duration_min", "n_listings", "n_changes",
]


def summarise_listings(listings: DataFrame, key: str = "track_id", order: str = "row_no") -> DataFrame:
    """One row per track of a batch: its ``first`` and ``last`` listing, ``n_listings`` and ``n_changes``.

    A change is a listing that differs from the track's listing before it in any
    column but ``order``; null equals null, and text is compared exactly.
    """
    values = F.struct(*[name for name in listings.columns if name != order])
    before = F.lag("listing").over(Window.partitionBy(key).orderBy(order))
    compared = listings.select(key, order, values.alias("listing")).withColumn("before", before)
    changed = F.col("before").isNotNull() & ~F.col("before").eqNullSafe(F.col("listing"))
    return compared.groupBy(key).agg(
        F.min_by("listing", order).alias("first"),
        F.max_by("listing", order).alias("last"),
        F.max(order).alias(order),
        F.count("*").alias("n_listings"),
        F.count_if(changed).alias("n_changes"),
    )


def merged(known: DataFrame, later: DataFrame, key: str = "track_id", order: str = "row_no") -> DataFrame:
    """The stored table with a later batch of listings; both as ``summarise_listings`` gives them."""
    k, n = (lambda name: F.col(f"k.{name}")), (lambda name: F.col(f"n.{name}"))
    joined = known.alias("k").join(later.alias("n"), key, "full")
    turned = (k("last").isNotNull() & n("first").isNotNull() & ~k("last").eqNullSafe(n("first"))).cast("long")
    total = [(F.coalesce(k(name), F.lit(0)) + F.coalesce(n(name), F.lit(0))) for name in ("n_listings", "n_changes")]
    return joined.select(
        key,
        F.coalesce(k("first"), n("first")).alias("first"),
        F.coalesce(n("last"), k("last")).alias("last"),
        F.coalesce(n(order), k(order)).alias(order),
        total[0].alias("n_listings"),
        (total[1] + turned).alias("n_changes"),
    )


def update_master(spark: SparkSession, table: str, listings: DataFrame, path: str) -> None:
    """Bring later listings into the stored table ``database.table``, creating it if absent.

    The new state is written to the new folder ``path``, and the table then reads it
    from there, so queries see all of an update or nothing. Updates must come in the
    order of ``row_no``; how the listings are divided among them makes no difference.
    """
    state = summarise_listings(listings)
    database, _, name = table.rpartition(".")
    exists = spark.catalog.databaseExists(database) and spark.catalog.tableExists(table)
    if exists:
        state = merged(spark.table(table), state)
    state.write.option("compression", "snappy").parquet(path)
    if exists:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    else:
        catalog.register_table(spark, name, path, "parquet", catalog.columns_of(state.schema), [], database)


def current_tracks(spark: SparkSession, table: str) -> DataFrame:
    """One row per track with its latest values and its numbers of listings and changes."""
    flat = spark.table(table)
    inside = {"track_id", "row_no", "n_listings", "n_changes"}
    return flat.select(*(name if name in inside else F.col(f"last.{name}").alias(name) for name in COLUMNS))


def track_master_table(spark: SparkSession, folder: str, database: str = "tracklake_master") -> DataFrame:
    """Load the earlier half of the source rows into the master table, then update it with the later half."""
    source = read_table(spark, folder, "track_source")
    middle = source.agg(F.percentile_approx("row_no", 0.5)).first()[0]
    root = new_work_dir(spark, "master")
    table = f"{database}.tracks_{root.rpartition('-')[2]}"
    cut = F.lit(middle if middle is not None else 0)
    update_master(spark, table, source.where(F.col("row_no") <= cut), f"{root}/loaded")
    update_master(spark, table, source.where(F.col("row_no") > cut), f"{root}/updated")
    return current_tracks(spark, table)
