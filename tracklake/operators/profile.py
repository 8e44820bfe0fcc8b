"""Partition-key profiling of the source tracks.

Before choosing how to route and partition the lake, the source is profiled
on three candidate keys: the artist, the release year and the release
year-month, plus the number of distinct artists. All three counts come from
one scan and one shuffle: each row is unpivoted into up to three
``(section, key)`` pairs that are counted together, with map-side partial
aggregation, so even a key holding a third of the rows is combined before
the shuffle.

Artists are compared exactly (case, white space and Unicode form matter);
empty and null artists are skipped. Only dates of at least seven characters
count toward the year and year-month keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake.functions import dates

SECTIONS = ["distinct_artists", "artist", "year", "year_month"]

# Characters that are safe in a folder name; any other character makes a key unsafe.
UNSAFE_KEY_CHARS = r"[^A-Za-z0-9 _-]"


def artist_key(col: str = "artist_name"):
    return F.when(F.length(F.col(col)) > 0, F.col(col))


def key_counts(source: DataFrame) -> DataFrame:
    """Counts per (section, key) for the artist, year and year_month sections."""
    d = F.col("album_release_date")
    keyed = source.select(
        F.inline(
            F.array(
                F.struct(F.lit("artist").alias("section"), artist_key().alias("key")),
                F.struct(F.lit("year").alias("section"), dates.profile_year(d).alias("key")),
                F.struct(
                    F.lit("year_month").alias("section"), dates.profile_year_month(d).alias("key")
                ),
            )
        )
    )
    return keyed.where(F.col("key").isNotNull()).groupBy("section", "key").agg(
        F.count(F.lit(1)).alias("n")
    )


def profile_keys(source: DataFrame) -> DataFrame:
    """The full profile: one ``distinct_artists`` row (key null), then the key counts."""
    counts = key_counts(source)
    # Counted over the same aggregate without a filter in between, so Spark
    # reuses the aggregate's shuffle instead of scanning the source twice.
    distinct = counts.agg(
        F.lit("distinct_artists").alias("section"),
        F.lit(None).cast("string").alias("key"),
        F.count_if((F.col("section") == "artist") & (F.col("n") > 0)).alias("n"),
    )
    return distinct.unionByName(counts)


def distinct_artists(source: DataFrame) -> DataFrame:
    """Exact number of distinct non-empty artist names."""
    return source.agg(F.count_distinct(artist_key()).alias("n"))


def tracks_by_artist(source: DataFrame) -> DataFrame:
    return (
        source.where(F.length("artist_name") > 0)
        .groupBy("artist_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def tracks_by_year(source: DataFrame) -> DataFrame:
    year = dates.profile_year("album_release_date")
    return (
        source.select(year.alias("year"))
        .where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def tracks_by_year_month(source: DataFrame) -> DataFrame:
    ym = dates.profile_year_month("album_release_date")
    return (
        source.select(ym.alias("year_month"))
        .where(F.col("year_month").isNotNull())
        .groupBy("year_month")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def number_lines(sorted_rows: DataFrame, order_cols: list[str]) -> DataFrame:
    """Add ``line_no`` 1..N following a global order, without a single-task window.

    Rows are range-partitioned by the order; each partition numbers its own
    rows, and a partition's offset is the number of rows in the partitions
    before it (one small row per partition). Range bounds are sampled anew
    whenever a plan runs, so the partitioned rows are checkpointed: numbers
    and offsets then refer to the same partitions.
    """
    ordered = (
        sorted_rows.repartitionByRange(*order_cols)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    local = ordered.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order_cols))
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn("line_no", (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_part", "_local", "_offset")
    )


def key_report(profile: DataFrame) -> DataFrame:
    """The profile laid out as an ordered report with global line numbers.

    Sections come in the order distinct_artists, artist, year, year_month;
    keys within a section in code-point order (Spark compares strings by
    their UTF-8 bytes, which orders them by code point).
    """
    section_no = F.array_position(F.array(*[F.lit(s) for s in SECTIONS]), F.col("section"))
    with_no = profile.withColumn("section_no", section_no)
    numbered = number_lines(with_no, ["section_no", "key"])
    return numbered.select("line_no", "section", "key", "n")


def compare_keys(profile: DataFrame) -> DataFrame:
    """Per candidate dimension: key count, rows, largest key, its share, unsafe keys."""
    counts = profile.where(F.col("section") != "distinct_artists")
    stats = counts.groupBy(F.col("section").alias("dimension")).agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.sum("n").alias("n_rows"),
        F.max("n").alias("max_n"),
        F.count_if(F.col("key").rlike(UNSAFE_KEY_CHARS)).alias("n_unsafe_keys"),
    )
    dimensions = counts.sparkSession.createDataFrame(
        [(s,) for s in SECTIONS[1:]], "dimension string"
    )
    return (
        dimensions.join(stats, "dimension", "left")
        .select(
            "dimension",
            F.coalesce("n_keys", F.lit(0)).cast("long").alias("n_keys"),
            F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
            F.col("max_n").cast("long").alias("max_n"),
            (F.col("max_n") / F.col("n_rows")).alias("max_share"),
            F.coalesce("n_unsafe_keys", F.lit(0)).cast("long").alias("n_unsafe_keys"),
        )
    )


def release_date_shapes(source: DataFrame) -> DataFrame:
    return (
        source.select(dates.date_shape("album_release_date").alias("shape"))
        .groupBy("shape")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def routing_key_counts(source: DataFrame) -> DataFrame:
    """Messages per routing key and their share of all rows (null and '' are keys)."""
    counts = source.groupBy(dates.routing_key("album_release_date").alias("routing_key")).agg(
        F.count(F.lit(1)).alias("n")
    )
    # The row count of a Parquet source needs no column data.
    total = source.agg(F.count(F.lit(1))).scalar()
    return counts.select("routing_key", "n", (F.col("n") / total).alias("share"))


def artist_case_variants(source: DataFrame) -> DataFrame:
    """Artists spelled several ways that differ only by case or surrounding white space."""
    norm = F.lower(F.regexp_replace("artist_name", r"(?U)^\s+|\s+$", ""))
    keyed = source.where(F.col("artist_name").isNotNull()).select(
        norm.alias("norm"), "artist_name"
    )
    grouped = (
        keyed.where(F.length("norm") > 0)
        .groupBy("norm")
        .agg(
            F.array_sort(F.collect_set("artist_name")).alias("spellings"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )
    return grouped.where(F.size("spellings") >= 2).select(
        "norm", F.size("spellings").cast("long").alias("n_spellings"), "spellings", "n_rows"
    )
