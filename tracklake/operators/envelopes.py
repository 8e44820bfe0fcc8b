"""The delivery transform applied to batches of base64 records.

Each invocation carries up to 500 records ``{recordId, data}``. The
transform keeps every recordId, decodes the body, re-emits it as one base64
JSON line followed by a newline, and attaches year and month partition keys
(the release-date route of ``operators.delivery``). A record that cannot be
decoded or routed is returned as ``ProcessingFailed`` with its data unchanged
and an error type, instead of failing the whole invocation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions import bodies
from tracklake.operators import delivery


def transform_records(batches: DataFrame) -> DataFrame:
    records = batches.select(
        "invocation_id", F.posexplode("records").alias("position", "record")
    ).select(
        "invocation_id",
        F.col("position").cast("int").alias("position"),
        F.col("record.recordId").alias("recordId"),
        F.col("record.data").alias("data_in"),
    )
    decoded = records.withColumn("data", bodies.decode_base64("data_in"))
    routed = delivery.route_by_release_date(delivery.inspect(decoded))
    error = F.when(F.col("data").isNull(), F.lit("bad_base64")).otherwise(F.col("error_type"))
    ok = error.isNull()
    line = F.concat(bodies.single_line(F.decode(F.col("data"), "UTF-8")), F.lit("\n"))
    return routed.select(
        "invocation_id",
        "position",
        "recordId",
        F.when(ok, F.lit("Ok")).otherwise(F.lit("ProcessingFailed")).alias("result"),
        error.alias("error_type"),
        F.when(ok, F.col("year")).alias("year"),
        F.when(ok, F.col("month")).alias("month"),
        F.when(ok, bodies.encode_base64(F.encode(line, "UTF-8")))
        .otherwise(F.col("data_in"))
        .alias("data"),
    )
