"""Stored responses of the performance site's list API.

Each row of ``api_responses`` is one fetch of a request (endpoint, parent ID,
page). Retries repeat a request; failed fetches carry an error status, no body,
an HTML page or truncated JSON. The helpers here pick, per request, the fetch
that counts and turn its JSON array into rows with a declared record schema,
entirely with Spark's JSON functions (no Python on the rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

REQUEST_KEYS = ["endpoint", "parent_id", "page"]

# Declared record schemas per endpoint; fields not listed are dropped on parse.
RECORD_SCHEMAS: dict[str, str] = {
    "catalog": "array<struct<id: string, title: string>>",
    "services": "array<struct<id: string, serviceId: string, name: string>>",
    "measures": "array<struct<id: string, serviceId: string, type: string, name: string>>",
    "values": "array<struct<timePeriod: string, actualValue: double, targetValue: double>>",
}


def record_count(body: str | Column = "body") -> Column:
    """Elements of a JSON array body; NULL when the body is not a complete JSON array."""
    b = F.col(body) if isinstance(body, str) else body
    # The field after the body can only be read if the body is one complete value.
    whole = F.get_json_object(F.concat(F.lit('{"body":'), b, F.lit(',"end":1}')), "$.end") == "1"
    return F.when(whole, F.json_array_length(b))


def is_usable() -> Column:
    """Status 200 and a body that parses as a JSON array."""
    return (F.col("status") == 200) & record_count().isNotNull()


def quarantine_reason() -> Column:
    """Why a fetch cannot be used: 'status', 'no_body' or 'malformed'; NULL when usable."""
    return (F.when(F.col("status") != 200, F.lit("status"))
            .when(F.col("body").isNull(), F.lit("no_body"))
            .when(record_count().isNull(), F.lit("malformed")))


def latest_usable(responses: DataFrame, endpoint: str | None = None) -> DataFrame:
    """Per request, the latest usable fetch (largest fetched_at, then response_id).

    A NULL parent ID is a value of its own. The ranking is a row_number = 1
    filter, which Spark turns into a per-partition group limit before the
    shuffle, so only each task's best fetch per request crosses the network.
    Records are counted before it, so a caller that needs no bodies moves none.
    """
    df = responses
    if endpoint is not None:
        df = df.filter(F.col("endpoint") == endpoint)
    df = df.filter(is_usable()).withColumn("records", record_count().cast("bigint"))
    w = Window.partitionBy(*REQUEST_KEYS).orderBy(F.col("fetched_at").desc(), F.col("response_id").desc())
    return df.withColumn("__rank", F.row_number().over(w)).filter(F.col("__rank") == 1) \
        .drop("__rank")


def records(responses: DataFrame, endpoint: str, keep: list[str] = ()) -> DataFrame:
    """The array elements of the latest usable fetches of one endpoint, one row each.

    ``keep`` lists response columns (such as ``parent_id``) carried onto each row.
    ``responses`` may also be the table that ``store_records`` has written.
    """
    schema = T._parse_datatype_string(RECORD_SCHEMAS[endpoint])
    if "record" in responses.columns:
        fields = [F.col(f"record.{name}") for name in schema.elementType.names]
        return responses.filter(F.col("endpoint") == endpoint).select(*keep, *fields)
    latest = latest_usable(responses, endpoint)
    return latest.select(*keep, F.explode(F.from_json(F.col("body"), schema)).alias("r")).select(*keep, "r.*")


def store_records(responses: DataFrame, endpoints: list[str], folder: str) -> DataFrame:
    """Write the records of several endpoints to ``folder`` and read them back.

    The responses are scanned once and each body is parsed once, with the fields of all
    the endpoints. The table is partitioned by endpoint, so each level of a job reads its
    own records, and of those only the fields it needs.
    """
    fields = {f.name: f for e in endpoints for f in T._parse_datatype_string(RECORD_SCHEMAS[e]).elementType.fields}
    record = T.StructType(list(fields.values()))
    latest = latest_usable(responses.filter(F.col("endpoint").isin(endpoints)))
    rows = latest.select("endpoint", "parent_id", F.explode(F.from_json("body", T.ArrayType(record))).alias("record"))
    rows.write.partitionBy("endpoint").parquet(folder)
    schema = T.StructType().add("parent_id", "string").add("record", record).add("endpoint", "string")
    return responses.sparkSession.read.schema(schema).parquet(folder)
