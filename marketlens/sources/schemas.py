"""Declared schemas of the raw input tables, checked when a table is read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

OFFERS = T.StructType([
    T.StructField("offer_id", T.LongType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("start_ts", T.TimestampNTZType()),
    T.StructField("finish_ts", T.TimestampNTZType()),
    T.StructField("offer_type", T.StringType()),
    T.StructField("stock", T.LongType()),
    T.StructField("remaining", T.LongType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("origin", T.StringType()),
    T.StructField("shipping", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("vertical", T.StringType()),
    T.StructField("domain_id", T.StringType()),
])

TITLES = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("split", T.StringType()),
])

TITLE_VECTORS = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

TITLE_PAIRS = T.StructType([
    T.StructField("id_a", T.LongType()),
    T.StructField("id_b", T.LongType()),
])

ATTRIBUTES = [f"attribute{i}" for i in range(1, 10)]

TELEMETRY = T.StructType(
    [T.StructField("date", T.DateType()),
     T.StructField("device", T.StringType()),
     T.StructField("failure", T.IntegerType())]
    + [T.StructField(a, T.LongType()) for a in ATTRIBUTES]
)

RISK_SCORES = T.StructType([
    T.StructField("device", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("scored_at", T.TimestampNTZType()),
])

COHORT_DOMAINS = T.StructType([
    T.StructField("cohort", T.StringType()),
    T.StructField("domain_id", T.StringType()),
])


class SchemaError(ValueError):
    """Raised when an input table lacks a required column or has the wrong type."""


def validate(df: DataFrame, schema: T.StructType, name: str) -> DataFrame:
    """Check that ``df`` carries every declared column with a compatible type.

    Integer widths may differ (they are cast up); other type differences are
    errors. Returns ``df`` projected and cast to the declared schema, so later
    operators can rely on the types.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise SchemaError(f"{name}: missing columns {missing}")
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    numeric = integral + (T.FloatType, T.DoubleType, T.DecimalType)
    timestamps = (T.TimestampType, T.TimestampNTZType)
    out = []
    for f in schema.fields:
        got = have[f.name]
        want = f.dataType
        ok = (
            got == want
            or (isinstance(want, integral) and isinstance(got, integral))
            or (isinstance(want, T.DoubleType) and isinstance(got, numeric))
            or (isinstance(want, timestamps) and isinstance(got, timestamps))
            or (isinstance(want, T.ArrayType) and isinstance(got, T.ArrayType)
                and isinstance(got.elementType, numeric))
        )
        if not ok:
            raise SchemaError(f"{name}.{f.name}: expected {want.simpleString()}, got {got.simpleString()}")
        out.append(df[f.name] if got == want else df[f.name].cast(want).alias(f.name))
    return df.select(*out)
