"""Join helpers that broadcast a side only when its size is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A side is broadcast only when a count shows it holds at most this many rows
# and this many bytes of payload. Beyond that, the join stays a shuffle join
# and adaptive execution handles skewed keys.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def _payload_bytes(df: DataFrame):
    parts = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)))
        elif isinstance(field.dataType, T.ArrayType):
            size = F.greatest(F.size(F.col(field.name)), F.lit(0)) * 8 + 24
            if not isinstance(field.dataType.elementType, T.NumericType):
                size = size + F.coalesce(F.octet_length(F.col(field.name).cast("string")), F.lit(0))
            parts.append(size)
        else:
            parts.append(F.lit(8))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def broadcast_if_small(
    df: DataFrame,
    max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Mark ``df`` for broadcast if one cheap aggregate proves it fits.

    Runs a single count over ``df`` (meant for dimension-sized inputs) and
    returns it with a broadcast hint when both the row count and the byte
    estimate are under their limits; otherwise returns it unchanged.
    """
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.sum(_payload_bytes(df)).alias("b")).first()
    rows, size = stats["n"], stats["b"] or 0
    if rows <= max_rows and size <= max_bytes:
        return F.broadcast(df)
    return df
