"""Record shaping for publishing: footer labels, nesting, routing keys and
compact JSON encoding."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_sequence(n, pattern: str = "Footer_%d") -> Column:
    """`n` labels made by formatting 0, 1, ..., n-1 with `pattern`.

    Null, zero or negative `n` gives an empty array (Spark's `sequence(0, -1)`
    would count down, so the guard is needed)."""
    n = _col(n)
    labels = F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.format_string(pattern, i))
    return F.when(n > 0, labels).otherwise(F.array().cast("array<string>"))


def build_record(record_id, header, footers) -> Column:
    """Nest flat columns into a record {id, body: {header, footers}}."""
    return F.struct(
        _col(record_id).cast("string").alias("id"),
        F.struct(_col(header).alias("header"), _col(footers).alias("footers")).alias("body"),
    )


def bucket_key(c, n: int = 3, prefix: str = "account_") -> Column:
    """Route an integral value to one of `n` keys: `prefix` + value mod n
    (non-negative).  A null value gives a null key."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit(prefix), F.pmod(c, F.lit(n)).cast("string"))
    )


def encode_json(c) -> Column:
    """Compact JSON text of a struct, writing null fields as null rather
    than dropping them."""
    return F.to_json(_col(c), {"ignoreNullFields": "false"})
