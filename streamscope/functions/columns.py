"""Column transforms shared by the jobs. All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamscope.defaults import GBPS_DIVISOR

MINUTE_US = 60_000_000
#: How many values a long can have.
LONG_SPAN = Decimal(2 ** 64)


def to_gbps(col: Column) -> Column:
    """Bits per second to 'Gbps' as the reports define it: divided by 2^30, not 10^9."""
    return col.cast("double") / F.lit(GBPS_DIVISOR)


def bucket_start(time_col: Column, bucket_us: int) -> Column:
    """Epoch-aligned bucket start of a timestamp, for any bucket length in microseconds."""
    us = F.unix_micros(time_col)
    return F.timestamp_micros(us - F.pmod(us, F.lit(bucket_us)))


def minute_of(time_col: Column) -> Column:
    return bucket_start(time_col, MINUTE_US)


def strip_ws(col: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def trimmed_id(col: Column) -> Column:
    """Trimmed id, null when null or blank: how member ids and codes are compared."""
    t = strip_ws(col)
    return F.when(t != "", t)


def is_blank(col: Column) -> Column:
    return col.isNull() | (strip_ws(col) == "")


def tag_value(col: Column) -> Column:
    """Tag text as stored, or the literal 'null' when missing or only white space."""
    return F.when(col.isNotNull() & col.rlike(r"\S"), col).otherwise(F.lit("null"))


def earliest_struct(time_col: Column, value: Column) -> Column:
    """Ordering key for 'earliest non-null value, equal times: the larger value'.

    Null when the value is null, so min_by skips that row for this field only.
    """
    return F.when(value.isNotNull(), F.struct(time_col.alias("t"), (-value).alias("nv")))


def earliest_value(value: Column, time_col: Column, bucket_us: int = MINUTE_US) -> tuple[Column, Column]:
    """Aggregates: when in its time bucket (microseconds since the start) the earliest non-null whole
    number of a group was, and that number; on equal times the larger one. All rows of a group
    must be from one epoch-aligned bucket.

    Time and value share one number, since Spark finds the smallest number of each group by
    hashing, but has to sort all rows to find the smallest struct. The rare values that leave no
    room for the time in a long share a decimal, which takes many times longer.
    """
    value, within = value.cast("long"), F.pmod(F.unix_micros(time_col), F.lit(bucket_us))
    bits, middle = 64 - bucket_us.bit_length(), bucket_us // 2
    top = (1 << bits - 1) - 1
    fits = value.between(-top - 1, top)
    small = F.min(F.when(fits, (within - middle) * F.lit(1 << bits) + (F.lit(top) - value)))
    small_at, small_value = F.shiftright(small, bits) + middle, F.lit(top) - small.bitwiseAND(F.lit((1 << bits) - 1))

    left = (F.lit(bucket_us) - within).cast("decimal(12,0)")
    large = F.max(F.when(~fits, left * F.lit(LONG_SPAN) + value))
    shifted = large + F.lit(LONG_SPAN / 2)
    rest = shifted % F.lit(LONG_SPAN)
    large_at = F.lit(bucket_us) - ((shifted - rest) / F.lit(LONG_SPAN)).cast("long")
    large_value = (rest - F.lit(LONG_SPAN / 2)).cast("long")

    is_large = large.isNotNull() & (small.isNull() | (large_at < small_at) | (
        (large_at == small_at) & (large_value > small_value)))
    return F.when(is_large, large_at).otherwise(small_at), F.when(is_large, large_value).otherwise(small_value)


def first_value(value: Column, time_col: Column, bucket_us: int = MINUTE_US) -> Column:
    """Aggregate: the earliest non-null whole number of a group, the larger one on equal times.
    All rows of a group must be from one epoch-aligned bucket of time."""
    return earliest_value(value, time_col, bucket_us)[1]


def kth_largest(value: Column, k: int) -> Column:
    """Aggregate: the k-th largest non-null value, repeats counted; null when fewer than k.

    Only used over groups whose size is bounded by a lookback window (at most a few
    dozen buckets), so the sorted list stays tiny.
    """
    return F.get(F.sort_array(F.collect_list(value), asc=False), k - 1)


def json_kind(variant: Column) -> Column:
    """JSON kind of a variant value: 'missing', 'null', 'number', 'boolean', 'string',
    'object' or 'array'."""
    s = F.schema_of_variant(variant)
    return (
        F.when(variant.isNull(), F.lit("missing"))
        .when(s == "VOID", F.lit("null"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s == "STRING", F.lit("string"))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def variant_path(variant: Column, path: str) -> Column:
    return F.variant_get(variant, path, "variant")


def variant_double(variant: Column, path: str = "$") -> Column:
    """Lenient double: numbers, booleans and numeric strings parse; anything else is null."""
    return F.try_variant_get(variant, path, "double")


def variant_string(variant: Column, path: str = "$") -> Column:
    return F.try_variant_get(variant, path, "string")


def is_object(variant: Column, probe_keys: tuple[str, ...] = ()) -> Column:
    """True when the variant is a JSON object. When any of ``probe_keys`` is present the
    answer is known without computing the schema of the whole value."""
    by_schema = F.coalesce(F.schema_of_variant(variant).startswith("OBJECT"), F.lit(False))
    if not probe_keys:
        return by_schema
    hit = F.lit(False)
    for k in probe_keys:
        hit = hit | F.variant_get(variant, f"$.{k}", "variant").isNotNull()
    return F.when(hit, F.lit(True)).otherwise(by_schema)


def is_nonempty_object(variant: Column) -> Column:
    s = F.schema_of_variant(variant)
    return F.coalesce(s.startswith("OBJECT<") & (s != "OBJECT<>"), F.lit(False))


def explicit_null(variant: Column) -> Column:
    """True when the key is present and holds JSON null (a missing key is SQL null)."""
    return F.coalesce(F.is_variant_null(variant), F.lit(False))


def normalized_bw(bw: Column) -> Column:
    """Listing bandwidth: missing or null -> 0; object -> parsedValue (0 when that key is
    missing, null when it is null); number or boolean -> itself; anything else -> 0."""
    kind = json_kind(bw)
    pv = F.variant_get(bw, "$.parsedValue", "variant")
    pv_kind = json_kind(pv)
    pv_value = (
        F.when(pv_kind == "missing", F.lit(0.0))
        .when(pv_kind == "null", F.lit(None).cast("double"))
        .when(pv_kind.isin("number", "boolean"), F.try_variant_get(pv, "$", "double"))
        .otherwise(F.lit(0.0))
    )
    return (
        F.when(kind.isin("missing", "null"), F.lit(0.0))
        .when(kind == "object", pv_value)
        .when(kind.isin("number", "boolean"), F.try_variant_get(bw, "$", "double"))
        .otherwise(F.lit(0.0))
    )


def variant_array(v: Column) -> Column:
    """The variant when it holds a JSON array, else null. Probing element 0 avoids
    computing the schema of a large document; only a non-array or an empty array falls
    through to the text check."""
    return F.when(
        v.isNotNull() & (F.variant_get(v, "$[0]", "variant").isNotNull() | (F.to_json(v) == "[]")), v
    )
