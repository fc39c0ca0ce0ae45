"""Hash-based identities: row fingerprints and surrogate keys."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stand-in text for a null part of a surrogate key, so that a null and an
# empty string never hash alike.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def row_hash(columns: Iterable[str]) -> Column:
    """Fingerprint of a row over the given columns.

    Columns are taken in ascending name order, so a file that lists its columns
    in another order gives the same fingerprint. Each value is written as its
    length in code points, ``:`` and the value, or ``N`` when null; the pieces
    are joined by ``|`` and hashed with MD5. The length prefix makes the
    encoding unambiguous: ``(x, null)`` and ``(null, x)`` differ, as do empty
    text and null.
    """
    pieces = [
        F.when(F.col(c).isNull(), F.lit("N")).otherwise(
            F.concat(F.length(F.col(c)).cast("string"), F.lit(":"), F.col(c))
        )
        for c in sorted(columns)
    ]
    return F.md5(F.concat_ws("|", *pieces))


def surrogate_key(*parts: Column | str) -> Column:
    """MD5 of the parts as text joined by ``-``, with a fixed stand-in for nulls."""
    texts = [
        F.coalesce((F.col(p) if isinstance(p, str) else p).cast("string"), F.lit(NULL_KEY_PART))
        for p in parts
    ]
    return F.md5(F.concat_ws("-", *texts))


def route_key(service: str = "service", origin: str = "origin_station",
              destination: str = "destination_station") -> Column:
    """Key of a route: service, origin and destination."""
    return surrogate_key(service, origin, destination)


def punctuality_key(month: str = "month_start", route: Column | str = "route_key") -> Column:
    """Key of a route-month: the month as ``YYYY-MM-DD`` and the route key."""
    return surrogate_key(F.date_format(F.col(month), "yyyy-MM-dd"), route)


def row_hash_sql(columns: Iterable[str]) -> str:
    """DuckDB text of ``row_hash`` over the given columns."""
    pieces = [
        f"CASE WHEN {c} IS NULL THEN 'N' ELSE CAST(length({c}) AS VARCHAR) || ':' || {c} END"
        for c in sorted(columns)
    ]
    return "md5(concat_ws('|', " + ", ".join(pieces) + "))"


def surrogate_key_sql(*parts: str) -> str:
    """DuckDB text of ``surrogate_key`` over SQL expressions."""
    texts = [f"coalesce(CAST({p} AS VARCHAR), '{NULL_KEY_PART}')" for p in parts]
    return "md5(concat_ws('-', " + ", ".join(texts) + "))"
