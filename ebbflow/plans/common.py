"""Shared parameters and SQL fragments of the named jobs."""

from __future__ import annotations

import datetime as dt

UTC = dt.timezone.utc

#: Start of the default observation window, and its length.
WINDOW_START = dt.datetime(2026, 3, 10, tzinfo=UTC)
WINDOW_MS = 6 * 3600 * 1000
#: The fixed time at which acks, dead letters and backlog ages are stamped.
STAMP_AT = dt.datetime(2026, 3, 31, tzinfo=UTC)


def sql_ts(t: dt.datetime) -> str:
    """A DuckDB timestamptz literal."""
    return f"TIMESTAMPTZ '{t.strftime('%Y-%m-%d %H:%M:%S.%f')}+00'"


def sql_window(col: str, start: dt.datetime, ms: int) -> str:
    end = start + dt.timedelta(milliseconds=ms)
    return f"({col} >= {sql_ts(start)} AND {col} < {sql_ts(end)})"


def sql_is_object(col: str) -> str:
    """DuckDB: the text is a JSON object. The CASE keeps broken text away
    from the JSON functions, which raise on it."""
    return (f"coalesce(CASE WHEN json_valid({col}) THEN json_type({col}) = 'OBJECT' END, "
            f"false)")


def sql_has_keys(col: str) -> str:
    """DuckDB: the text is a JSON object with at least one key."""
    return (f"coalesce(CASE WHEN json_valid({col}) THEN (CASE WHEN json_type({col}) = 'OBJECT' "
            f"THEN len(json_keys({col})) > 0 END) END, false)")


def sql_small_object(col: str, limit: int = 32768) -> str:
    """DuckDB: the text is a JSON object whose compact form fits ``limit`` bytes."""
    return (f"coalesce(CASE WHEN json_valid({col}) THEN (CASE WHEN json_type({col}) = 'OBJECT' "
            f"THEN strlen(CAST(json({col}) AS VARCHAR)) <= {limit} END) END, false)")


def sql_effective(new: str = "new_row", old: str = "old_row") -> str:
    return f"(CASE WHEN {sql_has_keys(new)} THEN {new} WHEN {sql_has_keys(old)} THEN {old} END)"


def sql_kind(img: str, key: str) -> str:
    return f"json_type({img}, '$.\"{key}\"')"


def sql_strict_eq(img: str, key: str, value: object) -> str:
    """DuckDB: strict JSON equality of ``img[key]`` with a literal; never null."""
    kind = sql_kind(img, key)
    path = f"'$.\"{key}\"'"
    if value is None:
        cond = f"{kind} = 'NULL'"
    elif isinstance(value, bool):
        cond = f"{kind} = 'BOOLEAN' AND json_extract({img}, {path})::BOOLEAN = {str(value).lower()}"
    elif isinstance(value, (int, float)):
        cond = (f"{kind} IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
                f"AND json_extract({img}, {path})::DOUBLE = {float(value)!r}")
    elif isinstance(value, str):
        lit = value.replace("'", "''")
        cond = f"{kind} = 'VARCHAR' AND json_extract_string({img}, {path}) = '{lit}'"
    else:
        return "false"
    return f"coalesce({cond}, false)"


def sql_label(text: str = "response_text") -> str:
    """DuckDB: the routing label parsed from a raw router answer."""
    first = f"lower(regexp_extract(trim({text}, E' \\t\\n\\r\\f\\x0B'), '^\\S*'))"
    return (f"(CASE WHEN {first} IN ('urgent', 'engineering', 'billing', 'general') "
            f"THEN {first} ELSE 'general' END)")


def sql_wilson(k: str, n: str, sign: str) -> str:
    z = "1.959964"
    return (f"(CASE WHEN {n} > 0 THEN ({z}*{z} + 2*{k} {sign} {z} * sqrt({z}*{z} + 4*{k}*(1 - {k}/{n}))) "
            f"/ (2*({n} + {z}*{z})) END)")
