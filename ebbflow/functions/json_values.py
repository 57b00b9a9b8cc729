"""Row images and payloads held as JSON text.

Images compare the way a JavaScript consumer compares decoded JSON values:
strictly by JSON type (``1`` is not ``"1"``), numbers numerically (``1`` equals
``1.0``), a key holding ``null`` is present, and a missing key is not null.
Values are read through Spark's variant type, whose ``schema_of_variant``
tells the JSON type of a value without coercing it.
"""

from __future__ import annotations

import json
import operator
import re
from collections.abc import Callable
from decimal import Decimal
from functools import reduce

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from ebbflow.session import ship_with_tasks

WHOLE_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
NUMBER_TYPES = (*WHOLE_TYPES, "DOUBLE", "FLOAT")
#: Parser options that refuse what JSON itself does not allow.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
#: Digits that a whole number may have to be compared exactly.
WHOLE_DIGITS = 38


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_keys(text: Column | str) -> Column:
    """True when the text is a JSON object with at least one key; false for
    null, ``{}``, arrays, scalars and broken text. Never null."""
    return F.coalesce(F.size(F.json_object_keys(col_of(text))) > 0, F.lit(False))


def is_object(text: Column | str) -> Column:
    """True when the text is one whole JSON object, empty or not, with nothing
    after it. A key may occur twice; quotes must be double and line breaks
    within texts escaped. Never null.

    JSON functions stop reading where the first value ends, so the text is read
    as a member of another object, whose closing part must be found too. That
    part is named by a hash of the text, so no text can hold it."""
    t = col_of(text)
    end = F.xxhash64(t).cast("string")
    enclosed = F.from_json(F.concat(F.lit('{"v":'), t, F.lit(',"'), end, F.lit('":0}')),
                           "map<string,string>", STRICT)
    return F.coalesce(t.rlike(r"^[ \t\r\n]*\{") & (F.map_keys(enclosed) == F.array(F.lit("v"), end)),
                      F.lit(False))


def present_image(text: Column | str) -> Column:
    """The image text, or null when it is absent (null or an empty object)."""
    t = col_of(text)
    return F.when(has_keys(t), t)


def effective_image(new: Column | str = "new_row", old: Column | str = "old_row") -> Column:
    """The image a filter reads: the whole new image if present, else the old."""
    n, o = col_of(new), col_of(old)
    return F.when(has_keys(n), n).when(has_keys(o), o)


def key_path(key: str) -> str:
    if any(ch in key for ch in "\"'\\"):
        raise ValueError(f"unsupported key name: {key!r}")
    return f'$["{key}"]'


def value_at(text: Column | str, key: str) -> Column:
    """The variant value under ``key`` of a JSON object text; SQL null when the
    key (or the object) is missing, a variant null when the key holds null."""
    return _variant_get(F.try_parse_json(col_of(text)), key)


def _variant_get(variant: Column, key: str) -> Column:
    return F.try_variant_get(variant, key_path(key), "variant")


def json_kind(value: Column) -> Column:
    """JSON type of a variant value: number, string, boolean, null, object,
    array; SQL null for a missing value."""
    s = F.schema_of_variant(value)
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(s.isin(*NUMBER_TYPES) | s.startswith("DECIMAL"), F.lit("number"))
            .when(s == "STRING", F.lit("string"))
            .when(s == "BOOLEAN", F.lit("boolean"))
            .when(s == "VOID", F.lit("null"))
            .when(s.startswith("OBJECT"), F.lit("object"))
            .when(s.startswith("ARRAY"), F.lit("array")))


def as_double(value: Column) -> Column:
    return F.try_variant_get(value, "$", "double")


def as_whole(value: Column) -> Column:
    """A variant number without decimals, exactly; null for any other value."""
    kind = F.schema_of_variant(value)
    return F.when(kind.isin(*WHOLE_TYPES) | kind.rlike(r"^DECIMAL\(\d+,0\)$"),
                  F.try_variant_get(value, "$", f"decimal({WHOLE_DIGITS},0)"))


def as_string(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")


def as_boolean(value: Column) -> Column:
    return F.try_variant_get(value, "$", "boolean")


def _is_number(v: object) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def compare_number(value: Column, op: Callable, literal: float) -> Column:
    """``op`` on a variant number and a Python number: as decimals when both are
    whole, since large ids differ in digits that a double cannot hold."""
    near = op(as_double(value), F.lit(float(literal)))
    if literal != int(literal) or abs(literal) >= 10 ** WHOLE_DIGITS:
        return near
    return F.coalesce(op(as_whole(value), F.lit(Decimal(int(literal))).cast(f"decimal({WHOLE_DIGITS},0)")), near)


def same_number(a: Column, b: Column) -> Column:
    """Whether two variant numbers are equal, whole ones compared exactly."""
    return F.coalesce(as_whole(a) == as_whole(b), as_double(a) == as_double(b))


def strict_equals(value: Column, literal: object) -> Column:
    """Strict JSON equality of a variant value with a Python literal. Never
    null: a missing value is simply not equal. Objects and lists never match."""
    kind = json_kind(value)
    if literal is None:
        cond = kind == "null"
    elif isinstance(literal, bool):
        cond = (kind == "boolean") & (as_boolean(value) == F.lit(literal))
    elif _is_number(literal):
        cond = (kind == "number") & compare_number(value, operator.eq, literal)
    elif isinstance(literal, str):
        cond = (kind == "string") & (as_string(value) == F.lit(literal))
    else:
        return F.lit(False)
    return F.coalesce(cond, F.lit(False))


def strict_in(value: Column, members: object) -> Column:
    """Strict membership of a variant value in a Python list. A non-list
    matches nothing; repeated members change nothing."""
    if not isinstance(members, (list, tuple)):
        return F.lit(False)
    kind = json_kind(value)
    nums = sorted({m for m in members if _is_number(m)})
    strs = sorted({m for m in members if isinstance(m, str)})
    bools = sorted({m for m in members if isinstance(m, bool)})
    parts = []
    if nums:
        equal = [compare_number(value, operator.eq, n) for n in nums]
        parts.append((kind == "number") & reduce(operator.or_, equal))
    if strs:
        parts.append((kind == "string") & as_string(value).isin(strs))
    if bools:
        parts.append((kind == "boolean") & as_boolean(value).isin(bools))
    if any(m is None for m in members):
        parts.append(kind == "null")
    if not parts:
        return F.lit(False)
    cond = parts[0]
    for p in parts[1:]:
        cond = cond | p
    return F.coalesce(cond, F.lit(False))


RANGE_OPS = {"gt": operator.gt, "gte": operator.ge, "lt": operator.lt, "lte": operator.le}


def numeric_compare(value: Column, op: str, literal: object) -> Column:
    """Ordering comparison that holds only when both sides are JSON numbers."""
    if op not in RANGE_OPS:
        raise ValueError(f"unknown range operator: {op}")
    if not _is_number(literal):
        return F.lit(False)
    cmp = compare_number(value, RANGE_OPS[op], literal)
    return F.coalesce((json_kind(value) == "number") & cmp, F.lit(False))


def value_predicate(value: Column, op: str, literal: object) -> Column:
    """The seven operators of a change filter on one variant value."""
    if op == "eq":
        return strict_equals(value, literal)
    if op == "neq":
        return ~strict_equals(value, literal)
    if op == "in":
        return strict_in(value, literal)
    return numeric_compare(value, op, literal)


_SURROGATE_PAIR = re.compile(r"\\u(d[89ab][0-9a-f]{2})\\u(d[c-f][0-9a-f]{2})", re.IGNORECASE)


def _join_pair(m: re.Match) -> str:
    high, low = int(m.group(1), 16), int(m.group(2), 16)
    return chr(0x10000 + ((high - 0xD800) << 10) + (low - 0xDC00))


@pandas_udf(StringType())
def _unescape_pairs(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: None if t is None else _SURROGATE_PAIR.sub(_join_pair, t))


#: Marks a number's own characters while a value is written back as text.
_NUMBER_MARK = "\ue000"
_MARKED_NUMBER = re.compile(f'"{_NUMBER_MARK}([^"]*)"')


def _with_own_numbers(text: str | None, key: str) -> str | None:
    """Compact text of the value under ``key``, every number as it was written."""
    def as_written(number: str) -> str:
        return _NUMBER_MARK + number

    if text is None:
        return None
    value = json.loads(text, parse_float=as_written, parse_int=as_written)[key]
    return _MARKED_NUMBER.sub(r"\1", json.dumps(value, ensure_ascii=False, separators=(",", ":")))


def compact_value_text(text: Column, key: str) -> Column:
    """Compact JSON text of the value under ``key``: numbers written as in the
    image (``1.50`` stays ``1.50``), objects with their key order, characters
    outside the basic plane written as themselves; null when the key is
    missing. Only texts holding an escaped surrogate pair, and values with
    decimals or exponents, go through Python."""
    ship_with_tasks()
    value = value_at(text, key)
    raw = F.get_json_object(text, f"$['{key}']")
    kind = json_kind(value)
    raw = F.when(raw.rlike(r"\\u[dD][89abAB]"), _unescape_pairs(raw)).otherwise(raw)

    @pandas_udf(StringType())
    def own_numbers(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: _with_own_numbers(t, key))

    nested = kind.isin("number", "object", "array")
    exact = own_numbers(F.when(nested & raw.rlike("[0-9][.eE]") & is_object(text), text))
    return F.when(nested, F.coalesce(exact, raw)).otherwise(F.to_json(value))
