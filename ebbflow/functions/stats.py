"""Rates with Wilson score intervals, and routing labels parsed from answers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The normal quantile used for 95% Wilson intervals.
Z95 = 1.959964
#: Routing labels a router may answer with; anything else falls back to the default.
ROUTING_LABELS = ("urgent", "engineering", "billing", "general")
DEFAULT_ROUTING = "general"


def _wilson(k: Column, n: Column, sign: float, z: float) -> Column:
    k, n = k.cast("double"), n.cast("double")
    z2 = F.lit(z * z)
    root = F.sqrt(z2 + F.lit(4.0) * k * (F.lit(1.0) - k / n))
    value = (z2 + F.lit(2.0) * k + F.lit(sign * z) * root) / (F.lit(2.0) * (n + z2))
    return F.when(n > 0, value)


def wilson_low(k: Column, n: Column, z: float = Z95) -> Column:
    """Lower Wilson bound of k successes in n trials; null when n is 0."""
    return _wilson(k, n, -1.0, z)


def wilson_high(k: Column, n: Column, z: float = Z95) -> Column:
    """Upper Wilson bound of k successes in n trials; null when n is 0."""
    return _wilson(k, n, 1.0, z)


def rate(k: Column, n: Column) -> Column:
    return F.when(n > 0, k.cast("double") / n.cast("double"))


def chosen_label(text: Column | str, acted: Column | str | None = None) -> Column:
    """The routing chosen by a raw answer: trimmed of white space, lower-cased,
    cut at the first white space; a known label is kept, anything else becomes
    the default. Null when the answer is null or (given ``acted``) no action
    was taken."""
    t = F.col(text) if isinstance(text, str) else text
    first = F.lower(F.regexp_extract(t, r"^\s*(\S*)", 1))
    label = F.when(t.isNull(), F.lit(None).cast("string")).when(
        first.isin(*ROUTING_LABELS), first).otherwise(F.lit(DEFAULT_ROUTING))
    if acted is not None:
        a = F.col(acted) if isinstance(acted, str) else acted
        label = F.when(a, label)
    return label
