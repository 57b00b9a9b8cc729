"""Channel topics such as ``tenant:<id>:audit-feed``.

Only the first two ``:``-separated parts are checked: the first must be
exactly ``tenant`` and the second, the tenant id, must not be empty. Tenant
ids are opaque text; a malformed topic simply has no tenant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def topic_tenant(channel: Column | str) -> Column:
    """The tenant id named by a tenant topic, else null."""
    c = F.col(channel) if isinstance(channel, str) else channel
    parts = F.split(c, ":", -1)
    first, second = F.get(parts, 0), F.get(parts, 1)
    return F.when((first == "tenant") & (second != ""), second)


def tenant_topic(tenant_id: Column | str, feed: str = "audit-feed") -> Column:
    """The private feed topic of a tenant."""
    t = F.col(tenant_id) if isinstance(tenant_id, str) else tenant_id
    return F.concat(F.lit("tenant:"), t, F.lit(f":{feed}"))
