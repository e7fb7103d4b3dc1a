"""Column expressions for cookies, generated ids, URLs, stream shards and agents.

All are built-in Spark expressions (no Python), so they run inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_cookie(cookie, name: str) -> Column:
    """Value of the first ``name=`` entry of a ``;``-separated cookie string.

    Entries are trimmed of spaces; the match is case-sensitive and anchored at
    the entry start (``xuserId=`` does not match ``userId``). The value is
    everything after the first ``=`` and may itself contain ``=``. NULL when
    nothing matches or the cookie is NULL.
    """
    prefix = name + "="
    entries = F.transform(F.split(_col(cookie), ";"), lambda e: F.trim(e))
    first = F.get(F.filter(entries, lambda e: e.startswith(prefix)), 0)
    return F.substr(first, F.lit(len(prefix) + 1))


def base36_id(key) -> Column:
    """Short stable id: the first 11 hex digits of ``md5(key)`` written in base 36."""
    return F.lower(F.conv(F.substring(F.md5(_col(key)), 1, 11), 16, 36))


def _host_of_authority(authority: Column) -> Column:
    """Host (lower-case, no user info) and port text of an authority."""
    no_user = F.regexp_replace(authority, r"^[\s\S]*@", "")
    host = F.regexp_extract(no_user, r"^(\[[^\]]*\]|[^:]*)", 1)
    port = F.regexp_extract(no_user, r"^(?:\[[^\]]*\]|[^:]*):([0-9]*)$", 1)
    return F.lower(host), port


def referrer_host(referrer) -> Column:
    """Referring site: lower-case host of ``scheme://authority...``, else a label.

    ``(direct)`` for a NULL or empty referrer, ``(other)`` for text that is
    not an absolute URL.
    """
    r = _col(referrer)
    pattern = r"^[A-Za-z][A-Za-z0-9+.\-]*:\/\/([^\/?#]*)"
    host, _ = _host_of_authority(F.regexp_extract(r, pattern, 1))
    return (
        F.when(r.isNull() | (r == ""), F.lit("(direct)"))
        .when(r.rlike(pattern), host)
        .otherwise(F.lit("(other)"))
    )


def site_of_host(host) -> Column:
    """Host compared without case or port; NULL stays NULL."""
    return F.regexp_replace(F.lower(_col(host)), r":[0-9]*$", "")


def browser_family(user_agent) -> Column:
    """Browser family read from user-agent text, first matching rule wins."""
    ua = _col(user_agent)
    return (
        F.when(ua.isNull() | (ua == ""), F.lit("(none)"))
        .when(F.lower(ua).rlike("bot|crawler|spider|monitor"), F.lit("Bot"))
        .when(ua.contains("Edg/"), F.lit("Edge"))
        .when(ua.contains("OPR/"), F.lit("Opera"))
        .when(ua.contains("Firefox/"), F.lit("Firefox"))
        .when(ua.contains("Chrome/"), F.lit("Chrome"))
        .when(ua.contains("Safari/"), F.lit("Safari"))
        .otherwise(F.lit("Other"))
    )


def is_mobile_agent(user_agent) -> Column:
    return F.coalesce(_col(user_agent).contains("Mobile"), F.lit(False))


_TWO_64 = "18446744073709551616"


def md5_shard(key, shards: int) -> Column:
    """Shard of a partition key: ``floor(md5(key) * shards / 2**128)``.

    The 128-bit digest is split into two unsigned 64-bit halves held as
    decimals, so the result is exact for any shard count:
    ``floor((hi * n + floor(lo * n / 2**64)) / 2**64)``.
    """
    digest = F.md5(F.encode(_col(key), "UTF-8"))
    hi = F.conv(F.substring(digest, 1, 16), 16, 10).cast("decimal(20,0)")
    lo = F.conv(F.substring(digest, 17, 16), 16, 10).cast("decimal(20,0)")
    n = F.lit(shards).cast("decimal(20,0)")
    two64 = F.lit(_TWO_64).cast("decimal(20,0)")
    carry = _exact_floor_div(lo * n, two64)
    return _exact_floor_div(hi * n + carry, two64).cast("int")


def _exact_floor_div(x: Column, d: Column) -> Column:
    """``floor(x / d)`` for non-negative decimals, exact despite decimal rounding.

    Decimal division keeps a limited scale and rounds half up, which can only
    push the quotient up across an integer; one multiply-back corrects that.
    """
    q = F.floor(x / d)
    return F.when(q * d > x, q - 1).otherwise(q)
