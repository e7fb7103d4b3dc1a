"""Where a browser says it is: ``location.pathname`` and ``location.host`` of a URL.

Ordinary addresses are read with built-in expressions. Only those that a
browser rewrites (ports, user names, backslashes, dot segments, characters to
encode, numeric and international hosts) go through a small Python helper.
"""

from __future__ import annotations

import ipaddress
import re
import unicodedata
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_PORTS = {"http": 80, "https": 443, "ws": 80, "wss": 443, "ftp": 21}
#: An http(s) address that a browser leaves as it is: host and path.
_PLAIN = (
    r"^[Hh][Tt][Tt][Pp][Ss]?://((?:[A-Za-z0-9_-]+\.)*[A-Za-z][A-Za-z0-9_-]*)"
    r"((?:/(?!\.|%2[Ee])[A-Za-z0-9._~!$&'()*+,;=:@%-]*)*)(?:[?#][\s\S]*)?\z"
)
LOCATION_TYPE = T.StructType([T.StructField("path", T.StringType()), T.StructField("host", T.StringType())])
_EDGES = "".join(map(chr, range(33)))
_IGNORED_IN_HOST = re.compile("[\u00ad\u200b\u2060\ufeff]")
_FORBIDDEN_IN_HOST = re.compile(r"[\x00-\x20#%/:<>?@\[\\\]^|\x7f]")
_TO_ENCODE = re.compile(r'[^\x21-\x7e]|["<>`{}]')


def _ipv4(labels: list[str]) -> str | None:
    """Dotted form of a host whose last label is a number; None if it is no address."""
    try:
        numbers = [int(n[2:] or "0", 16) if n[:2] == "0x" else int(n, 8 if len(n) > 1 and n[0] == "0" else 10) for n in labels]
    except ValueError:
        return None
    if len(numbers) > 4 or any(n > 255 for n in numbers[:-1]) or numbers[-1] >= 256 ** (5 - len(numbers)):
        return None
    return str(ipaddress.IPv4Address(sum(n << 8 * (3 - i) for i, n in enumerate(numbers[:-1])) + numbers[-1]))


def _host_name(host: str) -> str | None:
    if host.startswith("["):
        try:
            return None if "%" in host else f"[{ipaddress.IPv6Address(host[1:-1]).compressed}]"
        except ValueError:
            return None
    host = _IGNORED_IN_HOST.sub("", unicodedata.normalize("NFKC", unquote(host)).lower()).replace("。", ".")
    host = ".".join(n if n.isascii() else "xn--" + n.encode("punycode").decode() for n in host.split("."))
    if not host or _FORBIDDEN_IN_HOST.search(host):
        return None
    labels = host.removesuffix(".").split(".")
    return _ipv4(labels) if re.fullmatch("[0-9]+|0x[0-9a-f]*", labels[-1]) else host


def _path_name(path: str) -> str:
    kept: list[str] = []
    segments = path.split("/")
    for i, segment in enumerate(segments, 1):
        dots = segment.lower().replace("%2e", ".")
        if dots == "..":
            del kept[-1:]
        if dots not in (".", ".."):
            kept.append(segment)
        elif i == len(segments):
            kept.append("")
    return "/" + _TO_ENCODE.sub(lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), "/".join(kept))


def browser_location(url: str | None) -> tuple[str | None, str | None]:
    """Path and host of an absolute URL with a host; None twice for anything else."""
    found = re.match(r"([A-Za-z][A-Za-z0-9+.-]*):(.*)", re.sub("[\t\n\r]", "", (url or "").strip(_EDGES)), re.S)
    if not found:
        return None, None
    scheme, rest = found[1].lower(), re.split("[?#]", found[2], maxsplit=1)[0]
    if scheme in DEFAULT_PORTS:
        rest = rest.replace("\\", "/").lstrip("/")
    elif rest.startswith("//"):
        rest = rest[2:]
    else:
        return None, None
    authority, _, path = rest.partition("/")
    parts = re.fullmatch(r"(\[[^\]]*\]|[^:]*)(?::([0-9]*))?", authority.rpartition("@")[2])
    host = _host_name(parts[1]) if parts else None
    port = int(parts[2]) if parts and parts[2] else None
    if host is None or (port or 0) > 65535:
        return None, None
    return _path_name(path), host if port in (None, DEFAULT_PORTS.get(scheme)) else f"{host}:{port}"


@F.pandas_udf(LOCATION_TYPE)
def _location_udf(urls: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([browser_location(u) for u in urls], columns=["path", "host"], dtype=object)


def page_location(url) -> Column:
    """Struct ``(path, host)`` as a browser reports them; both null when the URL does not parse."""
    u = F.col(url) if isinstance(url, str) else url
    plain = F.coalesce(u.rlike(_PLAIN), F.lit(False))
    path = F.regexp_extract(u, _PLAIN, 2)
    as_is = F.struct(F.when(path == "", "/").otherwise(path).alias("path"), F.lower(F.regexp_extract(u, _PLAIN, 1)).alias("host"))
    return F.when(plain, as_is).otherwise(_location_udf(F.when(~plain, u)))
