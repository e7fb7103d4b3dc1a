"""Tracker-script rules and identity stitching against plain-Python restatements."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import urllib.parse

import pyarrow.parquet as pq
import pytest

from beaconflow.functions.jsonvalues import js_number_text, stringify_object
from beaconflow.plans import queries as jobs
from conftest import data_root

FOLDERS = ["sf0.01", "odd"]
RESERVED = ("event_type", "properties", "user_id", "session_id", "path", "client_event_time")


def actions(folder):
    rows = pq.read_table(str(data_root() / folder / "client_actions.parquet")).to_pylist()
    return {(r["client_id"], r["seq"]): r for r in rows}


def cookie_value(cookie, name):
    if cookie is None:
        return None
    for entry in cookie.split(";"):
        entry = entry.strip(" ")
        if entry.startswith(name + "="):
            return entry[len(name) + 1:]
    return None


def base36(key):
    n = int(hashlib.md5(key.encode()).hexdigest()[:11], 16)
    digits = "0123456789abcdefghijklmnopqrstuvwxyz"
    out = ""
    while n:
        out = digits[n % 36] + out
        n //= 36
    return out or "0"


def expected_users(rows):
    by_client = {}
    for (cid, seq), r in sorted(rows.items()):
        by_client.setdefault(cid, []).append(r)
    out = {}
    for cid, acts in by_client.items():
        first = acts[0]
        u = cookie_value(first["cookie"], "userId")
        s = cookie_value(first["cookie"], "sessionId")
        client_user = u if u else base36(cid + ":userId")
        session = s if s else base36(cid + ":sessionId")
        current, found = None, False
        for a in acts:
            out[(cid, a["seq"])] = (current if found else client_user, session)
            if a["action"] == "identify":
                current, found = a["new_user_id"], True
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_cookies_ids_and_active_user(spark, folder):
    rows = actions(folder)
    data_dir = str(data_root() / folder)
    cookies = {(r["client_id"], r["seq"]): r for r in jobs.extract_cookie(spark, data_dir).collect()}
    for key, r in rows.items():
        assert cookies[key]["user_id_cookie"] == cookie_value(r["cookie"], "userId")
        assert cookies[key]["session_id_cookie"] == cookie_value(r["cookie"], "sessionId")
    ids = {r["client_id"]: r for r in jobs.generate_ids(spark, data_dir).collect()}
    for cid, r in ids.items():
        assert r["generated_user_id"] == base36(cid + ":userId")
        assert r["generated_session_id"] == base36(cid + ":sessionId")
    want = expected_users(rows)
    got = {(r["client_id"], r["seq"]): (r["user_id"], r["session_id"])
           for r in jobs.assign_active_user(spark, data_dir).collect()}
    assert got == want


def test_identify_sequence_example(spark):
    from beaconflow.operators import capture

    # made-up browser session: track, identify(a), track, identify(b)
    t0 = dt.datetime(2026, 11, 1, 12, 0, 0)
    rows = [
        ("c1", 1, t0, "track", "https://x.example/", None, "UA", "sessionId=s1", "E", "{}", None),
        ("c1", 2, t0, "identify", "https://x.example/", None, "UA", None, None, None, "a"),
        ("c1", 3, t0, "track", "https://x.example/", None, "UA", None, "E", "{}", None),
        ("c1", 4, t0, "identify", "https://x.example/", None, "UA", None, None, None, "b"),
    ]
    from beaconflow.schemas import CLIENT_ACTIONS_SCHEMA

    df = spark.createDataFrame(rows, CLIENT_ACTIONS_SCHEMA)
    got = {r["seq"]: r for r in capture.assign_active_user(df).collect()}
    anon = base36("c1:userId")
    assert [got[i]["user_id"] for i in (1, 2, 3, 4)] == [anon, anon, "a", "a"]
    assert {got[i]["session_id"] for i in got} == {"s1"}
    idents = {r["seq"]: r for r in capture.build_identify_payloads(capture.capture_client_actions(df)).collect()}
    assert (idents[2]["prev_user_id"], idents[2]["new_user_id"]) == (anon, "a")
    assert (idents[4]["prev_user_id"], idents[4]["new_user_id"]) == ("a", "b")


def browser_path_host(url):
    parts = urllib.parse.urlsplit(url)
    if not parts.scheme or not parts.netloc:
        return None, None
    safe = "".join(chr(c) for c in range(0x21, 0x7F) if chr(c) not in '"<>`{}')
    path = urllib.parse.quote(parts.path, safe=safe) or "/"
    host = (parts.hostname or "").lower()
    default = {"http": 80, "https": 443}.get(parts.scheme.lower())
    if parts.port is not None and parts.port != default:
        host = f"{host}:{parts.port}"
    return path, host


@pytest.mark.parametrize("folder", FOLDERS)
def test_page_context(spark, folder):
    rows = actions(folder)
    got = {(r["client_id"], r["seq"]): r for r in jobs.page_context(spark, str(data_root() / folder)).collect()}
    for key, r in rows.items():
        path, host = browser_path_host(r["url"])
        assert (got[key]["path"], got[key]["host"]) == (path, host), r["url"]
        t = r["action_time"].astimezone(dt.timezone.utc)
        assert got[key]["client_event_time"] == t.strftime("%Y-%m-%dT%H:%M:%S.") + f"{t.microsecond // 1000:03d}Z"


@pytest.mark.parametrize("folder", FOLDERS)
def test_reserved_keys(spark, folder):
    rows = actions(folder)
    got = {(r["client_id"], r["seq"]): r for r in jobs.check_reserved_keys(spark, str(data_root() / folder)).collect()}
    tracks = {k: r for k, r in rows.items() if r["action"] == "track"}
    assert set(got) == set(tracks)
    for key, r in tracks.items():
        first = None
        if r["properties"]:
            for k, _ in json.loads(r["properties"], object_pairs_hook=lambda p: p):
                if k in RESERVED:
                    first = k
                    break
        assert got[key]["reserved_key"] == first
        assert got[key]["rejected"] == (first is not None)


@pytest.mark.parametrize("raw,text", [
    ("1.0", "1"), ("2.50", "2.5"), ("1e3", "1000"), ("-0.0", "0"), ("1e21", "1e+21"), ("1e-7", "1e-7"),
    ("0.000001", "0.000001"), ("123456789012345678901", "123456789012345680000"), ("-1.5e300", "-1.5e+300"),
    ("100", "100"), ("0.1", "0.1"), ("1e16", "10000000000000000"), ("5e-324", "5e-324"),
])
def test_browser_number_text(raw, text):
    assert js_number_text(raw) == text


def test_browser_string_conversion():
    rejected, props = stringify_object('{"a":[1,"a",[2,3],null],"b":{"x":1},"c":true,"d":"s","a2":[]}')
    assert not rejected
    assert props == {"a": "1,a,2,3,", "b": "[object Object]", "c": "true", "d": "s", "a2": ""}
    assert stringify_object('{"a":1,"b":null}') == (True, None)
    assert stringify_object('{"k":"x","k":"y"}') == (False, {"k": "y"})


def expected_stitching(identifies):
    links = {}
    for r in identifies:
        prev, new = r["prev_user_id"], r["new_user_id"]
        if not prev or not new or new == prev:
            continue
        cand = (r["event_time"], new)
        if prev not in links or cand > links[prev]:
            links[prev] = cand
    step = {k: v[1] for k, v in links.items()}
    ids = {x for r in identifies for x in (r["prev_user_id"], r["new_user_id"]) if x}
    out = {}
    for x in ids:
        path, seen = [x], {x: 0}
        while path[-1] in step and step[path[-1]] not in seen:
            seen[step[path[-1]]] = len(path)
            path.append(step[path[-1]])
        last = path[-1]
        if last in step:  # entered a cycle
            cycle = path[seen[step[last]]:]
            canonical = min(cycle)
        else:
            canonical = last
        out[x] = (canonical, path.index(canonical))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_identity_stitching(spark, folder):
    rows = pq.read_table(str(data_root() / folder / "identifies.parquet")).to_pylist()
    got = {r["user_id"]: (r["canonical_id"], r["hops"])
           for r in jobs.identity_stitching(spark, str(data_root() / folder)).collect()}
    assert got == expected_stitching(rows)


def test_identity_cycles_and_chains(spark):
    from beaconflow.operators.identity import identity_stitching

    t = dt.datetime(2026, 11, 1)
    # made-up id changes: a chain anon -> u1 -> u2, a cycle p -> q -> r -> p with a tail t -> p
    rows = [("anon", "u1", t), ("u1", "u2", t + dt.timedelta(1)), ("p", "q", t), ("q", "r", t), ("r", "p", t),
            ("t", "p", t), ("same", "same", t), ("x", None, t), ("y", "", t)]
    df = spark.createDataFrame(rows, "prev_user_id string, new_user_id string, event_time timestamp")
    got = {r["user_id"]: (r["canonical_id"], r["hops"]) for r in identity_stitching(df).collect()}
    assert got["anon"] == ("u2", 2) and got["u1"] == ("u2", 1) and got["u2"] == ("u2", 0)
    assert got["p"] == ("p", 0) and got["q"] == ("p", 2) and got["r"] == ("p", 1) and got["t"] == ("p", 1)
    assert got["same"] == ("same", 0) and got["x"] == ("x", 0) and got["y"] == ("y", 0)
