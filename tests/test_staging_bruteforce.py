"""Staging jobs against a plain-Python restatement of the staging rules."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

from tiffin import config
from tiffin import queries as Q

JOBS = {
    config.ORDER_USERS: "stage_order_users",
    config.RESTAURANTS: "stage_restaurants",
    config.ORDERS: "stage_orders",
    config.COURIERS: "stage_couriers",
    config.DELIVERIES: "stage_deliveries",
}


class Repeated(ValueError):
    pass


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Repeated(keys)
    return dict(pairs)


def _plain(v):
    if isinstance(v, dict):
        if set(v) == {"$oid"} and isinstance(v["$oid"], str):
            return v["$oid"]
        if set(v) == {"$date"} and isinstance(v["$date"], str):
            return v["$date"][:19].replace("T", " ")
        return {k: _plain(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v


def _canon(v):
    if isinstance(v, float) and v.is_integer():
        return int(v)
    if isinstance(v, dict):
        return {k: _canon(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_canon(x) for x in v]
    return v


def _time(v):
    if isinstance(v, dict) and "$date" in v:
        v = v["$date"]
    if not isinstance(v, str):
        return None
    try:
        return dt.datetime.fromisoformat(v.replace("Z", ""))
    except ValueError:
        return None


def brute_stage(path: str) -> dict:
    rows = set(tuple(r.values()) for r in pq.read_table(path).to_pylist())
    per_key: dict = {}
    for oid, text, loaded in rows:
        try:
            doc = json.loads(text, object_pairs_hook=_no_repeats)
        except ValueError:
            continue
        upd = _time(doc.get("update_ts")) if isinstance(doc, dict) else None
        per_key.setdefault(oid, []).append(((upd or loaded, loaded, text), doc, upd))
    out = {}
    for oid, versions in per_key.items():
        versions.sort(key=lambda v: v[0])
        (order, doc, upd) = versions[-1]
        if upd is None:
            content = json.dumps(_canon(doc), sort_keys=True)
            start = order[1]
            for o, d, _ in reversed(versions):
                if json.dumps(_canon(d), sort_keys=True) != content:
                    break
                start = o[1]
            upd = start
        out[oid] = (_plain(doc), upd)
    return out


@pytest.mark.parametrize("table", list(JOBS))
def test_staging_matches_plain_python(spark, odd, table):
    expected = brute_stage(os.path.join(odd, f"{table}.parquet"))
    got = {r.object_id: (json.loads(r.object_value), r.update_ts) for r in getattr(Q, JOBS[table])(spark, odd).collect()}
    assert set(got) == set(expected)
    for k, (doc, upd) in expected.items():
        assert got[k][1] == upd, k
        assert _canon(got[k][0]) == _canon(doc), k
