"""The feed-line reports equal a line-by-line Python reading of every stored
feed line (json accepts bare NaN and rejects trailing text)."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

import pytest

from listing_lake.functions.schemas import BRONZE_FIELDS
from listing_lake.operators import feed
from listing_lake.sources import tables

FRAMING = {"", "[", "]", "]["}


def _normalized(line: str) -> str:
    text = line.strip()
    return text[:-1] if text.endswith(",") else text


def _record(text: str):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _accepts(value, kind: str) -> bool:
    number = isinstance(value, (int, float)) and not isinstance(value, bool)
    if kind == "text":
        return isinstance(value, str) or number
    if kind == "double":
        return number or value == "NaN"
    return isinstance(value, int) and not isinstance(value, bool) and -(2**31) <= value < 2**31


def _typed(value, kind: str):
    if value is None or not _accepts(value, kind):
        return None
    if kind == "text":
        return value if isinstance(value, str) else str(value)
    if kind == "double":
        return float("nan") if value == "NaN" else float(value)
    return value


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def lines(request, spark):
    from tests.conftest import data_dir

    df = tables.feed_lines(spark, data_dir(request.param))
    return df, df.collect()


def test_typed_rows(lines):
    df, rows = lines
    obj = rows[0]["object_name"]
    got = {r["line_no"]: r for r in feed.read_bronze_batch(df, obj).collect()}
    mine = [r for r in rows if r["object_name"] == obj and r["line"].strip() != ""]
    assert sorted(got) == sorted(r["line_no"] for r in mine)
    for r in mine:
        rec = _record(_normalized(r["line"])) or {}
        for name, kind in BRONZE_FIELDS:
            assert _same(got[r["line_no"]][name], _typed(rec.get(name), kind)), (r["line"], name)


def test_quarantine_framing_and_mismatches(lines):
    df, rows = lines
    reasons, frames, mismatches = {}, defaultdict(Counter), Counter()
    last = {}
    for r in rows:
        text = _normalized(r["line"])
        rec = _record(text)
        kind = "framing" if text in FRAMING else ("record" if rec is not None else "corrupt")
        f = frames[r["object_name"]]
        f["lines"] += 1
        f[kind] += 1
        f["arrays"] += text in ("[", "][")
        if r["object_name"] not in last or r["line_no"] > last[r["object_name"]][0]:
            last[r["object_name"]] = (r["line_no"], text)
        if kind == "framing":
            continue
        bad = [n for n, k in BRONZE_FIELDS if rec is not None and rec.get(n) is not None
               and not _accepts(rec[n], k)]
        for n in bad:
            mismatches[(r["object_name"], n)] += 1
        if kind == "corrupt":
            reasons[r["line_id"]] = "unparsable"
        elif rec.get("product_id") is None:
            reasons[r["line_id"]] = "missing_id"
        elif bad:
            reasons[r["line_id"]] = "bad_type"
    got = {r["line_id"]: r["reason"] for r in feed.quarantine_bad_lines(df).collect()}
    assert got == reasons
    audit = {r["object_name"]: r for r in feed.feed_framing_audit(df).collect()}
    for obj, f in frames.items():
        a = audit[obj]
        assert (a["lines"], a["record_lines"], a["framing_lines"], a["corrupt_lines"], a["arrays"]) == (
            f["lines"], f["record"], f["framing"], f["corrupt"], f["arrays"])
        assert a["truncated"] == (last[obj][1] != "]")
    got_mm = {(r["object_name"], r["field"]): r["mismatches"] for r in feed.type_mismatch_audit(df).collect()}
    assert got_mm == dict(mismatches)
