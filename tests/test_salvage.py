"""Salvaged records against a search of all runs of lines.  The feed files are
made up, with records cut off, nested and pretty-printed."""

from __future__ import annotations

import json
import random

from listing_lake.operators import feed, salvage


def _is_record(lines):
    text = "\n".join(lines).strip()
    if not lines[0].strip().startswith("{") or not lines[-1].strip().endswith(("}", "},")):
        return False
    try:
        return isinstance(json.loads(text.removesuffix(",")), dict)
    except ValueError:
        return False


def _expected(lines):
    """First and last line numbers of runs that lie in no longer one."""
    runs = [(i, j) for i in range(len(lines)) for j in range(i, len(lines)) if _is_record(lines[i:j + 1])]
    return sorted((i + 1, j + 1) for i, j in runs if not any((a, b) != (i, j) and a <= i and j <= b for a, b in runs))


def _file(draw):
    lines = []
    for _ in range(draw.randrange(1, 9)):
        record = {"product_id": draw.choice([1, 2.5, None, "a{b", "}\\\"{"]), "name": draw.choice(["x", "[", '"', "][", "é"])}
        if draw.random() < 0.4:
            record["badges"] = [{"code": 1}, {"code": "}"}, {}]
        text = json.dumps(record, indent=draw.choice([None, None, 0, 2]))
        if draw.random() < 0.3:
            text = text[:draw.randrange(len(text))] if draw.random() < 0.6 else text[draw.randrange(len(text)):]
        lines += [*(text + draw.choice(["", ","])).split("\n"), *draw.choice([[], [], [""], ["]["], ["]"], ["["], ["}"], ["{"]])]
    return lines


def test_equals_a_search_of_all_runs(spark, monkeypatch):
    monkeypatch.setattr(salvage, "CHUNK_LINES", 4)
    draw = random.Random(8)
    files = {f"f{i}": _file(draw) for i in range(250)}
    rows = [(name, n + 1, line) for name, lines in files.items() for n, line in enumerate(lines)]
    found = {name: [] for name in files}
    for r in salvage.salvage_records(spark.createDataFrame(rows, "object_name string, line_no int, line string")).collect():
        found[r["object_name"]].append((r["first_line_no"], r["last_line_no"]))
    for name, lines in files.items():
        assert sorted(found[name]) == _expected(lines), lines


def test_layout_does_not_matter(spark):
    record = {"product_id": "7", "name": "a", "price": 1.5, "available": 1, "other": {"deep": [1, {"x": 2}]}}
    flat, pretty = json.dumps(record), json.dumps(record, indent=3).split("\n")
    rows = [("flat", 1, flat), *(("pretty", n + 1, line) for n, line in enumerate(pretty))]
    lines = spark.createDataFrame(rows, "object_name string, line_no int, line string")
    found = {r["object_name"]: r for r in salvage.salvage_records(lines).collect()}
    assert found["flat"][3:] == found["pretty"][3:] and found["pretty"]["last_line_no"] == len(pretty)
    assert found["flat"][3:] == feed.read_lines(lines.where("object_name = 'flat'")).first()[:]
    assert salvage.salvage_records(lines.limit(0)).count() == 0
