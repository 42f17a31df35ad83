"""Plain-Python statements of the feed, fetch and merge rules, row by row.

Used only by the tests as an independent check of the Spark jobs on small
tables: it loads whole tables into memory and loops, which the library never
does.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

import pandas as pd

TS = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}$")


def rows(path: str) -> list[dict]:
    df = pd.read_parquet(path)
    out = []
    for rec in df.to_dict("records"):
        out.append({k: (None if (v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT) else v)
                    for k, v in rec.items()})
    for r in out:
        for k, v in r.items():
            if isinstance(v, pd.Timestamp):
                r[k] = v.to_pydatetime()
    return out


def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63


def record_reason(e):
    """(reason, station_id, data, last_updated) of one parsed element."""
    if not isinstance(e, dict):
        return ("not_object", None, None, None)
    if not _is_int(e.get("station_id")):
        return ("bad_station_id", None, None, None)
    if "data" not in e:
        return ("missing_data", None, None, None)
    if "last_updated" not in e:
        return ("missing_last_updated", None, None, None)
    lu = e["last_updated"]
    ts = None
    if lu is not None:
        if not isinstance(lu, str) or not TS.match(lu):
            return ("bad_last_updated", None, None, None)
        try:
            ts = dt.datetime.strptime(lu.replace("T", " "), "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return ("bad_last_updated", None, None, None)
    data = None if e["data"] is None else json.dumps(e["data"])
    return (None, e["station_id"], data, ts)


def final_attempts(feed):
    best = {}
    for r in feed:
        k = (r["run_day"], r["endpoint"], r["page"])
        key = (r["fetched_at"], r["response_id"])
        if k not in best or key > (best[k]["fetched_at"], best[k]["response_id"]):
            best[k] = r
    out = {}
    for k, r in best.items():
        elements = None
        if r["http_status"] == 200 and r["body"] is not None:
            try:
                v = json.loads(r["body"])
                if isinstance(v, list):
                    elements = v
            except ValueError:
                pass
        reason = None
        if r["http_status"] != 200:
            reason = "http_status"
        elif elements is None:
            reason = "not_array"
        out[k] = (r, reason, elements)
    return out


def rejected_pages(feed):
    return [
        (k[0], k[1], k[2], r["response_id"], r["http_status"], reason)
        for k, (r, reason, _) in final_attempts(feed).items()
        if reason is not None
    ]


def parse_roster(feed):
    s = set()
    for k, (r, reason, elements) in final_attempts(feed).items():
        if reason is None and k[1] == "station_ids":
            for e in elements:
                if isinstance(e, dict) and _is_int(e.get("station_id")):
                    s.add((k[0], e["station_id"]))
    return s


def bulk_elements(feed):
    for k, (r, reason, elements) in final_attempts(feed).items():
        if reason is None and k[1] == "station_data":
            for pos, e in enumerate(elements):
                yield k[0], r, pos, e, record_reason(e)


def parse_bulk_records(feed):
    return [
        (day, r["response_id"], pos, r["fetched_at"], rr[1], rr[2], rr[3])
        for day, r, pos, e, rr in bulk_elements(feed)
        if rr[0] is None
    ]


def rejected_records(feed):
    return [
        (day, r["response_id"], pos, rr[0], json.dumps(e))
        for day, r, pos, e, rr in bulk_elements(feed)
        if rr[0] is not None
    ]


def missing_stations(feed):
    delivered = {(b[0], b[4]) for b in parse_bulk_records(feed)}
    return {x for x in parse_roster(feed) if x not in delivered}


def off_roster_stations(feed):
    roster = parse_roster(feed)
    counts = defaultdict(int)
    for b in parse_bulk_records(feed):
        counts[(b[0], b[4])] += 1
    return [(d, s, n) for (d, s), n in counts.items() if (d, s) not in roster]


def duplicate_feed_records(feed):
    groups = defaultdict(list)
    for b in parse_bulk_records(feed):
        groups[(b[0], b[4])].append(b)
    out = []
    for (d, s), bs in groups.items():
        if len(bs) >= 2:
            last = max(bs, key=lambda b: (b[3], b[1], b[2]))
            out.append((d, s, len(bs), last[6]))
    return out


def fetch_outcomes(feed, responses, max_attempts=6):
    by_key = defaultdict(list)
    for r in responses:
        if 1 <= r["attempt"] <= max_attempts:
            by_key[(r["run_day"], r["requested_station_id"])].append(r)
    out = []
    for day, sid in missing_stations(feed):
        tried = 0
        success = None
        last = None
        for r in sorted(by_key[(day, sid)], key=lambda r: (r["attempt"], r["response_id"])):
            tried += 1
            last = r
            rr = ("unparsed",)
            if r["http_status"] == 200 and r["body"] is not None:
                try:
                    rr = record_reason(json.loads(r["body"]))
                except ValueError:
                    pass
            if r["http_status"] == 200 and rr[0] is None:
                success = rr
                break
        if success:
            out.append((day, sid, tried, True, success[1], success[2], success[3], None))
        else:
            err = "no_response" if tried == 0 else (
                "invalid_record" if last["http_status"] == 200 else "http_error")
            out.append((day, sid, tried, False, None, None, None, err))
    return out


def gap_fill(feed, responses, state, run_days):
    """State as {station_id: (data, last_updated)} after the given run days, in order."""
    st = {r["station_id"]: (r["data"], r["last_updated"]) for r in state}
    for day in sorted(run_days):
        day_feed = [r for r in feed if r["run_day"] == day]
        bulk = sorted(parse_bulk_records(day_feed), key=lambda b: (b[3], b[1], b[2]))
        for b in bulk:
            st[b[4]] = (b[5], b[6])
        day_resp = [r for r in responses if r["run_day"] == day]
        for o in sorted(fetch_outcomes(day_feed, day_resp), key=lambda o: o[1]):
            if o[3]:
                st[o[4]] = (o[5], o[6])
    return st


def merge_observations(history, staging, start_day=None, end_day=None):
    """History rows after merging staging (optionally restricted to a day range)."""
    cols = ["station_id", "obs_day", "temp_min_c", "temp_max_c", "precip_mm", "readings", "last_updated"]
    staged = {tuple(r[c] for c in ["batch_id", "loaded_at"] + cols) for r in staging}
    if start_day is not None:
        staged = {s for s in staged if s[3] is not None and start_day <= s[3] <= end_day}
    winners = {}
    inserts = []
    for s in staged:
        row = s[2:]
        if row[0] is None or row[1] is None:
            inserts.append(row)
            continue
        k = (row[0], row[1])
        if k not in winners or s[1] > winners[k][0]:
            winners[k] = (s[1], row, s)
        elif s[1] == winners[k][0] and s != winners[k][2]:
            winners[k] = (s[1], row, s, "conflict")
    if any(len(w) == 4 for w in winners.values()):
        raise ValueError("conflicting staged rows")
    out = []
    for r in history:
        k = (r["station_id"], r["obs_day"])
        if k in winners:
            out.append(winners.pop(k)[1])
        else:
            out.append(tuple(r[c] for c in cols))
    out.extend(w[1] for w in winners.values())
    out.extend(inserts)
    return out


def apply_loads(history, staging):
    """Loads applied one by one: (report, revisions), by plain loops over rows as dicts."""
    values = ["temp_min_c", "temp_max_c", "precip_mm", "readings", "last_updated"]
    versions = [[dict(r), None, None] for r in history]
    current = {(v[0]["station_id"], v[0]["obs_day"]): v for v in versions if None not in (v[0]["station_id"], v[0]["obs_day"])}
    report = {}
    for load in sorted({r["loaded_at"] for r in staging}):
        rows = [dict(t) for t in {tuple(r.items()) for r in staging if r["loaded_at"] == load}]
        keys = [(r["station_id"], r["obs_day"]) for r in rows]
        for row, key in zip(rows, keys, strict=True):
            counts = report.setdefault((load, row["obs_day"]), dict(inserted=0, updated=0, unchanged=0, conflicting=0))
            new = [{c: row[c] for c in ("station_id", "obs_day", *values)}, load, None]
            if None not in key and keys.count(key) > 1:
                counts["conflicting"] += 1
            elif None in key or key not in current:
                counts["inserted"] += 1
                versions.append(new)
                if None not in key:
                    current[key] = new
            elif all(current[key][0][c] == row[c] for c in values):
                counts["unchanged"] += 1
            else:
                counts["updated"] += 1
                current[key][2] = load
                versions.append(new)
                current[key] = new
    return report, versions
