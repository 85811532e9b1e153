"""Plain-Python versions of the ingest, change, sync and request rules, for small tables.

Each function reads rows as Python objects and applies the rules one row at
a time, the slow and obvious way, so the Spark jobs can be checked against
an independent statement of the same rules.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

import pandas as pd

EPOCH = dt.date(1970, 1, 1)


def load(tables_dir: str, name: str) -> list[dict]:
    df = pd.read_parquet(f"{tables_dir}/{name}.parquet")
    rows = df.astype(object).where(df.notna(), None).to_dict("records")
    for r in rows:
        for k, v in r.items():
            if isinstance(v, pd.Timestamp):
                r[k] = v.to_pydatetime()
    return rows


def r2(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)


def r2f(x) -> float:
    return float(r2(x))


def _obj(text: str):
    try:
        v = json.loads(text, parse_float=Decimal)
    except (ValueError, TypeError):
        return None
    return v if isinstance(v, dict) else None


# ------------------------------------------------------------ device points


def fit_points(payloads: list[dict]) -> tuple[list[dict], dict]:
    """Dated readings and reject counts by reason (bad_json, no_points, bad_time)."""
    readings, counts = [], defaultdict(int)
    for p in payloads:
        o = _obj(p["payload"])
        if o is None:
            counts["bad_json"] += 1
            continue
        pts = o.get("point")
        if not isinstance(pts, list) or not pts:
            counts["no_points"] += 1
            continue
        for pos, pt in enumerate(pts):
            end = pt.get("endTimeNanos")
            if not isinstance(end, str) or not re.fullmatch(r"-?[0-9]+", end):
                counts["bad_time"] += 1
                continue
            n = int(end)
            day = EPOCH + dt.timedelta(days=(n // 1000) // 86_400_000_000)
            vals = pt.get("value")
            w = None
            if isinstance(vals, list) and vals and isinstance(vals[-1], dict) and vals[-1].get("fpVal") is not None:
                w = r2f(vals[-1]["fpVal"])
            readings.append({"user_id": p["user_id"], "entry_date": day, "end": n, "fetched_at": p["fetched_at"],
                             "payload_id": p["payload_id"], "position": pos, "weight": w})
    return readings, counts


def daily_from_points(payloads: list[dict]) -> tuple[dict, dict]:
    """{(user, day): weight} of days whose winning reading has a weight, and reject counts."""
    readings, counts = fit_points(payloads)
    best = {}
    for r in readings:
        k = (r["user_id"], r["entry_date"])
        order = (r["end"], r["fetched_at"], r["payload_id"], r["position"])
        if k not in best or order > best[k][0]:
            best[k] = (order, r["weight"])
    out = {}
    for k, (_, w) in best.items():
        if w is None:
            counts["no_weight"] += 1
        else:
            out[k] = w
    return out, counts


# -------------------------------------------------------------- map items


def daily_from_maps(payloads: list[dict]) -> tuple[dict, dict]:
    best, counts = {}, defaultdict(int)
    for p in payloads:
        o = _obj(p["payload"])
        if o is None:
            counts["bad_json"] += 1
            continue
        for key, val in o.items():
            try:
                day = dt.date.fromisoformat(key) if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", key) else None
            except ValueError:
                day = None
            if day is None:
                counts["bad_date"] += 1
                continue
            if isinstance(val, bool) or not isinstance(val, (int, Decimal, float)):
                counts["no_weight"] += 1
                continue
            k = (p["user_id"], day)
            order = (p["fetched_at"], p["payload_id"])
            if k not in best or order > best[k][0]:
                best[k] = (order, r2f(val))
    return {k: w for k, (_, w) in best.items()}, counts


# ---------------------------------------------------------- entry requests


def _request_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}(T00:00:00)?", text):
        return None
    try:
        return dt.date.fromisoformat(text[:10])
    except ValueError:
        return None


def check_requests(requests: list[dict]) -> tuple[list[dict], dict]:
    """Valid requests (typed, weight rounded) and {request_id: reason} for refused ones."""
    seen, valid, refused = set(), [], {}
    for r in requests:
        if r["request_id"] in seen:
            continue
        seen.add(r["request_id"])
        action = (r["action"] or "").strip().lower() if r["action"] is not None else None
        day = _request_date(r["entry_date"])
        w = r["weight"]
        if action not in ("insert", "update", "delete"):
            refused[r["request_id"]] = "bad_action"
        elif day is None:
            refused[r["request_id"]] = "bad_date"
        elif action != "delete" and w is None:
            refused[r["request_id"]] = "missing_weight"
        elif action != "delete" and day > r["requested_at"].astimezone(dt.timezone.utc).date():
            refused[r["request_id"]] = "future_date"
        elif action != "delete" and (w != w or w in (float("inf"), float("-inf"))):
            refused[r["request_id"]] = "bad_weight"
        elif action != "delete" and r2(w) <= 0:
            refused[r["request_id"]] = "not_positive"
        else:
            valid.append({**r, "action": action, "entry_date": day, "weight": None if action == "delete" else r2f(w)})
    return valid, refused


def apply_requests(stored: list[dict], requests: list[dict]) -> tuple[dict, dict]:
    table = {(s["user_id"], s["entry_date"]): s["weight"] for s in stored}
    valid, refused = check_requests(requests)
    for r in sorted(valid, key=lambda r: (r["requested_at"], r["request_id"])):
        k = (r["user_id"], r["entry_date"])
        if r["action"] == "insert":
            if k in table:
                refused[r["request_id"]] = "duplicate"
            else:
                table[k] = r["weight"]
        elif k not in table:
            refused[r["request_id"]] = "not_found"
        elif r["action"] == "update":
            table[k] = r["weight"]
        else:
            del table[k]
    return table, refused


# ------------------------------------------------------------------- sync


def sync(stored: list[dict], fit_payloads: list[dict], map_payloads: list[dict], sync_requests: list[dict]):
    keys = {(s["user_id"], s["entry_date"]) for s in stored}
    pairs = {(r["user_id"], r["source"]) for r in sync_requests if r["source"] in ("gfit", "mfp")}
    gfit_users = {u for u, s in pairs if s == "gfit"}
    mfp_users = {u for u, s in pairs if s == "mfp"}
    gfit, _ = daily_from_points([p for p in fit_payloads if p["user_id"] in gfit_users])
    mfp, _ = daily_from_maps([p for p in map_payloads if p["user_id"] in mfp_users])
    new = {k: w for k, w in gfit.items() if k not in keys}
    for k, w in mfp.items():
        if k not in keys and k not in new:
            new[k] = w
    report = {}
    for u, s in pairs:
        src = gfit if s == "gfit" else mfp
        e = [k for k in src if k[0] == u]
        n = [k for k in e if k not in keys]
        status = "no_data_received" if not e else "no_new_data" if not n else "sync_success"
        report[(u, s)] = (status, len(n) if status == "sync_success" else None)
    return new, report


def sync_refusals(sync_requests: list[dict], fit_payloads: list[dict], map_payloads: list[dict]) -> list[tuple]:
    """(user_id, source, reason, request_id, payload_id, position, item) of all that a sync refuses."""
    out, asked = [], {(r["user_id"], r["source"]) for r in sync_requests}
    out += [(r["user_id"], r["source"], "unknown_source", r["request_id"], None, None, None) for r in sync_requests if r["source"] not in ("gfit", "mfp")]
    best = {}
    for p in fit_payloads:
        if (user := p["user_id"], "gfit") not in asked:
            continue
        if (page := _obj(p["payload"])) is None:
            out.append((user, "gfit", "bad_json", None, p["payload_id"], None, None))
            continue
        for position, pt in enumerate(page.get("point") or []):
            end = pt.get("endTimeNanos")
            if not isinstance(end, str) or not re.fullmatch(r"-?[0-9]+", end):
                out.append((user, "gfit", "bad_time", None, p["payload_id"], position, None))
                continue
            values = pt.get("value") or []
            reading = (int(end), p["fetched_at"], p["payload_id"], position), bool(values) and values[-1].get("fpVal") is not None
            day = (user, int(end) // (86_400 * 10**9))
            best[day] = max(best.get(day, reading), reading)
    out += [(user, "gfit", "no_weight", None, order[2], order[3], None) for (user, _), (order, weighs) in best.items() if not weighs]
    for p in map_payloads:
        if (user := p["user_id"], "mfp") not in asked:
            continue
        if (items := _obj(p["payload"])) is None:
            out.append((user, "mfp", "bad_json", None, p["payload_id"], None, None))
            continue
        for item, value in items.items():
            try:
                dated = bool(re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", item) and dt.date.fromisoformat(item))
            except ValueError:
                dated = False
            if not dated or isinstance(value, bool) or not isinstance(value, (int, Decimal)):
                out.append((user, "mfp", "no_weight" if dated else "bad_date", None, p["payload_id"], None, item))
    return out


# ------------------------------------------------------------ weekly report


def _mean_h(values: list[int]) -> int:
    return int((Decimal(sum(values)) / len(values)).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))


def weekly_report(entries: list[tuple[dt.date, float]], goal: str, weeks_limit: int | None) -> list[tuple]:
    """Rows (week_start, avg, change, pct, calories, result) for one user's filtered entries."""
    weeks = defaultdict(list)
    for day, w in entries:
        weeks[day - dt.timedelta(days=day.weekday())].append(int(r2(w) * 100))
    order = sorted(weeks)
    avg = {wk: _mean_h(v) for wk, v in weeks.items()}
    rows = []
    for i, wk in enumerate(order):
        a = avg[wk]
        p = avg[order[i - 1]] if i else None
        c = a - p if p is not None else 0
        pc = 0 if not p else int((Decimal(c * 10000) / p).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))
        cal = int((Decimal(c * 100) / 9).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))
        rows.append([wk, a, c, pc, cal])
    if weeks_limit is not None:
        rows = rows[-(weeks_limit + 1):]
    out = []
    for i, (wk, a, c, pc, cal) in enumerate(rows):
        if i == 0:
            out.append((wk, a / 100, 0.0, 0.0, 0, None))
            continue
        ok = {"lose": c < 0, "gain": c > 0, "maintain": abs(c) <= 20}[goal]
        out.append((wk, a / 100, c / 100, pc / 100, cal, "positive" if ok else "negative"))
    return out


# ------------------------------------------------------------------ replay


def replay(stored: list[dict], entry_requests: list[dict], sync_requests: list[dict], fit_payloads: list[dict], map_payloads: list[dict], until=None):
    """The stored table after each request in turn, up to ``until``, and {(user, day): [[weight, set_by, request_id, from, to], ...]}."""
    table = {(s["user_id"], s["entry_date"]): s["weight"] for s in stored}
    history = defaultdict(list, {k: [[w, "stored", None, None, None]] for k, w in table.items()})
    valid, _ = check_requests(entry_requests)
    line = [(r["requested_at"], 0, r["request_id"], r) for r in valid]
    line += [(r["requested_at"], 1, r["request_id"], r) for r in sync_requests if r["source"] in ("gfit", "mfp")]

    def put(key, weight, by, r):
        if key in table:
            history[key][-1][-1] = r["requested_at"]
        table[key] = weight
        history[key].append([weight, by, r["request_id"], r["requested_at"], None])

    for at, is_sync, _, r in sorted(line, key=lambda x: x[:3]):
        if until is not None and at > until:
            break
        if is_sync:
            source, read = (fit_payloads, daily_from_points) if r["source"] == "gfit" else (map_payloads, daily_from_maps)
            for key, weight in read([p for p in source if p["user_id"] == r["user_id"] and p["fetched_at"] <= at])[0].items():
                if key not in table:
                    put(key, weight, r["source"], r)
            continue
        key = r["user_id"], r["entry_date"]
        if (r["action"] == "insert") == (key in table):
            continue
        if r["action"] == "delete":
            history[key][-1][-1] = at
            del table[key]
        else:
            put(key, r["weight"], r["action"], r)
    return table, history
