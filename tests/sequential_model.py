"""A slow, obvious, single-process model of every job, for cross-checking.

Everything here is written from the job definitions with plain Python loops:
lines are split with the standard ``csv`` module, logs are replayed file by
file with rollback, and pairs are compared pairwise.  It is only meant for
the small test tables.
"""

from __future__ import annotations

import csv
import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

INT_RE = re.compile(r"^ *[+-]?[0-9]+ *$")
TIME_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2})?$")


def split(line):
    return next(csv.reader([line]))


def p_int(text, bits=64):
    if text is None or not INT_RE.match(text):
        return None
    v = int(text.strip())
    lim = 2 ** (bits - 1)
    return v if -lim <= v < lim else None


def p_time(text):
    if text is None or not TIME_RE.match(text):
        return None
    fmt = "%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M"
    try:
        return dt.datetime.strptime(text, fmt)
    except ValueError:
        return None


def get(fields, i):
    return fields[i - 1] if len(fields) >= i else None


def load(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


class Data:
    def __init__(self, folder):
        self.folder = folder
        for name in ["airports", "aircraft", "passengers", "flights", "reservations",
                     "airport_feed", "aircraft_feed", "flight_log", "booking_log"]:
            setattr(self, name, load(folder, name))

    def lines(self, feed):
        """Distinct (batch, line) rows, non-empty, sorted."""
        seen = {}
        for r in getattr(self, feed):
            seen.setdefault((r["batch_id"], r["line_no"]), r)
        return [seen[k] for k in sorted(seen) if len(seen[k]["line"]) > 0]

    def all_distinct(self, feed):
        seen = {}
        for r in getattr(self, feed):
            seen.setdefault((r["batch_id"], r["line_no"]), r)
        return [seen[k] for k in sorted(seen)]


# -- parsing -----------------------------------------------------------------

def parse_airport_feed(d):
    out = []
    for r in d.lines("airport_feed"):
        f = split(r["line"])
        flag = get(f, 4)
        st = {"true": True, "false": False}.get(flag.lower()) if flag is not None else None
        out.append((r["batch_id"], r["line_no"], len(f), get(f, 1), get(f, 2), get(f, 3), st))
    return out


def parse_aircraft_feed(d):
    return [(r["batch_id"], r["line_no"], len(f), get(f, 1), get(f, 2), get(f, 3), p_int(get(f, 4), 32))
            for r in d.lines("aircraft_feed") for f in [split(r["line"])]]


def parse_flight_log(d):
    out = []
    for r in d.lines("flight_log"):
        f = split(r["line"])
        out.append((r["batch_id"], r["line_no"], f[0].upper(), len(f), p_int(get(f, 2)), get(f, 3), get(f, 4),
                    get(f, 5), p_time(get(f, 6)), p_time(get(f, 7)), get(f, 8)))
    return out


def parse_booking_log(d):
    return [(r["batch_id"], r["line_no"], f[0].upper(), len(f), p_int(get(f, 2)), p_int(get(f, 3)), get(f, 4))
            for r in d.lines("booking_log") for f in [split(r["line"])]]


def shape_rule(feed, f):
    n = len(f)
    first = f[0].upper()
    if feed == "airport_feed":
        if n != 4:
            return "field_count"
        if f[3].lower() not in ("true", "false"):
            return "bad_boolean"
    elif feed == "aircraft_feed":
        if n != 4:
            return "field_count"
    elif feed == "flight_log":
        if first not in ("CREATE", "UPDATE", "DELETE"):
            return "bad_action"
        if not ((first in ("CREATE", "UPDATE") and n == 8) or (first == "DELETE" and n == 2)):
            return "field_count"
    else:
        if n != 4:
            return "field_count"
        if first not in ("CREATE", "DELETE"):
            return "bad_action"
    return None


FEEDS = ["airport_feed", "aircraft_feed", "flight_log", "booking_log"]


def malformed_feed_lines(d):
    out = []
    for feed in FEEDS:
        for r in d.lines(feed):
            rule = shape_rule(feed, split(r["line"]))
            if rule:
                out.append((feed, r["batch_id"], r["line_no"], rule))
    return out


def flight_log_type_errors(d):
    out = []
    for r in d.lines("flight_log"):
        f = split(r["line"])
        if shape_rule("flight_log", f):
            continue
        b, n = r["batch_id"], r["line_no"]
        if p_int(f[1]) is None:
            out.append((b, n, "flight_id", "bad_type"))
        if f[0].upper() != "DELETE":
            if p_time(f[5]) is None:
                out.append((b, n, "departure_time", "bad_type"))
            if p_time(f[6]) is None:
                out.append((b, n, "arrival_time", "bad_type"))
            for name, i, lim in [("airline", 2, 255), ("source_airport", 3, 3), ("destination_airport", 4, 3),
                                 ("aircraft_id", 7, 64)]:
                if len(f[i].rstrip(" ")) > lim:
                    out.append((b, n, name, "too_long"))
    return out


def duplicate_feed_keys(d):
    out = []
    for feed, table, key in [("airport_feed", d.airports, "iata"), ("aircraft_feed", d.aircraft, "aircraft_id")]:
        stored = {r[key] for r in table}
        seen = set()
        for r in d.lines(feed):
            f = split(r["line"])
            if len(f) != 4:
                continue
            k = f[0]
            if k in stored:
                out.append((feed, r["batch_id"], r["line_no"], k, "stored"))
            elif k in seen:
                out.append((feed, r["batch_id"], r["line_no"], k, "earlier_line"))
            seen.add(k)
    return out


def _files(d, feed):
    land = {}
    for r in getattr(d, feed):
        b = r["batch_id"]
        land[b] = min(land.get(b, r["received_at"]), r["received_at"])
    return land


def late_batches(d):
    out = []
    for feed in FEEDS:
        land = _files(d, feed)
        for b, t in land.items():
            over = [t2 for b2, t2 in land.items() if b2 > b and t2 < t]
            if over:
                out.append((feed, b, t, len(over), (t - min(over)) / dt.timedelta(minutes=1)))
    return out


def duplicate_deliveries(d):
    out = []
    for feed in FEEDS:
        per = defaultdict(Counter)
        for r in getattr(d, feed):
            per[r["batch_id"]][r["line_no"]] += 1
        for b, c in per.items():
            if max(c.values()) > 1:
                out.append((feed, b, len(c), max(c.values()), sum(c.values()) - len(c)))
    return out


def daily_feed_quality(d):
    out = []
    for feed in FEEDS:
        land = _files(d, feed)
        agg = defaultdict(lambda: [0, 0, 0, 0])
        for b, t in land.items():
            agg[t.date()][0] += 1
        for r in d.all_distinct(feed):
            day = land[r["batch_id"]].date()
            if len(r["line"]) == 0:
                agg[day][2] += 1
            else:
                agg[day][1] += 1
                if shape_rule(feed, split(r["line"])):
                    agg[day][3] += 1
        out += [(feed, day, *v) for day, v in agg.items()]
    return out


# -- audits ------------------------------------------------------------------

def check_airports(d):
    out = []
    for r in d.airports:
        if r["airport_name"] is not None and len(r["airport_name"]) == 0:
            out.append((r["iata"], "name_empty"))
        if r["country"] is not None and len(r["country"]) == 0:
            out.append((r["iata"], "country_empty"))
        if len(r["iata"]) != 3 or r["iata"] != r["iata"].upper():
            out.append((r["iata"], "code_format"))
    return out


def check_aircraft(d):
    out = []
    for r in d.aircraft:
        if r["capacity"] is not None and r["capacity"] < 0:
            out.append((r["aircraft_id"], "capacity_negative"))
        for col, rule in [("aircraft_id", "id_empty"), ("model", "model_empty"), ("airline", "airline_empty")]:
            if r[col] is not None and len(r[col]) == 0:
                out.append((r["aircraft_id"], rule))
    return out


def check_passengers(d):
    return [(r["passenger_id"], "name_empty") for r in d.passengers
            if r["passenger_name"] is not None and len(r["passenger_name"]) == 0]


def check_flights(d):
    out = []
    for r in d.flights:
        if r["source_airport"] is not None and r["source_airport"] == r["destination_airport"]:
            out.append((r["flight_id"], "same_airports"))
        if r["airline"] is not None and len(r["airline"]) == 0:
            out.append((r["flight_id"], "airline_empty"))
        if r["departure_time"] is not None and r["arrival_time"] is not None and \
                not r["departure_time"] < r["arrival_time"]:
            out.append((r["flight_id"], "time_order"))
    return out


def orphan_flights(d):
    codes = {r["iata"] for r in d.airports}
    ids = {r["aircraft_id"] for r in d.aircraft}
    out = []
    for r in d.flights:
        if r["source_airport"] is not None and r["source_airport"] not in codes:
            out.append((r["flight_id"], "unknown_source", r["source_airport"]))
        if r["destination_airport"] is not None and r["destination_airport"] not in codes:
            out.append((r["flight_id"], "unknown_destination", r["destination_airport"]))
        if r["aircraft_id"] is not None and r["aircraft_id"] not in ids:
            out.append((r["flight_id"], "unknown_aircraft", r["aircraft_id"]))
    return out


def orphan_reservations(d):
    ps = {r["passenger_id"] for r in d.passengers}
    fs = {r["flight_id"] for r in d.flights}
    out = []
    for r in d.reservations:
        if r["passenger_id"] not in ps:
            out.append((r["passenger_id"], r["flight_id"], "unknown_passenger"))
        if r["flight_id"] not in fs:
            out.append((r["passenger_id"], r["flight_id"], "unknown_flight"))
    return out


def international_violations(d):
    ap = {r["iata"]: r for r in d.airports}
    out = []
    for r in d.flights:
        s, t = ap.get(r["source_airport"]), ap.get(r["destination_airport"])
        if s and t and s["country"] is not None and t["country"] is not None and s["country"] != t["country"] \
                and (s["international_status"] is False or t["international_status"] is False):
            out.append((r["flight_id"], r["source_airport"], r["destination_airport"], s["country"], t["country"]))
    return out


def airline_mismatches(d):
    ac = {r["aircraft_id"]: r for r in d.aircraft}
    return [(r["flight_id"], r["aircraft_id"], r["airline"], ac[r["aircraft_id"]]["airline"]) for r in d.flights
            if r["aircraft_id"] in ac and r["airline"] is not None and ac[r["aircraft_id"]]["airline"] is not None
            and r["airline"] != ac[r["aircraft_id"]]["airline"]]


def seats(d):
    return Counter(r["flight_id"] for r in d.reservations)


def overbooked_flights(d):
    ac = {r["aircraft_id"]: r for r in d.aircraft}
    s = seats(d)
    out = []
    for r in d.flights:
        a = ac.get(r["aircraft_id"])
        if a and a["capacity"] is not None and s[r["flight_id"]] > a["capacity"]:
            out.append((r["flight_id"], r["aircraft_id"], a["capacity"], s[r["flight_id"]]))
    return out


# -- rotations ---------------------------------------------------------------

def _sort_key(r):
    return (r["departure_time"] is None, r["departure_time"] or dt.datetime.min, r["flight_id"])


def rotations(flights):
    rot = defaultdict(list)
    for r in flights:
        if r["aircraft_id"] is not None:
            rot[r["aircraft_id"]].append(r)
    for legs in rot.values():
        legs.sort(key=_sort_key)
    return rot


def _minutes(a, b):
    if a is None or b is None:
        return None
    return (b - a) / dt.timedelta(minutes=1)


def rotation_faults(legs):
    """(continuity rows, turnaround rows) for one sorted rotation."""
    cont, turn = [], []
    for i in range(1, len(legs) - 1):
        p, c, n = legs[i - 1], legs[i], legs[i + 1]
        if p["destination_airport"] is not None and n["source_airport"] is not None:
            if c["source_airport"] is None or c["source_airport"] != p["destination_airport"] or \
                    c["destination_airport"] is None or c["destination_airport"] != n["source_airport"]:
                cont.append((c["aircraft_id"], c["flight_id"], p["destination_airport"], c["source_airport"],
                             c["destination_airport"], n["source_airport"]))
        if p["arrival_time"] is not None and n["departure_time"] is not None:
            gb, ga = _minutes(p["arrival_time"], c["departure_time"]), _minutes(c["arrival_time"], n["departure_time"])
            if gb is None or ga is None or not (gb > 60 and ga > 60):
                turn.append((c["aircraft_id"], c["flight_id"], gb, ga))
    return cont, turn


def rotation_legs(d):
    out = []
    for a, legs in rotations(d.flights).items():
        for i, r in enumerate(legs):
            p = legs[i - 1] if i > 0 else None
            n = legs[i + 1] if i + 1 < len(legs) else None
            out.append((a, r["flight_id"], i + 1, len(legs), p and p["destination_airport"], p and p["arrival_time"],
                        n and n["source_airport"], n and n["departure_time"]))
    return out


def continuity_violations(d):
    return [row for legs in rotations(d.flights).values() for row in rotation_faults(legs)[0]]


def turnaround_violations(d):
    return [row for legs in rotations(d.flights).values() for row in rotation_faults(legs)[1]]


def rotation_verdicts(d):
    out = []
    for a, legs in rotations(d.flights).items():
        c, t = rotation_faults(legs)
        out.append((a, len(legs), len(c), len(t), not c and not t))
    return out


def aircraft_ground_times(d):
    out = []
    for a, legs in rotations(d.flights).items():
        gaps = [_minutes(legs[i]["arrival_time"], legs[i + 1]["departure_time"]) for i in range(len(legs) - 1)]
        gaps = [g for g in gaps if g is not None]
        if gaps:
            out.append((a, len(gaps), min(gaps), sum(gaps) / len(gaps), sum(1 for g in gaps if g <= 60)))
    return out


# -- reports -----------------------------------------------------------------

def _duration(dep, arr):
    if dep is None or arr is None:
        return None
    us = (arr - dep) // dt.timedelta(microseconds=1)
    q, r = divmod(abs(us), 60_000_000)
    m = q + (1 if r * 2 >= 60_000_000 else 0)
    return m if us >= 0 else -m


def reportable(d):
    ap = {r["iata"]: r for r in d.airports}
    ac = {(r["aircraft_id"], r["airline"]): r for r in d.aircraft if r["aircraft_id"] is not None}
    out = {}
    for r in d.flights:
        s, t = ap.get(r["source_airport"]), ap.get(r["destination_airport"])
        a = ac.get((r["aircraft_id"], r["airline"])) if r["airline"] is not None else None
        if s and t and a:
            out[r["flight_id"]] = (r["flight_id"], r["airline"], s["airport_name"], t["airport_name"],
                                   r["departure_time"], r["arrival_time"],
                                   _duration(r["departure_time"], r["arrival_time"]), r["aircraft_id"], a["model"],
                                   a["capacity"])
    return out


def flight_board(d):
    s = seats(d)
    rows = [(*v, s[k]) for k, v in reportable(d).items()]
    return sorted(rows, key=lambda r: (r[4] is None, r[4] or dt.datetime.min, r[0]))


def _half_even_hours(us):
    q, r = divmod(us, 3_600_000_000)
    if r * 2 > 3_600_000_000 or (r * 2 == 3_600_000_000 and q % 2 == 1):
        q += 1
    return q


def fleet_utilisation(d):
    s = seats(d)
    per = defaultdict(list)
    for r in d.flights:
        if r["aircraft_id"] is not None and r["airline"] is not None:
            per[(r["aircraft_id"], r["airline"])].append(r)
    out = []
    for a in d.aircraft:
        fl = per.get((a["aircraft_id"], a["airline"]), []) if a["airline"] is not None else []
        n = len(fl)
        us = [(f["arrival_time"] - f["departure_time"]) // dt.timedelta(microseconds=1) for f in fl
              if f["arrival_time"] is not None and f["departure_time"] is not None]
        hours = 0 if n == 0 else (_half_even_hours(sum(us)) if us else None)
        avg = 0.0 if n == 0 else sum(s[f["flight_id"]] for f in fl) / n
        out.append((a["aircraft_id"], a["airline"], a["model"], n, hours, avg, a["capacity"]))
    return sorted(out, key=lambda r: r[0].encode("utf-8"))


def passenger_itinerary(d, pid):
    if pid not in {r["passenger_id"] for r in d.passengers}:
        raise KeyError(pid)
    rep = reportable(d)
    rows = [rep[r["flight_id"]][:9] for r in d.reservations if r["passenger_id"] == pid and r["flight_id"] in rep]
    return sorted(rows, key=lambda r: (r[4] is None, r[4] or dt.datetime.min, r[0]))


def all_itineraries(d):
    rep = reportable(d)
    ps = {r["passenger_id"] for r in d.passengers}
    return [(r["passenger_id"], *rep[r["flight_id"]][:9]) for r in d.reservations
            if r["passenger_id"] in ps and r["flight_id"] in rep]


def py_ts(v):
    return "None" if v is None else str(v)


def flight_board_text(d):
    out = []
    for r in flight_board(d):
        fid, airline, sn, dn, dep, arr, dur, acid, model, cap, sf = r
        text = "\n".join([f"Flight {fid} ({airline}):", f"    [{py_ts(dep)}] - [{py_ts(arr)}] ({dur} minutes)",
                          f"    {sn} -> {dn}", f"    {acid} ({model}): {sf}/{cap} seats booked"])
        out.append((fid, dep, text))
    return out


def fleet_report_text(d):
    out = []
    for a, airline, model, n, h, avg, cap in fleet_utilisation(d):
        text = "\n".join([f"{a:<5} ({model}): {airline}", f"    Number of flights : {n}",
                          f"    Total flight hours: {h}", f"    Average passengers: ({avg:.2f}/{cap})"])
        out.append((a, text))
    return out


def itinerary_text(d, pid):
    name = {r["passenger_id"]: r["passenger_name"] for r in d.passengers}[pid]
    lines = [f"Itinerary for {pid} ({name})"]
    for fid, airline, sn, dn, dep, arr, dur, acid, model in passenger_itinerary(d, pid):
        lines += [f"Flight {fid:<4} ({airline}):", f"    [{py_ts(dep)}] - [{py_ts(arr)}] ({dur} minutes)",
                  f"    {sn} -> {dn} ({acid}: {model})"]
    return [(i + 1, t) for i, t in enumerate(lines)]


def route_load_factors(d):
    s = seats(d)
    ac = {(r["aircraft_id"], r["airline"]): r for r in d.aircraft}
    agg = {}
    for r in d.flights:
        a = ac.get((r["aircraft_id"], r["airline"])) if r["aircraft_id"] is not None and r["airline"] is not None \
            else None
        if not a:
            continue
        k = (r["source_airport"], r["destination_airport"])
        v = agg.setdefault(k, [0, None, 0])
        v[0] += 1
        if a["capacity"] is not None:
            v[1] = (v[1] or 0) + a["capacity"]
        v[2] += s[r["flight_id"]]
    return [(k[0], k[1], v[0], v[1], v[2], (v[2] / v[1]) if v[1] else None) for k, v in agg.items()]


def airline_summary(d):
    s = seats(d)
    agg = {}
    for a in d.aircraft:
        agg.setdefault(a["airline"], [0, 0, 0, 0])[0] += 1
    for r in d.flights:
        v = agg.setdefault(r["airline"], [0, 0, 0, 0])
        v[1] += 1
        if r["departure_time"] is not None and r["arrival_time"] is not None:
            v[2] += (r["arrival_time"] - r["departure_time"]) // dt.timedelta(microseconds=1)
        v[3] += s[r["flight_id"]]
    return [(k, v[0], v[1], v[2] / 3.6e9, v[3]) for k, v in agg.items()]


def airport_daily_traffic(d):
    s = seats(d)
    agg = defaultdict(lambda: [0, 0, 0])
    for r in d.flights:
        if r["source_airport"] is not None and r["departure_time"] is not None:
            v = agg[(r["source_airport"], r["departure_time"].date())]
            v[0] += 1
            v[2] += s[r["flight_id"]]
        if r["destination_airport"] is not None and r["arrival_time"] is not None:
            agg[(r["destination_airport"], r["arrival_time"].date())][1] += 1
    return [(k[0], k[1], *v) for k, v in agg.items()]


def top_routes_by_bookings(d):
    s = seats(d)
    agg = defaultdict(lambda: [0, 0])
    for r in d.flights:
        if r["source_airport"] is not None and r["destination_airport"] is not None:
            v = agg[(r["source_airport"], r["destination_airport"])]
            v[0] += s[r["flight_id"]]
            v[1] += 1
    ranked = sorted(agg.items(), key=lambda kv: (-kv[1][0], kv[0][0].encode(), kv[0][1].encode()))[:10]
    return [(i + 1, k[0], k[1], v[0], v[1]) for i, (k, v) in enumerate(ranked)]


def _trips(d):
    fl = {r["flight_id"]: r for r in d.flights if r["departure_time"] is not None}
    per = defaultdict(list)
    for r in d.reservations:
        if r["flight_id"] in fl:
            per[r["passenger_id"]].append(fl[r["flight_id"]])
    return per


def passenger_connections(d):
    out = []
    for p, legs in _trips(d).items():
        legs.sort(key=lambda r: (r["departure_time"], r["flight_id"]))
        for a, b in zip(legs, legs[1:]):
            same = None if a["destination_airport"] is None or b["source_airport"] is None else \
                a["destination_airport"] == b["source_airport"]
            out.append((p, a["flight_id"], b["flight_id"], _minutes(a["arrival_time"], b["departure_time"]), same))
    return out


def passenger_double_bookings(d):
    out = []
    for p, legs in _trips(d).items():
        legs = [r for r in legs if r["arrival_time"] is not None and r["departure_time"] < r["arrival_time"]]
        pairs, involved = 0, set()
        for i in range(len(legs)):
            for j in range(i + 1, len(legs)):
                a, b = legs[i], legs[j]
                if a["departure_time"] < b["arrival_time"] and b["departure_time"] < a["arrival_time"]:
                    pairs += 1
                    involved |= {a["flight_id"], b["flight_id"]}
        if pairs:
            out.append((p, pairs, len(involved)))
    return out


def airport_reachability(d):
    codes = {r["iata"] for r in d.airports}
    adj = defaultdict(set)
    for r in d.flights:
        a, b = r["source_airport"], r["destination_airport"]
        if a in codes and b in codes and a != b:
            adj[a].add(b)
    out = []
    for s in list(adj):
        dist = {s: 0}
        frontier = [s]
        while frontier:
            nxt = []
            for u in frontier:
                for v in adj.get(u, ()):
                    if v not in dist:
                        dist[v] = dist[u] + 1
                        nxt.append(v)
            frontier = nxt
        out += [(s, t, h) for t, h in dist.items() if t != s]
    return out


def passengers_per_airport(d):
    fl = {r["flight_id"]: r["source_airport"] for r in d.flights if r["source_airport"] is not None}
    agg = defaultdict(list)
    for r in d.reservations:
        if r["flight_id"] in fl:
            agg[fl[r["flight_id"]]].append(r["passenger_id"])
    return {a: (len(v), len(set(v))) for a, v in agg.items()}


def durations_by_airline(d):
    agg = defaultdict(list)
    for r in d.flights:
        m = _minutes(r["departure_time"], r["arrival_time"])
        if m is not None:
            agg[r["airline"]].append(m)
    return {k: sorted(v) for k, v in agg.items()}


# -- merges and per-line questions (every well-formed line applies) ------------

def wf_flight_lines(d):
    out = []
    for r in d.lines("flight_log"):
        f = split(r["line"])
        act = f[0].upper()
        fid = p_int(get(f, 2))
        if fid is None:
            continue
        if act in ("CREATE", "UPDATE") and len(f) == 8:
            dep, arr = p_time(f[5]), p_time(f[6])
            if dep is None or arr is None:
                continue
            row = {"flight_id": fid, "airline": f[2], "source_airport": f[3], "destination_airport": f[4],
                   "departure_time": dep, "arrival_time": arr, "aircraft_id": f[7]}
            out.append((r["batch_id"], r["line_no"], act, fid, row))
        elif act == "DELETE" and len(f) == 2:
            out.append((r["batch_id"], r["line_no"], act, fid, None))
    return out


def wf_booking_lines(d):
    out = []
    for r in d.lines("booking_log"):
        f = split(r["line"])
        act = f[0].upper()
        if len(f) != 4 or act not in ("CREATE", "DELETE"):
            continue
        fid, pid = p_int(f[1]), p_int(f[2])
        if fid is None or pid is None:
            continue
        out.append((r["batch_id"], r["line_no"], act, fid, pid, f[3]))
    return out


FLIGHT_COLS = ["flight_id", "airline", "source_airport", "destination_airport", "departure_time",
               "arrival_time", "aircraft_id"]


def _flight_tuple(r):
    return tuple(r[c] for c in FLIGHT_COLS)


def merge_flight_changes(d):
    state = {r["flight_id"]: r for r in d.flights}
    for b, n, act, fid, row in wf_flight_lines(d):
        if act == "DELETE":
            state.pop(fid, None)
        else:
            state[fid] = row
    return [_flight_tuple(r) for r in state.values()]


def merge_booking_changes(d):
    state = {(r["passenger_id"], r["flight_id"]) for r in d.reservations}
    for b, n, act, fid, pid, name in wf_booking_lines(d):
        if act == "CREATE":
            state.add((pid, fid))
        else:
            state.discard((pid, fid))
    return list(state)


def register_new_passengers(d):
    stored = {r["passenger_id"] for r in d.passengers}
    agg = {}
    for b, n, act, fid, pid, name in wf_booking_lines(d):
        if act == "CREATE" and pid not in stored:
            v = agg.setdefault(pid, [name, 0, set()])
            v[1] += 1
            v[2].add(name)
    return [(p, v[0], v[1], len(v[2])) for p, v in agg.items()]


def flight_line_questions(d):
    """missing deletes, interior deletes, booked deletes, undersized updates."""
    state = {r["flight_id"]: r for r in d.flights}
    s = seats(d)
    caps = {r["aircraft_id"]: r["capacity"] for r in d.aircraft}
    missing, interior, booked, undersized = [], [], [], []
    for b, n, act, fid, row in wf_flight_lines(d):
        if act == "DELETE":
            if s[fid] > 0:
                booked.append((b, n, fid, s[fid]))
            if fid not in state:
                missing.append((b, n, fid))
            else:
                a = state[fid]["aircraft_id"]
                if a is not None:
                    legs = sorted((r for r in state.values() if r["aircraft_id"] == a), key=_sort_key)
                    pos = [r["flight_id"] for r in legs].index(fid)
                    if 0 < pos < len(legs) - 1:
                        interior.append((b, n, fid, a))
                del state[fid]
        else:
            if act == "UPDATE" and fid in state and row["aircraft_id"] in caps and \
                    caps[row["aircraft_id"]] is not None and s[fid] > caps[row["aircraft_id"]]:
                undersized.append((b, n, fid, row["aircraft_id"], caps[row["aircraft_id"]], s[fid]))
            state[fid] = row
    return missing, interior, booked, undersized


def booking_line_questions(d):
    """missing booking deletes, full flight requests, name conflicts."""
    held = {(r["passenger_id"], r["flight_id"]) for r in d.reservations}
    count = Counter(r["flight_id"] for r in d.reservations)
    caps = {r["aircraft_id"]: r["capacity"] for r in d.aircraft}
    fcap = {r["flight_id"]: caps.get(r["aircraft_id"]) for r in d.flights if r["aircraft_id"] in caps}
    known = {r["passenger_id"]: r["passenger_name"] for r in d.passengers}
    missing, full, conflicts = [], [], []
    for b, n, act, fid, pid, name in wf_booking_lines(d):
        if act == "DELETE":
            if (pid, fid) not in held:
                missing.append((b, n, pid, fid))
            else:
                held.discard((pid, fid))
                count[fid] -= 1
        else:
            cap = fcap.get(fid)
            if cap is not None and count[fid] > 0 and count[fid] >= cap:
                full.append((b, n, fid, count[fid], cap))
            if pid in known:
                if known[pid] != name:
                    conflicts.append((b, n, pid, known[pid], name))
            else:
                known[pid] = name
            if (pid, fid) not in held:
                held.add((pid, fid))
                count[fid] += 1
    return missing, full, conflicts


# -- all-or-nothing replays ----------------------------------------------------

def _by_file(lines):
    files = defaultdict(list)
    for r in lines:
        files[r["batch_id"]].append(r)
    return files


def _verdict_rows(d, feed, first_bad):
    per = defaultdict(int)
    for r in d.all_distinct(feed):
        per[r["batch_id"]] += 1 if len(r["line"]) > 0 else 0
    return [(b, first_bad.get(b) is None, first_bad.get(b), n) for b, n in per.items()]


def load_dimension(d, feed):
    if feed == "airport_feed":
        table, key = d.airports, "iata"
    else:
        table, key = d.aircraft, "aircraft_id"
    keys = {r[key] for r in table}
    added, first_bad = [], {}
    for b, lines in sorted(_by_file(d.lines(feed)).items()):
        new_keys, rows = set(), []
        for r in sorted(lines, key=lambda r: r["line_no"]):
            f = split(r["line"])
            bad = len(f) != 4
            if not bad and feed == "airport_feed":
                code, name, country, flag = f
                bad = (flag.lower() not in ("true", "false") or len(code.rstrip(" ")) > 3
                       or len(name.rstrip(" ")) > 255 or len(country.rstrip(" ")) > 255 or name == ""
                       or country == "" or len(code) != 3 or code != code.upper())
                row = (code, name, country, flag.lower() == "true")
            elif not bad:
                aid, airline, model, cap = f
                capv = p_int(cap, 32)
                bad = (capv is None or len(aid.rstrip(" ")) > 64 or len(airline.rstrip(" ")) > 255
                       or len(model.rstrip(" ")) > 255 or capv < 0 or aid == "" or airline == "" or model == "")
                row = (aid, airline, model, capv)
            if not bad and (f[0] in keys or f[0] in new_keys):
                bad = True
            if bad:
                first_bad[b] = r["line_no"]
                break
            new_keys.add(f[0])
            rows.append(row)
        if b not in first_bad:
            keys |= new_keys
            added += rows
    cols = ["iata", "airport_name", "country", "international_status"] if feed == "airport_feed" else \
        ["aircraft_id", "airline", "model", "capacity"]
    table_rows = [tuple(r[c] for c in cols) for r in table] + added
    return table_rows, _verdict_rows(d, feed, first_bad)


def replay_bookings(d):
    held = {(r["passenger_id"], r["flight_id"]) for r in d.reservations}
    count = Counter(r["flight_id"] for r in d.reservations)
    caps = {r["aircraft_id"]: r["capacity"] for r in d.aircraft}
    flights = {r["flight_id"]: r for r in d.flights}
    names = {r["passenger_id"]: r["passenger_name"] for r in d.passengers}
    stored = set(names)
    first_bad, rules = {}, {}

    def judge(f, undo):
        if len(f) != 4:
            return "field_count"
        act = f[0].upper()
        if act not in ("CREATE", "DELETE"):
            return "bad_action"
        fid, pid = p_int(f[1]), p_int(f[2])
        if pid is None or (act == "DELETE" and fid is None):
            return "bad_type"
        if act == "DELETE":
            if (pid, fid) not in held:
                return "missing_delete"
            held.discard((pid, fid))
            count[fid] -= 1
            undo.append(("del", (pid, fid)))
            return None
        name = f[3]
        if len(name) == 0:
            return "name_empty"
        if len(name) > 1000:
            return "name_too_long"
        if pid in names and names[pid] != name:
            return "name_conflict"
        if fid is None:
            return "bad_type"
        fl = flights.get(fid)
        cap = caps.get(fl["aircraft_id"]) if fl else None
        if cap is not None and count[fid] > 0 and count[fid] >= cap:
            return "flight_full"
        if (pid, fid) in held:
            return "duplicate_key"
        if fl is None:
            return "unknown_flight"
        if pid not in names:
            names[pid] = name
            undo.append(("name", pid))
        held.add((pid, fid))
        count[fid] += 1
        undo.append(("add", (pid, fid)))
        return None

    for b, lines in sorted(_by_file(d.lines("booking_log")).items()):
        undo = []
        for r in sorted(lines, key=lambda r: r["line_no"]):
            rule = judge(split(r["line"]), undo)
            if rule:
                first_bad[b], rules[b] = r["line_no"], rule
                break
        if b in first_bad:
            for kind, x in reversed(undo):
                if kind == "name":
                    del names[x]
                elif kind == "add":
                    held.discard(x)
                    count[x[1]] -= 1
                else:
                    held.add(x)
                    count[x[1]] += 1
    rejections = [(b, first_bad[b], rules[b]) for b in first_bad]
    return held, names, _verdict_rows(d, "booking_log", first_bad), rejections


def replay_flights(d):
    state = {r["flight_id"]: r for r in d.flights}
    ap = {r["iata"]: r for r in d.airports}
    ac = {r["aircraft_id"]: r for r in d.aircraft}
    s = seats(d)
    first_bad, rules = {}, {}

    def rotation_rule(a):
        legs = sorted((r for r in state.values() if r["aircraft_id"] == a), key=_sort_key)
        c, t = rotation_faults(legs)
        return "continuity" if c else ("turnaround" if t else None)

    def judge(f, undo):
        act = f[0].upper()
        rule = shape_rule("flight_log", f)
        if rule:
            return rule
        fid = p_int(f[1])
        if fid is None:
            return "bad_type"
        if act == "DELETE":
            cur = state.get(fid)
            if cur is None:
                return "missing_delete"
            if cur["aircraft_id"] is not None:
                legs = sorted((x for x in state.values() if x["aircraft_id"] == cur["aircraft_id"]), key=_sort_key)
                pos = [x["flight_id"] for x in legs].index(fid)
                if 0 < pos < len(legs) - 1:
                    return "interior_delete"
            if s[fid] > 0:
                return "flight_has_bookings"
            undo.append((fid, state.pop(fid)))
            return None
        dep, arr = p_time(f[5]), p_time(f[6])
        if dep is None or arr is None:
            return "bad_type"
        if act == "UPDATE" and fid not in state:
            return None
        s_ap, d_ap, plane = ap.get(f[3]), ap.get(f[4]), ac.get(f[7])
        if act == "UPDATE" and plane is not None and plane["capacity"] is not None and s[fid] > plane["capacity"]:
            return "undersized_aircraft"
        if plane is not None and plane["airline"] is not None and plane["airline"] != f[2]:
            return "airline_mismatch"
        if s_ap and d_ap and s_ap["country"] is not None and d_ap["country"] is not None \
                and s_ap["country"] != d_ap["country"] \
                and (s_ap["international_status"] is False or d_ap["international_status"] is False):
            return "international"
        if f[3] == f[4]:
            return "same_airports"
        if f[2] == "":
            return "airline_empty"
        if not dep < arr:
            return "time_order"
        if act == "CREATE" and fid in state:
            return "duplicate_key"
        if s_ap is None:
            return "unknown_source"
        if d_ap is None:
            return "unknown_destination"
        if plane is None:
            return "unknown_aircraft"
        undo.append((fid, state.get(fid)))
        state[fid] = {"flight_id": fid, "airline": f[2], "source_airport": f[3], "destination_airport": f[4],
                      "departure_time": dep, "arrival_time": arr, "aircraft_id": f[7]}
        return rotation_rule(f[7])

    for b, lines in sorted(_by_file(d.lines("flight_log")).items()):
        undo = []
        for r in sorted(lines, key=lambda r: r["line_no"]):
            rule = judge(split(r["line"]), undo)
            if rule:
                first_bad[b], rules[b] = r["line_no"], rule
                break
        if b in first_bad:
            for fid, old in reversed(undo):
                if old is None:
                    state.pop(fid, None)
                else:
                    state[fid] = old
    rejections = [(b, first_bad[b], rules[b]) for b in first_bad]
    return [_flight_tuple(r) for r in state.values()], _verdict_rows(d, "flight_log", first_bad), rejections


def booking_activity(d):
    agg = defaultdict(lambda: [0, 0, 0, 0])
    for r in d.lines("booking_log"):
        hour = r["received_at"].replace(minute=0, second=0, microsecond=0)
        f = split(r["line"])
        act = f[0].upper()
        fid = p_int(get(f, 2))
        pid = p_int(get(f, 3))
        v = agg[hour]
        if len(f) == 4 and act in ("CREATE", "DELETE") and fid is not None and pid is not None:
            v[0 if act == "CREATE" else 1] += 1
            if pid == 500:
                v[3] += 1
        else:
            v[2] += 1
    return [(h, *v) for h, v in agg.items()]


def seat_counts(d):
    return list(Counter(f for p, f in merge_booking_changes(d)).items())


def passenger_trip_chains(d):
    fl = {r["flight_id"]: r for r in d.flights if r["departure_time"] is not None and r["arrival_time"] is not None}
    per = defaultdict(list)
    for r in d.reservations:
        if r["flight_id"] in fl:
            per[r["passenger_id"]].append(fl[r["flight_id"]])
    out = []
    for p, legs in per.items():
        legs.sort(key=lambda r: (r["departure_time"], r["flight_id"]))
        trip = [legs[0]]
        for prev, cur in zip(legs, legs[1:]):
            gap = _minutes(prev["arrival_time"], cur["departure_time"])
            if prev["destination_airport"] is not None and prev["destination_airport"] == cur["source_airport"] \
                    and 0 <= gap <= 24 * 60:
                trip.append(cur)
            else:
                out.append(_trip_row(p, trip))
                trip = [cur]
        out.append(_trip_row(p, trip))
    return out


def missing_direct_routes(d):
    direct = {(r["source_airport"], r["destination_airport"]) for r in d.flights}
    known = {r["flight_id"]: r for r in d.flights if None not in [r[c] for c in MOVABLE]}
    booked = defaultdict(list)
    for p, f in {(r["passenger_id"], r["flight_id"]) for r in d.reservations}:
        if f in known:
            booked[p].append(known[f])
    routes = defaultdict(list)
    for p, legs in booked.items():
        legs.sort(key=lambda r: (r["departure_time"], r["flight_id"]))
        start = 0
        for i, leg in enumerate(legs):
            after = legs[i + 1] if i + 1 < len(legs) else None
            if after is None or after["source_airport"] != leg["destination_airport"] \
                    or not 0 <= _minutes(leg["arrival_time"], after["departure_time"]) <= 24 * 60:
                ends = legs[start]["source_airport"], leg["destination_airport"]
                if ends[0] != ends[1] and ends not in direct:
                    routes[ends].append((p, _minutes(legs[start]["departure_time"], leg["arrival_time"]) / 60))
                start = i + 1
    return [(*ends, len(trips), len({p for p, _ in trips}), sum(h for _, h in trips) / len(trips)) for ends, trips in routes.items()]


def passenger_notices(d):
    new = {r[0]: dict(zip(FLIGHT_COLUMNS, r, strict=True)) for r in replay_flights(d)[0]}
    old = {r["flight_id"]: r for r in d.flights}
    lost = Counter()
    for p, first, second, minutes, same in passenger_connections(d):
        if same and minutes is not None and minutes >= 0:
            a, b = new[first], new[second]
            if a["destination_airport"] != b["source_airport"] or a["arrival_time"] > b["departure_time"]:
                lost[p, first] += 1
                lost[p, second] += 1
    moved = {f: [v for c in MOVABLE for v in (old[f][c], new[f][c])] for f in old if f in new and any(old[f][c] != new[f][c] for c in MOVABLE)}
    return [(p, f, *moved[f], lost[p, f]) for p, f in {(r["passenger_id"], r["flight_id"]) for r in d.reservations} if f in moved]


def _trip_row(p, trip):
    return (p, trip[0]["flight_id"], trip[0]["source_airport"], trip[-1]["destination_airport"], len(trip),
            trip[0]["departure_time"], trip[-1]["arrival_time"],
            _minutes(trip[0]["departure_time"], trip[-1]["arrival_time"]))


MOVABLE = ["source_airport", "destination_airport", "departure_time", "arrival_time"]
FLIGHT_COLUMNS = ["flight_id", "airline", "source_airport", "destination_airport", "departure_time", "arrival_time", "aircraft_id"]


def table(rows, columns):
    return [dict(zip(columns, row, strict=True)) for row in rows]


def update_all(d):
    """Apply all four feeds in turn to ``d``; (feed, batch, accepted, first bad line) of every file."""
    files = []
    add = lambda feed, verdicts: files.extend((feed, *verdict[:3]) for verdict in verdicts)
    d.airports, verdicts = load_dimension(d, "airport_feed")
    d.airports = table(d.airports, ["iata", "airport_name", "country", "international_status"])
    add("airport_feed", verdicts)
    d.aircraft, verdicts = load_dimension(d, "aircraft_feed")
    d.aircraft = table(d.aircraft, ["aircraft_id", "airline", "model", "capacity"])
    add("aircraft_feed", verdicts)
    flights, verdicts, _ = replay_flights(d)
    d.flights = table(flights, FLIGHT_COLUMNS)
    add("flight_log", verdicts)
    held, names, verdicts, _ = replay_bookings(d)
    d.reservations, d.passengers = table(held, ["passenger_id", "flight_id"]), table(names.items(), ["passenger_id", "passenger_name"])
    add("booking_log", verdicts)
    return files
