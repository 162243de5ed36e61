"""A slow, obvious, row-by-row version of the load, the gate, the checks and PPDA, for comparison.

It reads the feed tables with pandas, parses every body with the standard ``json`` module and follows
the rules literally with Python loops; the Spark jobs must agree with it on small inputs.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

UUID = re.compile(r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$")
CLOCK = re.compile(r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}$")
REQUIRED = ["id", "index", "period", "timestamp", "minute", "second"]


def read(root: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{root}/{name}.parquet")


def _get(d, *path):
    for p in path:
        if not isinstance(d, dict):
            return None
        d = d.get(p)
    return d


def _parse(body):
    try:
        obj = json.loads(body)
    except (ValueError, TypeError):
        return None
    return obj if isinstance(obj, dict) else None


def _coord(loc, i):
    if not isinstance(loc, list) or len(loc) <= i or loc[i] is None:
        return None
    v = Decimal(repr(float(loc[i]))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return v if abs(v) < 1000 else None


def load(root: str) -> dict:
    mf, lf, ef, ff = (read(root, n) for n in ["match_feed", "lineup_feed", "event_feed", "feed_files"])
    listed = set(mf["match_id"].dropna().astype(int))
    evf = ff[(ff["kind"] == "events") & ff["match_id"].notna()]
    loadable = {int(m) for m in evf["match_id"] if int(m) in listed}
    latest_ev = {int(m): t for m, t in evf.groupby("match_id")["fetched_at"].max().items() if int(m) in loadable}
    cur = {}
    for r in ef.itertuples(index=False):
        m = int(r.match_id)
        if m in latest_ev and r.fetched_at == latest_ev[m]:
            cur[(m, r.fetched_at, int(r.element))] = r.body
    rows = [(k[0], k[2], body, _parse(body)) for k, body in cur.items()]
    id_count = Counter(str(o["id"]).lower() for _, _, _, o in rows if o is not None and o.get("id") is not None)
    idx_count = Counter((m, o["index"]) for m, _, _, o in rows if o is not None and o.get("index") is not None)
    quarantine = []
    for m, el, body, o in rows:
        if o is None:
            quarantine.append((m, el, "malformed"))
            continue
        if any(o.get(k) is None for k in REQUIRED) or _get(o, "type", "name") is None:
            quarantine.append((m, el, "missing field"))
        if o.get("id") is not None and not UUID.match(str(o["id"])):
            quarantine.append((m, el, "bad id"))
        if o.get("timestamp") is not None and not CLOCK.match(str(o["timestamp"])):
            quarantine.append((m, el, "bad timestamp"))
        if o.get("id") is not None and id_count[str(o["id"]).lower()] > 1:
            quarantine.append((m, el, "duplicate id"))
        if o.get("index") is not None and idx_count[(m, o["index"])] > 1:
            quarantine.append((m, el, "duplicate index"))
    latest_lu = {int(m): t for m, t in lf.groupby("match_id")["fetched_at"].max().items()}
    entries = {}
    for r in lf.itertuples(index=False):
        m = int(r.match_id)
        if m in loadable and r.fetched_at == latest_lu[m]:
            entries[(m, int(r.team_id))] = list(r.lineup)
    players = [(m, t, p) for (m, t), lu in entries.items() for p in lu]
    rejected = set()
    reasons = []
    for m in loadable:
        if m not in latest_lu:
            rejected.add(m)
            reasons.append((m, "no line-up", 0))
    bad = defaultdict(set)
    for m, el, _ in quarantine:
        bad[m].add(el)
    for m, els in bad.items():
        rejected.add(m)
        reasons.append((m, "bad event rows", len(els)))
    pc = Counter((m, p["player_id"]) for m, _, p in players if p["player_id"] is not None)
    rep = Counter(m for (m, _), c in pc.items() if c > 1)
    for m, c in rep.items():
        rejected.add(m)
        reasons.append((m, "repeated player", c))
    loaded = loadable - rejected
    matches = {}
    for m, g in mf[mf["match_id"].isin(list(loaded))].groupby("match_id"):
        g = g.sort_values("fetched_at")
        first, last = g.iloc[0], g.iloc[-1]
        stage = last["competition_stage"]["name"] if last["competition_stage"] is not None else None
        matches[int(m)] = dict(
            match_id=int(m), competition_id=first["competition"]["competition_id"],
            season_id=first["season"]["season_id"], home_team_id=first["home_team"]["home_team_id"],
            home_team=first["home_team"]["home_team_name"], away_team_id=first["away_team"]["away_team_id"],
            away_team=first["away_team"]["away_team_name"], home_score=last["home_score"],
            away_score=last["away_score"], stage=stage)
    lineups = [dict(match_id=m, team_id=t, player_id=p["player_id"], player_name=p["player_name"],
                    jersey=p["jersey_number"]) for m, t, p in players if m in loaded]
    events = []
    for m, el, body, o in rows:
        if m not in loaded:
            continue
        end = None
        for k in ("pass", "carry", "shot"):
            if _get(o, k, "end_location") is not None:
                end = _get(o, k, "end_location")
                break
        xg = _get(o, "shot", "provider_xg")
        h, mi, s = str(o["timestamp"]).split(":")
        events.append(dict(
            id=o["id"].lower(), match_id=m, idx=o["index"], period=o["period"],
            ts_ms=round((int(h) * 3600 + int(mi) * 60 + float(s)) * 1000), minute=o["minute"], type=o["type"]["name"],
            team_id=_get(o, "team", "id"), player_id=_get(o, "player", "id"),
            play_pattern=_get(o, "play_pattern", "name"),
            x=_coord(o.get("location"), 0), y=_coord(o.get("location"), 1), end_x=_coord(end, 0), end_y=_coord(end, 1),
            under_pressure=bool(o.get("under_pressure") or False),
            related=[r.lower() for r in (o.get("related_events") or [])],
            pass_recipient_id=_get(o, "pass", "recipient", "id"), pass_type=_get(o, "pass", "type", "name"),
            shot_outcome=_get(o, "shot", "outcome", "name"), shot_type=_get(o, "shot", "type", "name"),
            shot_body_part=_get(o, "shot", "body_part", "name"), first_time=_get(o, "shot", "first_time"),
            shot_xg=None if xg is None else Decimal(repr(float(xg))).quantize(Decimal("0.00001"), rounding=ROUND_HALF_UP),
            card=_get(o, "foul_committed", "card", "name") or _get(o, "bad_behaviour", "card", "name"),
            duel_type=_get(o, "duel", "type", "name"), replacement_id=_get(o, "substitution", "replacement", "id")))
    return dict(loadable=loadable, loaded=loaded, quarantine=quarantine, rejected=reasons, matches=matches,
                lineups=lineups, events=events, current={(m, el) for m, el, _, _ in rows})


def checks(L: dict) -> dict[str, list]:
    ev, matches = L["events"], L["matches"]
    by_match = defaultdict(list)
    for e in ev:
        by_match[e["match_id"]].append(e)
    out = defaultdict(list)
    goals = Counter()
    for e in ev:
        if e["period"] < 5 and ((e["type"] == "Shot" and e["shot_outcome"] == "Goal") or e["type"] == "Own Goal For"):
            goals[(e["match_id"], e["team_id"])] += 1
    for m in matches.values():
        h, a = goals[(m["match_id"], m["home_team_id"])], goals[(m["match_id"], m["away_team_id"])]
        if m["home_score"] != h or m["away_score"] != a:
            out["goal_mismatch"].append(m["match_id"])
    lu_team = {(r["match_id"], r["player_id"]): r["team_id"] for r in L["lineups"]}
    ids = {e["id"]: e["match_id"] for e in ev}
    for m, es in by_match.items():
        for c in es:
            if c["card"] in ("Red Card", "Second Yellow") and c["player_id"] is not None:
                for e in es:
                    if (e["player_id"] == c["player_id"] and e["idx"] > c["idx"]
                            and e["type"] not in ("Substitution", "Player Off", "Bad Behaviour")):
                        out["events_after_red_card"].append((m, e["idx"]))
            if c["type"] == "Substitution":
                for e in es:
                    if e["type"] == "Bad Behaviour":
                        continue
                    if e["player_id"] is not None and e["player_id"] == c["replacement_id"] and e["idx"] < c["idx"]:
                        out["events_outside_sub_window"].append((m, "before", e["idx"]))
                    if e["player_id"] is not None and e["player_id"] == c["player_id"] and e["idx"] > c["idx"]:
                        out["events_outside_sub_window"].append((m, "after", e["idx"]))
        for e in es:
            if e["type"] == "Pass" and e["pass_recipient_id"] is not None:
                if lu_team.get((m, e["pass_recipient_id"])) != e["team_id"]:
                    out["bad_pass_recipient"].append((m, e["idx"]))
            if any(v is not None and not (0 <= v <= lim) for v, lim in
                   [(e["x"], 120), (e["y"], 80), (e["end_x"], 120), (e["end_y"], 80)]):
                out["location_out_of_bounds"].append((m, e["idx"]))
            for r in e["related"]:
                if ids.get(r) != m:
                    out["broken_related_events"].append((m, e["idx"], r))
            if e["type"] == "Shot" and (e["shot_xg"] is None or e["x"] is None or e["shot_outcome"] is None):
                out["incomplete_shots"].append((m, e["idx"]))
        per_period = defaultdict(list)
        for e in es:
            per_period[e["period"]].append(e)
        for p, pes in per_period.items():
            pes.sort(key=lambda e: e["idx"])
            for prev, e in zip(pes, pes[1:]):
                if prev["ts_ms"] - e["ts_ms"] > 1000:
                    out["time_goes_backwards"].append((m, e["idx"]))
    return out


def team_ppda(L: dict) -> dict[str, tuple]:
    ev, matches = L["events"], L["matches"]
    sides = []
    for m in matches.values():
        sides.append((m["match_id"], m["home_team_id"], m["home_team"], m["away_team_id"]))
        sides.append((m["match_id"], m["away_team_id"], m["away_team"], m["home_team_id"]))
    passes, actions = Counter(), Counter()
    for e in ev:
        if e["period"] >= 5 or e["x"] is None:
            continue
        if e["type"] == "Pass" and e["x"] < 72 and (e["pass_type"] or "") not in (
                "Corner", "Free Kick", "Throw-in", "Goal Kick", "Kick Off"):
            passes[(e["match_id"], e["team_id"])] += 1
        if e["x"] > 48 and (e["type"] in ("Interception", "Foul Committed", "Dribbled Past")
                            or (e["type"] == "Duel" and e["duel_type"] == "Tackle")):
            actions[(e["match_id"], e["team_id"])] += 1
    per = defaultdict(lambda: [0, 0, 0])
    for m, t, name, opp in sides:
        per[name][0] += 1
        per[name][1] += passes[(m, opp)]
        per[name][2] += actions[(m, t)]
    out = {}
    for name, (n, p, d) in per.items():
        if p > 0 and d > 0:
            out[name] = (n, p, d, (Decimal(p) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
    return out


def duplicate_keys(root: str) -> dict[tuple, int]:
    """Repeated keys among current rows of loadable matches, before rejection."""
    L = _current(root)
    keys = Counter()
    for m, _, _, o in L["rows"]:
        if o is None:
            continue
        if o.get("id") is not None:
            keys[("event id", str(o["id"]).lower())] += 1
        if o.get("index") is not None:
            keys[("match idx", f"{m}:{o['index']}")] += 1
    for m, _, p in L["players"]:
        if p["player_id"] is not None:
            keys[("match player", f"{m}:{p['player_id']}")] += 1
    return {k: c for k, c in keys.items() if c > 1}


def _current(root: str) -> dict:
    mf, lf, ef, ff = (read(root, n) for n in ["match_feed", "lineup_feed", "event_feed", "feed_files"])
    listed = set(mf["match_id"].dropna().astype(int))
    evf = ff[(ff["kind"] == "events") & ff["match_id"].notna()]
    loadable = {int(m) for m in evf["match_id"] if int(m) in listed}
    latest_ev = {int(m): t for m, t in evf.groupby("match_id")["fetched_at"].max().items() if int(m) in loadable}
    cur = {}
    for r in ef.itertuples(index=False):
        m = int(r.match_id)
        if m in latest_ev and r.fetched_at == latest_ev[m]:
            cur[(m, r.fetched_at, int(r.element))] = r.body
    rows = [(k[0], k[2], body, _parse(body)) for k, body in cur.items()]
    latest_lu = {int(m): t for m, t in lf.groupby("match_id")["fetched_at"].max().items()}
    entries = {}
    for r in lf.itertuples(index=False):
        m = int(r.match_id)
        if m in loadable and r.fetched_at == latest_lu[m]:
            entries[(m, int(r.team_id) if r.team_id is not None else None)] = list(r.lineup)
    players = [(m, t, p) for (m, t), lu in entries.items() for p in lu]
    latest_mf = {}
    for r in mf.itertuples(index=False):
        m = int(r.match_id)
        if m in loadable and (m not in latest_mf or r.fetched_at > latest_mf[m].fetched_at):
            latest_mf[m] = r
    return dict(rows=rows, players=players, latest_mf=latest_mf)


def _too_large(v, places, limit):
    if v is None:
        return False
    q = Decimal(repr(float(v))).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    return abs(q) >= limit


def invalid_values(root: str) -> Counter:
    L = _current(root)
    out = Counter()
    for m, r in L["latest_mf"].items():
        date_ok = r.match_date is not None and re.match(r"^\d{4}-\d{2}-\d{2}$", r.match_date)
        if date_ok:
            try:
                import datetime
                datetime.date.fromisoformat(r.match_date)
            except ValueError:
                date_ok = False
        checks = [("match_date", not date_ok), ("home_score", r.home_score is None or pd.isna(r.home_score)),
                  ("away_score", r.away_score is None or pd.isna(r.away_score)),
                  ("competition_id", _get(r.competition, "competition_id") is None),
                  ("season_id", _get(r.season, "season_id") is None),
                  ("home_team_id", _get(r.home_team, "home_team_id") is None),
                  ("home_team", _get(r.home_team, "home_team_name") is None),
                  ("away_team_id", _get(r.away_team, "away_team_id") is None),
                  ("away_team", _get(r.away_team, "away_team_name") is None)]
        for name, bad in checks:
            if bad:
                out[("matches", m, None, name)] += 1
    for m, t, p in L["players"]:
        for name, bad in [("team_id", t is None), ("player_id", p["player_id"] is None),
                          ("player_name", p["player_name"] is None)]:
            if bad:
                out[("lineups", m, None, name)] += 1
    for m, el, _, o in L["rows"]:
        if o is None:
            continue
        names = []
        for k, col in [("id", "id"), ("index", "idx"), ("period", "period"), ("timestamp", "ts"),
                       ("minute", "minute"), ("second", "second")]:
            if o.get(k) is None:
                names.append(col)
        if _get(o, "type", "name") is None:
            names.append("type")
        loc = o.get("location") if isinstance(o.get("location"), list) else []
        if len(loc) > 0 and _too_large(loc[0], 2, 1000):
            names.append("x")
        if len(loc) > 1 and _too_large(loc[1], 2, 1000):
            names.append("y")
        ends = [_get(o, k, "end_location") for k in ("pass", "carry", "shot")]
        ends = [e for e in ends if isinstance(e, list)]
        if any(len(e) > 0 and _too_large(e[0], 2, 1000) for e in ends):
            names.append("end_x")
        if any(len(e) > 1 and _too_large(e[1], 2, 1000) for e in ends):
            names.append("end_y")
        if _too_large(_get(o, "shot", "provider_xg"), 5, 10):
            names.append("shot_xg")
        for name in names:
            out[("match_events", m, el, name)] += 1
    return out
