"""A plain-Python reading of match documents, used as the expected answer in tests.

It walks each document with the standard ``json`` module, one document at a
time, following the same rules as the Spark parser but written independently.
"""

from __future__ import annotations

import json


class RepeatedKey(ValueError):
    pass


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise RepeatedKey("repeated key")
    return dict(pairs)


def load(text):
    return json.loads(text, object_pairs_hook=_no_repeats, parse_constant=_reject_constant)


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def read_document(text):
    """(doc or None, reason or None, match_date)."""
    try:
        doc = load(text)
    except (ValueError, RecursionError):
        return None, "unreadable", _date_of_unparsable(text)
    if not isinstance(doc, dict):
        return None, "not an object", None
    date = _match_date(doc)
    reason = _problem(doc)
    return doc, reason, date


def _date_of_unparsable(text):
    try:
        doc = json.loads(text)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    return _match_date(doc)


def _match_date(doc):
    if "info" not in doc:
        return "unknown"
    info = doc["info"]
    if not isinstance(info, dict):
        return None
    if "dates" not in info:
        return "unknown"
    dates = info["dates"]
    if isinstance(dates, list) and dates and isinstance(dates[0], str):
        return dates[0]
    return None


def _problem(doc):
    if "info" in doc:
        info = doc["info"]
        if not isinstance(info, dict):
            return "info"
        if "dates" in info:
            d = info["dates"]
            if not isinstance(d, list) or not d or not isinstance(d[0], str):
                return "dates"
        if "teams" in info:
            t = info["teams"]
            if not isinstance(t, list) or any(not isinstance(x, str) for x in t):
                return "teams"
    if "innings" in doc:
        innings = doc["innings"]
        if not isinstance(innings, list):
            return "innings"
        for inn in innings:
            if not isinstance(inn, dict):
                return "an innings"
            if "overs" not in inn:
                continue
            if not isinstance(inn["overs"], list):
                return "overs"
            for over in inn["overs"]:
                if not isinstance(over, dict):
                    return "an over"
                if "deliveries" not in over:
                    continue
                if not isinstance(over["deliveries"], list):
                    return "deliveries"
                for d in over["deliveries"]:
                    p = _delivery_problem(d)
                    if p:
                        return p
    return None


def _delivery_problem(d):
    if not isinstance(d, dict):
        return "a delivery"
    if "runs" in d:
        runs = d["runs"]
        if not isinstance(runs, dict):
            return "runs"
        for k in ("batter", "extras", "total"):
            if k in runs and runs[k] is not None and not _is_int(runs[k]):
                return "runs member"
    if "wickets" in d:
        w = d["wickets"]
        if not isinstance(w, list):
            return "wickets"
        if w and not isinstance(w[0], dict):
            return "first wicket"
    if "extras" in d and not isinstance(d["extras"], dict):
        return "extras"
    return None


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def _attr(info, key):
    if info is None or key not in info:
        return "unknown"
    return _text(info[key])


def match_head(doc):
    """match_id, match_date, venue, city, season of an accepted document."""
    info = doc.get("info")
    date = _match_date(doc)
    teams = info.get("teams", []) if info else []
    return (f"{date}-{'-'.join(teams)}", date, _attr(info, "venue"), _attr(info, "city"), _attr(info, "season"))
