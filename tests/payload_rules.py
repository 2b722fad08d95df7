"""Plain-Python statement of the payload rules, used as the brute-force oracle in tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

INT_COLUMNS = ["entity_no", "date_of_birth", "sys_eff_to", "sys_eff_from"]
TEXT_COLUMNS = ["title", "firstname", "surname"]
VIEW_COLUMNS = ["entity_no", "title", "firstname", "surname", "date_of_birth", "sys_eff_to", "sys_eff_from"]
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _is_int(x) -> bool:
    return isinstance(x, int) and not isinstance(x, bool) and -(2 ** 63) <= x < 2 ** 63


def check_object(obj) -> tuple[str | None, int | None]:
    """(reason, n_rows) for a parsed payload."""
    if not isinstance(obj, dict):
        return "bad_json", None
    if any(c not in obj for c in VIEW_COLUMNS):
        return "missing_column", None
    if any(not isinstance(obj[c], list) for c in VIEW_COLUMNS):
        return "not_a_list", None
    if len({len(obj[c]) for c in VIEW_COLUMNS}) > 1:
        return "uneven_lists", None
    for c in INT_COLUMNS:
        if any(x is not None and not _is_int(x) for x in obj[c]):
            return "wrong_type", None
    for c in INT_COLUMNS[1:]:  # times lie in the years 1 to 9999
        if any(x is not None and not -62135596800 <= x <= 253402300799 for x in obj[c]):
            return "wrong_type", None
    for c in TEXT_COLUMNS:
        if any(x is not None and not isinstance(x, str) for x in obj[c]):
            return "wrong_type", None
    if any(x is None for x in obj["entity_no"]) or any(x is None for x in obj["sys_eff_from"]):
        return "null_key_or_time", None
    return None, len(obj["entity_no"])


def parse_text(text: str):
    """Of a repeated member the last value counts."""
    return json.loads(text)


def check_value(value: bytes | None) -> tuple[str | None, int | None]:
    if value is None:
        return "empty_value", None
    try:
        obj = parse_text(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "bad_json", None
    return check_object(obj)


def rows_of(obj) -> list[tuple]:
    """Typed rows of a valid payload: times as microseconds since the epoch."""
    out = []
    for i in range(len(obj["entity_no"])):
        row = []
        for c in VIEW_COLUMNS:
            x = obj[c][i]
            if c in INT_COLUMNS and c != "entity_no" and x is not None:
                x = x * 1_000_000
            row.append(x)
        out.append(tuple(row))
    return out


def epoch_micros(ts: datetime) -> int:
    return (ts - EPOCH) // timedelta(microseconds=1)


DIRECTIONS = ("online", "offline", "online_and_offline")
PAYLOAD_FAULTS = ("bad_json", "missing_column", "not_a_list", "uneven_lists", "wrong_type")


def check_envelope(body: str, sources: set[str]):
    """(reason, direction, payload) of a push request body; payload is the parsed df or None."""
    try:
        env = parse_text(body)
    except ValueError:
        return "bad_json", None, None
    if not isinstance(env, dict):
        return "bad_json", None, None
    src = env.get("push_source_name")
    if not isinstance(src, str) or src not in sources:
        return "unknown_source", None, None
    direction = env["to"] if "to" in env else "online"
    if not isinstance(direction, str) or direction not in DIRECTIONS:
        return "bad_direction", None, None
    df = env.get("df")
    reason, _ = check_object(df) if isinstance(df, dict) else ("bad_json", None)
    if reason in PAYLOAD_FAULTS:
        return "bad_payload", direction, None
    if reason == "null_key_or_time":
        return "null_key_or_time", direction, df
    return None, direction, df


ONLINE = "get-online-features"
HISTORICAL = "get-historical-features"
FEATURE_REFS = {f"person:{f}" for f in ["title", "firstname", "surname", "date_of_birth", "sys_eff_to"]}


def parse_request_time(text):
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%dT%H:%M:%S"):
        try:
            return datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)
        except (ValueError, TypeError):
            continue
    return None


def check_request(endpoint: str, body: str):
    """(decodable, servable, features, keys, at) of a retrieval request document."""
    try:
        doc = parse_text(body)
    except ValueError:
        return False, False, None, None, None
    if not isinstance(doc, dict) or endpoint not in (ONLINE, HISTORICAL):
        return False, False, None, None, None
    feats = doc.get("features")
    feats_ok = isinstance(feats, list) and all(isinstance(f, str) for f in feats)
    holder = doc.get("entities" if endpoint == ONLINE else "entity_df")
    keys = holder.get("entity_no") if isinstance(holder, dict) else None
    keys_ok = isinstance(keys, list) and all(_is_int(k) for k in keys)
    has_time = endpoint == ONLINE or (isinstance(holder, dict) and "sys_eff_from" in holder)
    at = None
    if endpoint == HISTORICAL and isinstance(holder, dict) and isinstance(holder.get("sys_eff_from"), str):
        at = parse_request_time(holder["sys_eff_from"])
    decodable = feats_ok and keys_ok and has_time
    servable = decodable and len(feats) > 0 and all(f in FEATURE_REFS for f in feats) and \
        (endpoint == ONLINE or at is not None)
    return decodable, servable, feats if feats_ok else None, keys if keys_ok else None, at
