"""Plain-Python reference implementations used to check the Spark jobs."""

from __future__ import annotations

import csv
import datetime
import json
import re

from visitlens.schemas import HIT_FIELDS, SESSION_FIELDS, spark_type_name

KINDS = {"session": ("sessions", SESSION_FIELDS), "hit": ("hits", HIT_FIELDS)}


def _fits(kind, v):
    if kind == "string":
        return isinstance(v, str)
    if isinstance(v, bool):
        return False
    if kind == "double":
        return isinstance(v, (int, float))
    if kind == "int":
        return isinstance(v, (int, float)) and float(v).is_integer() and -(2**31) <= v < 2**31
    if kind == "date":
        if not isinstance(v, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", v):
            return False
        try:
            datetime.date.fromisoformat(v)
            return True
        except ValueError:
            return False
    return False


def _pairs_no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def drop_file_verdict(body):
    """(reason or None, sessions_offered, hits_offered, {kind: records})."""
    try:
        obj = json.loads(body, object_pairs_hook=_pairs_no_dupes)
    except (ValueError, TypeError):
        return "not_json_object", 0, 0, {}
    if not isinstance(obj, dict):
        return "not_json_object", 0, 0, {}
    recs = {}
    sizes = {}
    reason = None
    for kind, (key, _) in KINDS.items():
        arr = obj.get(key)
        sizes[kind] = len(arr) if isinstance(arr, list) else 0
        if arr is None:
            recs[kind] = []
            continue
        if not isinstance(arr, list) or not all(isinstance(e, dict) for e in arr):
            reason = reason or "bad_array"
            recs[kind] = []
            continue
        recs[kind] = arr
    if reason is None:
        for check in ["unknown_key", "missing_key", "bad_value"]:
            for kind, (_, fields) in KINDS.items():
                types = {n: spark_type_name(t) for n, t in fields}
                for r in recs[kind]:
                    if check == "unknown_key" and any(k not in types for k in r):
                        reason = reason or check
                    if check == "missing_key" and r.get("session_id") is None:
                        reason = reason or check
                    if check == "bad_value" and any(v is not None and not _fits(types[k], v) for k, v in r.items()):
                        reason = reason or check
            if reason:
                break
    return reason, sizes["session"], sizes["hit"], recs


def insert_ignore(files, stored_keys):
    """Sessions inserted from valid files in (arrived_at, file_name, position) order."""
    seen = set(stored_keys)
    out = {}
    for f in sorted(files, key=lambda r: (r["arrived_at"], r["file_name"])):
        if not f["file_name"].endswith(".json"):
            continue
        reason, _, _, recs = drop_file_verdict(f["body"])
        if reason:
            continue
        for r in recs["session"]:
            k = r["session_id"]
            if k not in seen:
                seen.add(k)
                out[k] = f["file_name"]
    return out


def insert_strict(files, stored_keys):
    """{file_name: (accepted, conflicts)} for valid files, decided one file at a time."""
    seen = set(stored_keys)
    out = {}
    for f in sorted(files, key=lambda r: (r["arrived_at"], r["file_name"])):
        if not f["file_name"].endswith(".json"):
            continue
        reason, _, _, recs = drop_file_verdict(f["body"])
        if reason:
            continue
        local = set()
        conflicts = 0
        for r in recs["session"]:
            k = r["session_id"]
            if k in seen or k in local:
                conflicts += 1
            local.add(k)
        out[f["file_name"]] = (conflicts == 0, conflicts)
        if conflicts == 0:
            seen |= local
    return out
