"""Keyset pages computed one request at a time with plain Python: sort the
candidates, cut at the cursor, take the page. Independent of the Spark plans."""

from __future__ import annotations

import re
from urllib.parse import unquote_plus

import pandas as pd

from tests.one_by_one import UUID_ANY, commands, load, none, parse_time

NIL = "00000000-0000-0000-0000-000000000000"
INTEGER = re.compile(r"[+-]?[0-9]+")
BOOLS = {"1", "t", "T", "TRUE", "true", "True", "0", "f", "F", "FALSE", "false", "False"}
TRUE = {"1", "t", "T", "TRUE", "true", "True"}


def parse_query(text):
    out = {}
    for part in (text or "").split("&"):
        if not part:
            continue
        k, eq, v = part.partition("=")
        try:
            key = unquote_plus(k, errors="strict")
        except UnicodeDecodeError:
            key = k
        try:
            value = unquote_plus(v, errors="strict") if eq else ""
        except UnicodeDecodeError:
            value = None
        if "%" in k and not re.fullmatch(r"([^%]|%[0-9a-fA-F]{2})*", k):
            key = k
        if eq and not re.fullmatch(r"([^%]|%[0-9a-fA-F]{2})*", v):
            value = None
        out.setdefault(key, value)
    return out


def param(q, name):
    v = q.get(name)
    return None if v == "" else v


def int_ok(v):
    return v is None or (INTEGER.fullmatch(v) is not None and -2**63 <= int(v) < 2**63)


def uuid_ok(v):
    return v is None or UUID_ANY.fullmatch(v) is not None


def like_regex(text):
    pattern = "%" + text + "%"
    out, i = [], 0
    while i < len(pattern):
        c = pattern[i]
        if c == "\\" and i + 1 < len(pattern):
            out.append(re.escape(pattern[i + 1]))
            i += 2
            continue
        out.append(".*" if c == "%" else "." if c == "_" else re.escape(c))
        i += 1
    return re.compile("".join(out), re.DOTALL)


def _token(r):
    if none(r["requester_id"]) is None:
        return "NO_BEARER_TOKEN"
    if none(r["token_expires_at"]) is not None and r["token_expires_at"] < r["ts"]:
        return "INVALID_BEARER_TOKEN"
    return None


def _page(cands, key, cursor_key, backward, limit):
    """cands sorted in listing order; key(c) gives the listing-order key."""
    if cursor_key is None:
        rest = cands
    elif backward:
        rest = [c for c in cands if key(c) < cursor_key]
    else:
        rest = [c for c in cands if key(c) > cursor_key]
    page = rest[-limit:] if backward else rest[:limit]
    return page, len(rest) > limit


def _env(cmd, code, page=None, more=None, id_of=None):
    if code is not None:
        return {"cmd_id": cmd, "error_code": code, "n_rows": None, "has_more": None,
                "first_id": None, "last_id": None}
    return {"cmd_id": cmd, "error_code": None, "n_rows": len(page), "has_more": more,
            "first_id": id_of(page[0]) if page else None,
            "last_id": id_of(page[-1]) if page else None}


def _tables(root):
    confs = load(root, "conferences").drop_duplicates()
    users = load(root, "users").drop_duplicates()
    names = dict(zip(users.id, users.name))
    pairs = load(root, "registrations")[["user_id", "conference_id"]].drop_duplicates()
    return confs, users, names, pairs


def catalog(root):
    confs, users, names, pairs = _tables(root)
    taken = pairs.groupby("conference_id").size().to_dict()
    live = confs[confs.deleted_at.isna() & confs.host_id.isin(names)]
    by_id = {r.id: r for r in confs.itertuples(index=False)}
    envs, rows = [], []
    for r in commands(root, "GET", "/api/v1/conferences"):
        q = parse_query(none(r["query"]))
        limit, after, before = param(q, "limit"), param(q, "after_id"), param(q, "before_id")
        status, order_by, order = param(q, "status"), param(q, "order_by"), param(q, "order")
        host, past = param(q, "host_id"), param(q, "include_past")
        sb, sa = param(q, "starts_before"), param(q, "starts_after")
        code = _token(r)
        if code is None and not (uuid_ok(after) and uuid_ok(before) and int_ok(limit)
                                 and uuid_ok(host) and (past is None or past in BOOLS)):
            code = "FAIL_PARSE_REQUEST"
        if code is None and (limit is None or not 1 <= int(limit) <= 20
                             or status not in ("pending", "approved", "rejected")
                             or order_by not in ("created_at", "starts_at")
                             or order not in ("asc", "desc")
                             or (sb is not None and parse_time(sb) is None)
                             or (sa is not None and parse_time(sa) is None)):
            code = "VALIDATION_ERROR"
        if code is None and after is not None and before is not None:
            code = "INVALID_PAGINATION"
        plain = r["requester_role"] == "user" and status != "approved"
        if code is None and plain and host is not None and host.lower() != r["requester_id"]:
            code = "FORBIDDEN_USER"
        if code is not None:
            envs.append(_env(r["cmd_id"], code))
            continue
        eff_host = r["requester_id"] if plain else (host.lower() if host else None)
        title = q.get("title")
        rx = like_regex(title.lower()) if title is not None else None
        tb, ta = parse_time(sb) if sb else None, parse_time(sa) if sa else None
        show_past = past in TRUE
        cands = [c for c in live.itertuples(index=False) if c.status == status
                 and (eff_host is None or c.host_id == eff_host)
                 and (rx is None or rx.fullmatch(c.title.lower()))
                 and (ta is None or c.starts_at > ta) and (tb is None or c.starts_at < tb)
                 and (show_past or c.ends_at > r["ts"])]
        by_start = order_by == "starts_at"

        def key(c):
            return (c.starts_at, c.id) if by_start else (c.id,)
        desc = order == "desc"
        cands.sort(key=key, reverse=desc)
        cid = (after or before or "").lower() or None
        if cid is not None and cid not in by_id:
            envs.append(_env(r["cmd_id"], None, [], False, None))
            continue
        ckey = key(by_id[cid]) if cid else None
        backward = before is not None
        if ckey is not None and desc:
            # listing order is descending: "beyond" means smaller keys
            rest = [c for c in cands if (key(c) > ckey if backward else key(c) < ckey)]
            page = rest[-int(limit):] if backward else rest[:int(limit)]
            more = len(rest) > int(limit)
        else:
            page, more = _page(cands, key, ckey, backward, int(limit))
        envs.append(_env(r["cmd_id"], None, page, more, lambda c: c.id))
        for i, c in enumerate(page, 1):
            rows.append((r["cmd_id"], i, c.id, taken.get(c.id, 0), names[c.host_id]))
    return envs, rows


def rosters(root):
    confs, users, names, pairs = _tables(root)
    live = {c.id: c.host_id for c in confs.itertuples(index=False)
            if pd.isna(c.deleted_at) and c.host_id in names}
    attendees = {}
    for u, c in pairs.itertuples(index=False):
        if u in names:
            attendees.setdefault(c, []).append(u)
    envs, rows = [], []
    for r in commands(root, "GET", "/api/v1/registrations/conferences/:id"):
        q = parse_query(none(r["query"]))
        limit, after, before = param(q, "limit"), param(q, "after_id"), param(q, "before_id")
        target = r["path"].split("/")[5] if len(r["path"].split("/")) > 5 else None
        code = _token(r)
        if code is None and not (target and UUID_ANY.fullmatch(target) and uuid_ok(after)
                                 and uuid_ok(before) and int_ok(limit)):
            code = "FAIL_PARSE_REQUEST"
        if code is None and (limit is None or not 1 <= int(limit) <= 20):
            code = "VALIDATION_ERROR"
        a = after.lower() if after and after.lower() != NIL else None
        b = before.lower() if before and before.lower() != NIL else None
        if code is None and a and b:
            code = "INVALID_PAGINATION"
        host = live.get(target.lower()) if code is None else None
        if code is None and host is None:
            code = "NOT_FOUND"
        if code is None and r["requester_role"] == "user" and r["requester_id"] != host:
            code = "FORBIDDEN_USER"
        if code is not None:
            envs.append(_env(r["cmd_id"], code))
            continue
        cands = sorted(attendees.get(target.lower(), []))
        page, more = _page(cands, lambda u: u, b or a, b is not None, int(limit))
        envs.append(_env(r["cmd_id"], None, page, more, lambda u: u))
        rows += [(r["cmd_id"], i, u, names[u]) for i, u in enumerate(page, 1)]
    return envs, rows


def feedback(root):
    fb = load(root, "feedbacks").drop_duplicates()
    users = load(root, "users").drop_duplicates()
    names = dict(zip(users.id, users.name))
    items = {}
    for f in fb.itertuples(index=False):
        if pd.isna(f.deleted_at) and f.user_id in names:
            items.setdefault(f.conference_id, []).append(f.id)
    envs, rows = [], []
    for r in commands(root, "GET", "/api/v1/feedbacks/conferences/:id"):
        q = parse_query(none(r["query"]))
        limit, after, before = param(q, "limit"), param(q, "after_id"), param(q, "before_id")
        target = r["path"].split("/")[5] if len(r["path"].split("/")) > 5 else None
        code = _token(r)
        if code is None and not (target and UUID_ANY.fullmatch(target) and uuid_ok(after)
                                 and uuid_ok(before) and int_ok(limit)):
            code = "FAIL_PARSE_REQUEST"
        if code is None and (limit is None or not 1 <= int(limit) <= 20):
            code = "VALIDATION_ERROR"
        if code is not None:
            envs.append(_env(r["cmd_id"], code))
            continue
        a = after.lower() if after and after.lower() != NIL else None
        b = before.lower() if before and before.lower() != NIL else None
        rest = [i for i in sorted(items.get(target.lower(), []))
                if (a is None or i > a) and (b is None or i < b)]
        n = int(limit)
        page = rest[-n:] if b is not None else rest[:n]
        envs.append(_env(r["cmd_id"], None, page, len(rest) > n, lambda i: i))
        rows += [(r["cmd_id"], k, i) for k, i in enumerate(page, 1)]
    return envs, rows


def schedules(root):
    confs, users, names, pairs = _tables(root)
    by_id = {c.id: c for c in confs.itertuples(index=False)}
    mine = {}
    for u, c in pairs.itertuples(index=False):
        if c in by_id and by_id[c].host_id in names:
            mine.setdefault(u, []).append(by_id[c])
    envs, rows = [], []
    reqs = commands(root, "GET", "/api/v1/registrations/users/:id") + \
        commands(root, "GET", "/api/v1/registrations/users/me")
    for r in reqs:
        q = parse_query(none(r["query"]))
        limit, after, before = param(q, "limit"), param(q, "after_id"), param(q, "before_id")
        past = param(q, "include_past")
        me = r["route"].endswith("/me")
        seg = r["path"].split("/")[5] if len(r["path"].split("/")) > 5 else None
        code = _token(r)
        if code is None and not ((me or (seg and UUID_ANY.fullmatch(seg))) and uuid_ok(after)
                                 and uuid_ok(before) and int_ok(limit)
                                 and (past is None or past in BOOLS)):
            code = "FAIL_PARSE_REQUEST"
        if code is None and (limit is None or not 1 <= int(limit) <= 20):
            code = "VALIDATION_ERROR"
        a = after.lower() if after and after.lower() != NIL else None
        b = before.lower() if before and before.lower() != NIL else None
        if code is None and a and b:
            code = "INVALID_PAGINATION"
        target = r["requester_id"] if me else (seg.lower() if seg else None)
        if code is None and r["requester_role"] == "user" and target != r["requester_id"]:
            code = "FORBIDDEN_USER"
        if code is not None:
            envs.append(_env(r["cmd_id"], code))
            continue
        cid = b or a
        if cid is not None and cid not in by_id:
            envs.append(_env(r["cmd_id"], None, [], False, None))
            continue
        cands = sorted((c for c in mine.get(target, [])
                        if past in TRUE or c.ends_at > r["ts"]), key=lambda c: (c.starts_at, c.id))
        ckey = (by_id[cid].starts_at, cid) if cid else None
        page, more = _page(cands, lambda c: (c.starts_at, c.id), ckey, b is not None, int(limit))
        envs.append(_env(r["cmd_id"], None, page, more, lambda c: c.id))
        rows += [(r["cmd_id"], i, c.id) for i, c in enumerate(page, 1)]
    return envs, rows
