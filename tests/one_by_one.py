"""Plain one-at-a-time loops over pandas rows: the definition of the serial
rule jobs, written independently of the Spark plans they check."""

from __future__ import annotations

import json
import re

import pandas as pd

LOWER_UUID = re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}")


def load(root: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{root}/{name}.parquet")


def parse_body(text):
    if text is None:
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def commands(root: str, method: str, route: str) -> list[dict]:
    req = load(root, "api_requests")
    req = req[(req.method == method) & (req.route == route)].drop_duplicates("cmd_id")
    req = req.sort_values(["ts", "cmd_id"])
    return [r._asdict() for r in req.itertuples(index=False)]


def none(v):
    return None if v is None or (isinstance(v, float) and v != v) or v is pd.NaT else v


def admit(root: str, serial: bool) -> dict[int, str | None]:
    confs = load(root, "conferences").drop_duplicates("id").set_index("id")
    users = set(load(root, "users").id)
    regs = load(root, "registrations")[["user_id", "conference_id"]].drop_duplicates()
    pairs = set(map(tuple, regs.values))
    count = regs.groupby("conference_id").size().to_dict()
    by_user: dict[str, set] = {}
    for u, c in pairs:
        by_user.setdefault(u, set()).add(c)
    out = {}
    for r in commands(root, "POST", "/api/v1/registrations"):
        code = None
        user, ts = none(r["requester_id"]), r["ts"]
        body = parse_body(none(r["body"]))
        cid = body.get("conference_id") if body is not None else None
        conf = confs.loc[cid] if isinstance(cid, str) and cid in confs.index else None
        live = conf is not None and pd.isna(conf.deleted_at) and conf.host_id in users
        if user is None:
            code = "NO_BEARER_TOKEN"
        elif none(r["token_expires_at"]) is not None and r["token_expires_at"] < ts:
            code = "INVALID_BEARER_TOKEN"
        elif r["requester_role"] != "user":
            code = "FORBIDDEN_ROLE"
        elif body is None or (cid is not None and not isinstance(cid, str)):
            code = "FAIL_PARSE_REQUEST"
        elif cid is None or not LOWER_UUID.fullmatch(cid):
            code = "VALIDATION_ERROR"
        elif not live:
            code = "NOT_FOUND"
        elif conf.status != "approved" and user != conf.host_id:
            code = "FORBIDDEN_USER"
        elif user == conf.host_id:
            code = "HOST_CANNOT_REGISTER"
        elif conf.ends_at < ts:
            code = "CONFERENCE_ENDED"
        elif (user, cid) in pairs:
            code = "USER_ALREADY_REGISTERED_TO_CONFERENCE"
        elif count.get(cid, 0) >= conf.seats:
            code = "CONFERENCE_FULL"
        else:
            for other in by_user.get(user, ()):
                if other == cid or other not in confs.index:
                    continue
                o = confs.loc[other]
                if pd.isna(o.deleted_at) and o.starts_at <= conf.ends_at \
                        and o.ends_at >= conf.starts_at:
                    code = "CONFLICTING_REGISTRATIONS"
                    break
        out[r["cmd_id"]] = code
        if code is None and serial:
            pairs.add((user, cid))
            count[cid] = count.get(cid, 0) + 1
            by_user.setdefault(user, set()).add(cid)
    return out


UUID_ANY = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
RFC3339 = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})")


def token_code(r, roles):
    if none(r["requester_id"]) is None:
        return "NO_BEARER_TOKEN"
    if none(r["token_expires_at"]) is not None and r["token_expires_at"] < r["ts"]:
        return "INVALID_BEARER_TOKEN"
    if roles is not None and r["requester_role"] not in roles:
        return "FORBIDDEN_ROLE"
    return None


def parse_time(text):
    if not isinstance(text, str) or not RFC3339.fullmatch(text):
        return None
    frac = ""
    main, _, rest = text.partition(".")
    if rest:
        digits = re.match(r"\d+", rest).group(0)
        frac, tz = digits[:6].ljust(6, "0"), rest[len(digits):]
    else:
        main, tz = text[:19], text[19:]
    try:
        value = pd.Timestamp(main + ("." + frac if frac else "") + ("+00:00" if tz == "Z" else tz))
    except ValueError:
        return None
    return value.tz_convert("UTC")


def conferences(root):
    return {r.id: r._asdict() for r in load(root, "conferences").drop_duplicates("id")
            .itertuples(index=False)}


def delete_conferences(root):
    confs = conferences(root)
    out = {}
    for r in commands(root, "DELETE", "/api/v1/conferences/:id"):
        code = token_code(r, {"user", "event_coordinator"})
        t = _segment(r, 4)
        c = confs.get(t.lower()) if code is None and t and UUID_ANY.fullmatch(t) else None
        if code is None and not (t and UUID_ANY.fullmatch(t)):
            code = "FAIL_PARSE_REQUEST"
        elif code is None and (c is None or none(c["deleted_at"]) is not None):
            code = "NOT_FOUND"
        elif code is None and r["requester_role"] == "user" and r["requester_id"] != c["host_id"]:
            code = "FORBIDDEN_USER"
        if code is None:
            c["deleted_at"] = r["ts"]
        out[r["cmd_id"]] = code
    return out


def _segment(r, index):
    parts = r["path"].split("/")
    return parts[index] if len(parts) > index else None


def _overlaps_approved(confs, s, e, exclude=None):
    for c in confs.values():
        if c["id"] != exclude and c["status"] == "approved" and none(c["deleted_at"]) is None \
                and c["starts_at"] < e and c["ends_at"] > s:
            return True
    return False


def _text_fails(body, name, lo, hi, required):
    v = body.get(name)
    if v is None or v == "":
        return required
    return not (lo <= len(v) <= hi)


def submit_proposals(root):
    confs = conferences(root)
    out = {}
    texts = [("title", 3, 100), ("description", 3, 1000), ("speaker_name", 3, 100),
             ("speaker_title", 3, 100), ("target_audience", 3, 255)]
    for r in commands(root, "POST", "/api/v1/conferences"):
        code = token_code(r, {"user"})
        body = parse_body(none(r["body"]))
        if code is None:
            strs = [n for n, _, _ in texts] + ["prerequisites", "starts_at", "ends_at"]
            seats = body.get("seats") if body is not None else None
            if body is None or any(body.get(n) is not None and not isinstance(body.get(n), str)
                                   for n in strs) or \
                    (seats is not None and (isinstance(seats, bool) or not isinstance(seats, int))):
                code = "FAIL_PARSE_REQUEST"
        if code is None:
            s, e = parse_time(body.get("starts_at")), parse_time(body.get("ends_at"))
            bad = any(_text_fails(body, n, lo, hi, True) for n, lo, hi in texts)
            bad = bad or len(body.get("prerequisites") or "") > 255
            bad = bad or not body.get("seats") or body["seats"] < 1 or s is None or e is None
            if bad:
                code = "VALIDATION_ERROR"
        if code is None:
            host = r["requester_id"]
            if any(c["host_id"] == host and c["status"] == "pending"
                   and none(c["deleted_at"]) is None and c["ends_at"] > r["ts"]
                   for c in confs.values()):
                code = "USER_HAS_ACTIVE_PROPOSAL"
            elif _overlaps_approved(confs, s, e):
                code = "TIME_WINDOW_CONFLICT"
            elif s < r["ts"]:
                code = "TIME_ALREADY_PASSED"
            elif e < s:
                code = "END_TIME_BEFORE_START"
        if code is None:
            confs[f"new-{r['cmd_id']}"] = dict(id=f"new-{r['cmd_id']}", host_id=r["requester_id"],
                                              status="pending", starts_at=s, ends_at=e,
                                              deleted_at=None)
        out[r["cmd_id"]] = code
    return out


def edit_proposals(root):
    confs = conferences(root)
    out = {}
    texts = [("title", 3, 100), ("description", 3, 1000), ("speaker_name", 3, 100),
             ("speaker_title", 3, 100), ("target_audience", 3, 255)]
    for r in commands(root, "PATCH", "/api/v1/conferences/:id"):
        code = token_code(r, {"user"})
        body = parse_body(none(r["body"]))
        t = _segment(r, 4)
        strs = [n for n, _, _ in texts] + ["prerequisites", "starts_at", "ends_at"]
        if code is None and (not (t and UUID_ANY.fullmatch(t)) or body is None):
            code = "FAIL_PARSE_REQUEST"
        if code is None and _wrong_type(body, strs):
            code = "VALIDATION_ERROR"
        if code is None:
            bad = any(_text_fails(body, n, lo, hi, False) for n, lo, hi in texts)
            bad = bad or len(body.get("prerequisites") or "") > 255
            for n in ("starts_at", "ends_at"):
                if body.get(n) not in (None, "") and parse_time(body[n]) is None:
                    bad = True
            if bad:
                code = "VALIDATION_ERROR"
        c = confs.get(t.lower()) if code is None else None
        if code is None and (c is None or none(c["deleted_at"]) is not None):
            code = "NOT_FOUND"
        elif code is None and r["requester_id"] != c["host_id"]:
            code = "FORBIDDEN_USER"
        elif code is None and c["ends_at"] < r["ts"]:
            code = "UPDATE_PAST_CONFERENCE"
        elif code is None and c["status"] != "pending":
            code = "UPDATE_NOT_PENDING_CONFERENCE"
        s = e = None
        if code is None:
            gs, ge = parse_time(body.get("starts_at")), parse_time(body.get("ends_at"))
            if gs is not None or ge is not None:
                s = gs if gs is not None else c["starts_at"]
                e = ge if ge is not None else c["ends_at"]
                if s < r["ts"]:
                    code = "TIME_ALREADY_PASSED"
                elif e < s:
                    code = "END_TIME_BEFORE_START"
                elif _overlaps_approved(confs, s, e, exclude=c["id"]):
                    code = "TIME_WINDOW_CONFLICT"
        if code is None and s is not None:
            c["starts_at"], c["ends_at"] = s, e
        out[r["cmd_id"]] = code
    return out


def review_proposals(root):
    confs = conferences(root)
    out = {}
    for r in commands(root, "PATCH", "/api/v1/conferences/:id/status"):
        code = token_code(r, {"event_coordinator"})
        body = parse_body(none(r["body"]))
        t = _segment(r, 4)
        if code is None and (not (t and UUID_ANY.fullmatch(t)) or body is None):
            code = "FAIL_PARSE_REQUEST"
        new = body.get("status") if body is not None else None
        if code is None and new not in ("pending", "approved", "rejected"):
            code = "VALIDATION_ERROR"
        c = confs.get(t.lower()) if code is None else None
        if code is None and (c is None or none(c["deleted_at"]) is not None):
            code = "NOT_FOUND"
        elif code is None and c["status"] != "pending":
            code = "UPDATE_NOT_PENDING_CONFERENCE"
        elif code is None and c["starts_at"] < r["ts"] and new != "rejected":
            code = "UPDATE_PAST_CONFERENCE_STATUS"
        elif code is None and new == "approved" and _overlaps_approved(
                confs, c["starts_at"], c["ends_at"], exclude=c["id"]):
            code = "TIME_WINDOW_CONFLICT"
        if code is None:
            c["status"] = new
        out[r["cmd_id"]] = code
    return out


def replay_codes(root):
    ev = load(root, "code_events").drop_duplicates("event_id").sort_values(["ts", "event_id"])
    state, out = {}, {}
    for r in ev.itertuples(index=False):
        key = (r.email, r.purpose)
        if r.action == "issue":
            state[key] = (r.code, r.ts)
            out[r.event_id] = "issued"
            continue
        cur = state.get(key)
        ok = cur is not None and r.code == cur[0] and r.ts < cur[1] + pd.Timedelta(minutes=10)
        out[r.event_id] = "ok" if ok else "INVALID_OTP"
        if ok and r.action == "redeem":
            del state[key]
    return out


def replay_sessions(root):
    ev = load(root, "session_events").drop_duplicates("event_id").sort_values(["ts", "event_id"])
    ses = load(root, "auth_sessions").drop_duplicates()
    ses = ses[ses.user_id.notna()].sort_values(["created_at", "token"])
    state = {r.user_id: (r.token, r.expires_at) for r in ses.itertuples(index=False)}
    out = {}
    for r in ev.itertuples(index=False):
        cur = state.get(r.user_id)
        if r.action == "login":
            state[r.user_id] = (r.token, r.ts + pd.Timedelta(days=30))
            outcome = "ok"
        elif r.action == "refresh":
            ok = cur is not None and r.token == cur[0] and cur[1] >= r.ts
            outcome = "ok" if ok else "INVALID_REFRESH_TOKEN"
        else:
            outcome = "ok" if cur is not None else "INVALID_BEARER_TOKEN"
            state.pop(r.user_id, None)
        after = state.get(r.user_id)
        out[r.event_id] = (outcome, None if after is None else after[1].tz_convert("UTC")
                           .tz_localize(None).to_pydatetime())
    return out


def accept_feedback(root):
    confs = conferences(root)
    users = set(load(root, "users").id)
    regs = set(map(tuple, load(root, "registrations")[["user_id", "conference_id"]].values))
    given = set(map(tuple, load(root, "feedbacks")[["user_id", "conference_id"]].values))
    out = {}
    for r in commands(root, "POST", "/api/v1/feedbacks"):
        code = token_code(r, {"user"})
        body = parse_body(none(r["body"]))
        if code is None and (body is None or any(
                body.get(n) is not None and not isinstance(body.get(n), str)
                for n in ("conference_id", "comment"))):
            code = "FAIL_PARSE_REQUEST"
        cid = body.get("conference_id") if body else None
        if code is None and (not cid or not LOWER_UUID.fullmatch(cid)
                             or _text_fails(body, "comment", 3, 1000, True)):
            code = "VALIDATION_ERROR"
        user = r["requester_id"]
        c = confs.get(cid) if code is None else None
        if code is None and (user, cid) not in regs:
            code = "USER_NOT_REGISTERED_TO_CONFERENCE"
        elif code is None and (user, cid) in given:
            code = "FEEDBACK_ALREADY_GIVEN"
        elif code is None and (c is None or none(c["deleted_at"]) is not None
                               or c["host_id"] not in users):
            code = "NOT_FOUND"
        elif code is None and c["status"] != "approved" and user != c["host_id"]:
            code = "FORBIDDEN_USER"
        elif code is None and user == c["host_id"]:
            code = "HOST_CANNOT_GIVE_FEEDBACK"
        elif code is None and c["ends_at"] > r["ts"]:
            code = "CONFERENCE_NOT_ENDED"
        if code is None:
            given.add((user, cid))
        out[r["cmd_id"]] = code
    return out


def remove_users(root):
    live = {u for u, d in load(root, "users")[["id", "deleted_at"]].values if pd.isna(d)}
    out = {}
    for r in commands(root, "DELETE", "/api/v1/users/:id"):
        code = token_code(r, {"admin"})
        t = _segment(r, 4)
        if code is None and not (t and UUID_ANY.fullmatch(t)):
            code = "FAIL_PARSE_REQUEST"
        elif code is None and t.lower() not in live:
            code = "NOT_FOUND"
        if code is None:
            live.discard(t.lower())
        out[r["cmd_id"]] = code
    return out


def record_logouts(root):
    holders = set(load(root, "auth_sessions").user_id.dropna())
    out = {}
    for r in commands(root, "POST", "/api/v1/auth/logout"):
        if none(r["requester_id"]) is None:
            code = "NO_BEARER_TOKEN"
        elif (none(r["token_expires_at"]) is not None and r["token_expires_at"] < r["ts"]) \
                or r["requester_id"] not in holders:
            code = "INVALID_BEARER_TOKEN"
        else:
            code = None
            holders.discard(r["requester_id"])
        out[r["cmd_id"]] = code
    return out


ADDRESS = re.compile(r"[^\s@.]+(\.[^\s@.]+)*@[^\s@.]+(\.[^\s@.]+)+")


def _wrong_type(body, names):
    return body is None or any(not isinstance(body.get(n), (str, type(None))) for n in names)


def _good_name(name):
    return 3 <= len(name) <= 100 and name.isascii()


def import_users(root):
    """Error codes, and the accounts created as (name, email, role, time)."""
    users = load(root, "users").drop_duplicates("id")
    held = set(users[users.deleted_at.isna()].email)
    out, added = {}, set()
    for r in commands(root, "POST", "/api/v1/users"):
        code, body = token_code(r, {"admin"}), parse_body(none(r["body"]))
        if code is None and _wrong_type(body, ["name", "email", "password_hash", "role"]):
            code = "FAIL_PARSE_REQUEST"
        if code is None:
            name, email = body.get("name") or "", body.get("email") or ""
            if not (_good_name(name) and len(email) <= 320 and ADDRESS.fullmatch(email)
                    and body.get("password_hash")
                    and body.get("role") in ("user", "event_coordinator")):
                code = "VALIDATION_ERROR"
            elif email in held:
                code = "EMAIL_ALREADY_REGISTERED"
            else:
                held.add(email)
                added.add((name, email, body["role"], r["ts"]))
        out[r["cmd_id"]] = code
    return out, added


def update_profiles(root):
    """Error codes, and name and bio of every account afterwards."""
    users = load(root, "users").drop_duplicates("id")
    stored = {u.id: [none(u.name), none(u.bio)] for u in users.itertuples()}
    live = set(users[users.deleted_at.isna()].id)
    out = {}
    for r in commands(root, "PATCH", "/api/v1/users/me"):
        code, body = token_code(r, None), parse_body(none(r["body"]))
        if code is None and _wrong_type(body, ["name", "bio"]):
            code = "FAIL_PARSE_REQUEST"
        if code is None:
            name, bio = body.get("name"), body.get("bio")
            if (name and not _good_name(name)) or len(bio or "") > 500:
                code = "VALIDATION_ERROR"
            elif r["requester_id"] not in live:
                code = "NOT_FOUND"
            else:
                account = stored[r["requester_id"]]
                account[:] = [account[0] if name is None else name,
                              account[1] if bio is None else bio]
        out[r["cmd_id"]] = code
    return out, {k: tuple(v) for k, v in stored.items()}


def moderate_feedback(root):
    """Error codes, and the time each feedback was last deleted."""
    deleted = {f.id: none(f.deleted_at) for f in load(root, "feedbacks").itertuples()}
    out = {}
    for r in commands(root, "DELETE", "/api/v1/feedbacks/:id"):
        code, t = token_code(r, {"event_coordinator"}), _segment(r, 4)
        if code is None and not (t and UUID_ANY.fullmatch(t)):
            code = "FAIL_PARSE_REQUEST"
        elif code is None and t.lower() not in deleted:
            code = "NOT_FOUND"
        elif code is None:
            deleted[t.lower()] = r["ts"]
        out[r["cmd_id"]] = code
    return out, deleted


def conflict_details(root):
    """Per proposal the number of clashing conferences and the first ten ids."""
    confs = load(root, "conferences").drop_duplicates("id").sort_values(["starts_at", "id"])
    confs = confs[confs.deleted_at.isna() & (confs.status == "approved")]
    out = {}
    for r in commands(root, "POST", "/api/v1/conferences"):
        body = parse_body(none(r["body"])) or {}
        start, end = (parse_time(body.get(n)) for n in ("starts_at", "ends_at"))
        if start is not None and end is not None:
            hit = confs[(confs.starts_at < end) & (confs.ends_at > start)]
            if len(hit):
                out[r["cmd_id"]] = (len(hit), hit.id.tolist()[:10])
    return out


def record_logins(root):
    """Per login its error code and account, and every session's created_at and
    expiry afterwards, for 30-day sessions."""
    users = load(root, "users").drop_duplicates("id").sort_values(["created_at", "id"])
    accounts: dict[str, str] = {}
    for u in users[users.deleted_at.isna()].itertuples():
        accounts.setdefault(u.email, u.id)
    stored = load(root, "auth_sessions").drop_duplicates()
    kept = stored.groupby("user_id").created_at.min().to_dict()
    out, sessions = {}, {}
    for r in commands(root, "POST", "/api/v1/auth/login"):
        body, code, user = parse_body(none(r["body"])), None, None
        if _wrong_type(body, ["email"]) or not isinstance(body.get("password_ok"),
                                                          (bool, type(None))):
            code = "FAIL_PARSE_REQUEST"
        elif not body.get("email") or body.get("password_ok") is None:
            code = "VALIDATION_ERROR"
        elif body["email"] not in accounts:
            code = "NOT_FOUND"
        elif not body["password_ok"]:
            code = "CREDENTIALS_NOT_MATCH"
        else:
            user = accounts[body["email"]]
            created = sessions[user][0] if user in sessions else kept.get(user, r["ts"])
            sessions[user] = (created, r["ts"] + pd.Timedelta(days=30))
        out[r["cmd_id"]] = (code, user)
    return out, sessions
