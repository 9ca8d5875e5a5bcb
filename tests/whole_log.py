"""A plain loop that takes all kinds of write requests one at a time: the
definition of the joint request log, written independently of its Spark plan."""

from __future__ import annotations

import pandas as pd

from tests import one_by_one as one

TEXTS = [("title", 3, 100), ("description", 3, 1000), ("speaker_name", 3, 100), ("speaker_title", 3, 100),
         ("target_audience", 3, 255)]
TIMES = ["starts_at", "ends_at"]


class Service:
    """The five tables, and one method per action that returns an error code."""

    def __init__(self, root: str):
        def rows(name, key=None):
            table = one.load(root, name).drop_duplicates(key)
            return [{k: one.none(v) for k, v in r.items()} for r in table.to_dict("records")]

        self.users = {u["id"]: u for u in rows("users", "id")}
        self.confs = {c["id"]: c for c in rows("conferences", "id")}
        self.regs = rows("registrations")
        self.attended: dict[str, set] = {}
        self.seats: dict[str, set] = {}
        for r in self.regs:
            self.attended.setdefault(r["user_id"], set()).add(r["conference_id"])
            self.seats.setdefault(r["conference_id"], set()).add(r["user_id"])
        self.feedbacks = {f["id"]: f for f in rows("feedbacks", "id")}
        self.given = {(f["user_id"], f["conference_id"]) for f in self.feedbacks.values()}
        self.sessions = rows("auth_sessions")
        #: Per refused request the ids of the conferences behind the refusal.
        self.behind: dict[int, list[str]] = {}

    def _live_conf(self, conf_id):
        c = self.confs.get(conf_id)
        return c if c is not None and c["deleted_at"] is None else None

    def _clashing(self, r, start, end, own=None):
        hit = [c for c in self.confs.values() if c["id"] != own and c["status"] == "approved"
               and c["deleted_at"] is None and c["starts_at"] < end and c["ends_at"] > start]
        self.behind[r["cmd_id"]] = [c["id"] for c in sorted(hit, key=lambda c: (c["starts_at"], c["id"]))][:10]
        return bool(hit)

    def propose(self, r, body, _):
        if one._wrong_type(body, [t[0] for t in TEXTS] + ["prerequisites", *TIMES]):
            return "FAIL_PARSE_REQUEST"
        seats = body.get("seats")
        if seats is not None and (isinstance(seats, bool) or not isinstance(seats, int)):
            return "FAIL_PARSE_REQUEST"
        start, end = (one.parse_time(body.get(n)) for n in TIMES)
        if any(one._text_fails(body, n, lo, hi, True) for n, lo, hi in TEXTS) or not seats or seats < 1 \
                or len(body.get("prerequisites") or "") > 255 or start is None or end is None:
            return "VALIDATION_ERROR"
        active = [c for c in self.confs.values() if c["host_id"] == r["requester_id"] and c["status"] == "pending"
                  and c["deleted_at"] is None and c["ends_at"] > r["ts"]]
        if active:
            self.behind[r["cmd_id"]] = [max(active, key=lambda c: (c["starts_at"], c["id"]))["id"]]
            return "USER_HAS_ACTIVE_PROPOSAL"
        if self._clashing(r, start, end):
            return "TIME_WINDOW_CONFLICT"
        if start < r["ts"]:
            return "TIME_ALREADY_PASSED"
        if end < start:
            return "END_TIME_BEFORE_START"
        new = f"new-{r['cmd_id']}"
        self.confs[new] = dict({n: body.get(n) for n, _, _ in TEXTS}, id=new, seats=seats, starts_at=start,
                               prerequisites=body.get("prerequisites"), ends_at=end, host_id=r["requester_id"],
                               status="pending", created_at=r["ts"], updated_at=r["ts"], deleted_at=None)

    def edit(self, r, body, target):
        if target is None or body is None:
            return "FAIL_PARSE_REQUEST"
        if one._wrong_type(body, [t[0] for t in TEXTS] + ["prerequisites", *TIMES]) \
                or any(one._text_fails(body, n, lo, hi, False) for n, lo, hi in TEXTS) \
                or len(body.get("prerequisites") or "") > 255 \
                or any(body.get(n) and one.parse_time(body[n]) is None for n in TIMES):
            return "VALIDATION_ERROR"
        c = self._live_conf(target)
        if c is None:
            return "NOT_FOUND"
        if c["host_id"] != r["requester_id"]:
            return "FORBIDDEN_USER"
        if c["ends_at"] < r["ts"]:
            return "UPDATE_PAST_CONFERENCE"
        if c["status"] != "pending":
            return "UPDATE_NOT_PENDING_CONFERENCE"
        given = {n: one.parse_time(body.get(n)) for n in TIMES}
        if any(v is not None for v in given.values()):
            start, end = (c[n] if given[n] is None else given[n] for n in TIMES)
            if start < r["ts"]:
                return "TIME_ALREADY_PASSED"
            if end < start:
                return "END_TIME_BEFORE_START"
            if self._clashing(r, start, end, c["id"]):
                return "TIME_WINDOW_CONFLICT"
            c["starts_at"], c["ends_at"] = start, end
        c.update({n: body[n] for n in [t[0] for t in TEXTS] + ["prerequisites"] if body.get(n) is not None})
        c["updated_at"] = r["ts"]

    def drop(self, r, body, target):
        if target is None:
            return "FAIL_PARSE_REQUEST"
        c = self._live_conf(target)
        if c is None:
            return "NOT_FOUND"
        if r["requester_role"] == "user" and c["host_id"] != r["requester_id"]:
            return "FORBIDDEN_USER"
        c["deleted_at"] = r["ts"]

    def review(self, r, body, target):
        if target is None or body is None:
            return "FAIL_PARSE_REQUEST"
        if body.get("status") not in ("pending", "approved", "rejected"):
            return "VALIDATION_ERROR"
        c = self._live_conf(target)
        if c is None:
            return "NOT_FOUND"
        if c["status"] != "pending":
            return "UPDATE_NOT_PENDING_CONFERENCE"
        if c["starts_at"] < r["ts"] and body["status"] != "rejected":
            return "UPDATE_PAST_CONFERENCE_STATUS"
        if body["status"] == "approved" and self._clashing(r, c["starts_at"], c["ends_at"], c["id"]):
            return "TIME_WINDOW_CONFLICT"
        c["status"], c["updated_at"] = body["status"], r["ts"]

    def register(self, r, body, _):
        if one._wrong_type(body, ["conference_id"]):
            return "FAIL_PARSE_REQUEST"
        conf_id, user = body.get("conference_id") or "", r["requester_id"]
        if not one.LOWER_UUID.fullmatch(conf_id):
            return "VALIDATION_ERROR"
        c = self._live_conf(conf_id)
        if c is None or c["host_id"] not in self.users:
            return "NOT_FOUND"
        if c["status"] != "approved" and user != c["host_id"]:
            return "FORBIDDEN_USER"
        if user == c["host_id"]:
            return "HOST_CANNOT_REGISTER"
        if c["ends_at"] < r["ts"]:
            return "CONFERENCE_ENDED"
        mine, taken = self.attended.setdefault(user, set()), self.seats.setdefault(conf_id, set())
        if conf_id in mine:
            return "USER_ALREADY_REGISTERED_TO_CONFERENCE"
        if len(taken) >= c["seats"]:
            return "CONFERENCE_FULL"
        others = [o for o in map(self._live_conf, mine) if o is not None and o["starts_at"] <= c["ends_at"]
                  and o["ends_at"] >= c["starts_at"]]
        if others:
            self.behind[r["cmd_id"]] = [o["id"] for o in sorted(others, key=lambda o: (o["starts_at"], o["id"]))]
            return "CONFLICTING_REGISTRATIONS"
        mine.add(conf_id)
        taken.add(user)
        self.regs.append(dict(user_id=user, conference_id=conf_id, created_at=r["ts"]))

    def comment(self, r, body, _):
        if one._wrong_type(body, ["conference_id", "comment"]):
            return "FAIL_PARSE_REQUEST"
        conf_id, user = body.get("conference_id") or "", r["requester_id"]
        if not one.LOWER_UUID.fullmatch(conf_id) or one._text_fails(body, "comment", 3, 1000, True):
            return "VALIDATION_ERROR"
        c = self._live_conf(conf_id)
        if conf_id not in self.attended.get(user, ()):
            return "USER_NOT_REGISTERED_TO_CONFERENCE"
        if (user, conf_id) in self.given:
            return "FEEDBACK_ALREADY_GIVEN"
        if c is None or c["host_id"] not in self.users:
            return "NOT_FOUND"
        if c["status"] != "approved" and user != c["host_id"]:
            return "FORBIDDEN_USER"
        if user == c["host_id"]:
            return "HOST_CANNOT_GIVE_FEEDBACK"
        if c["ends_at"] > r["ts"]:
            return "CONFERENCE_NOT_ENDED"
        self.given.add((user, conf_id))
        new = f"new-{r['cmd_id']}"
        self.feedbacks[new] = dict(id=new, user_id=user, conference_id=conf_id, comment=body["comment"],
                                   created_at=r["ts"], deleted_at=None)

    def moderate(self, r, body, target):
        if target is None:
            return "FAIL_PARSE_REQUEST"
        if target not in self.feedbacks:
            return "NOT_FOUND"
        self.feedbacks[target]["deleted_at"] = r["ts"]

    def _by_email(self, email):
        return min((u["id"] for u in self.users.values() if u["email"] == email and u["deleted_at"] is None),
                   default=None)

    def add_user(self, r, body, _):
        if one._wrong_type(body, ["name", "email", "password_hash", "role"]):
            return "FAIL_PARSE_REQUEST"
        email = body.get("email") or ""
        if not one._good_name(body.get("name") or "") or len(email) > 320 or not one.ADDRESS.fullmatch(email) \
                or not body.get("password_hash") or body.get("role") not in ("user", "event_coordinator"):
            return "VALIDATION_ERROR"
        if self._by_email(email) is not None:
            return "EMAIL_ALREADY_REGISTERED"
        new = f"z-new-{r['cmd_id']}"
        self.users[new] = dict(id=new, name=body["name"], email=email, password_hash=body["password_hash"],
                               role=body["role"], bio=None, created_at=r["ts"], updated_at=r["ts"], deleted_at=None)

    def _live_user(self, user):
        u = self.users.get(user)
        return u if u is not None and u["deleted_at"] is None else None

    def drop_user(self, r, body, target):
        if target is None:
            return "FAIL_PARSE_REQUEST"
        if self._live_user(target) is None:
            return "NOT_FOUND"
        self.users[target]["deleted_at"] = r["ts"]

    def profile(self, r, body, _):
        if one._wrong_type(body, ["name", "bio"]):
            return "FAIL_PARSE_REQUEST"
        name, bio = body.get("name"), body.get("bio")
        if (name and not one._good_name(name)) or len(bio or "") > 500:
            return "VALIDATION_ERROR"
        u = self._live_user(r["requester_id"])
        if u is None:
            return "NOT_FOUND"
        u.update({k: v for k, v in (("name", name), ("bio", bio)) if v is not None}, updated_at=r["ts"])

    def login(self, r, body, _):
        if one._wrong_type(body, ["email"]) or not isinstance(body.get("password_ok"), (bool, type(None))):
            return "FAIL_PARSE_REQUEST"
        if not body.get("email") or body.get("password_ok") is None:
            return "VALIDATION_ERROR"
        user = self._by_email(body["email"])
        if user is None:
            return "NOT_FOUND"
        if not body["password_ok"]:
            return "CREDENTIALS_NOT_MATCH"
        old = [s for s in self.sessions if s["user_id"] == user]
        self.sessions = [s for s in self.sessions if s["user_id"] != user]
        self.sessions.append(dict(token=f"new-{r['cmd_id']}", user_id=user,
                                  created_at=min((s["created_at"] for s in old), default=r["ts"]),
                                  expires_at=r["ts"] + pd.Timedelta(days=30)))

    def refresh(self, r, body, _):
        if one._wrong_type(body, ["refresh_token"]):
            return "FAIL_PARSE_REQUEST"
        if not body.get("refresh_token"):
            return "VALIDATION_ERROR"
        s = next((s for s in self.sessions if s["token"] == body["refresh_token"]), None)
        if s is None or s["expires_at"] < r["ts"]:
            return "INVALID_REFRESH_TOKEN"
        if self._live_user(s["user_id"]) is None:
            return "NOT_FOUND"

    def logout(self, r, body, _):
        left = [s for s in self.sessions if s["user_id"] != r["requester_id"]]
        if len(left) == len(self.sessions):
            return "INVALID_BEARER_TOKEN"
        self.sessions = left


API = "/api/v1"
ACTIONS = {
    f"POST {API}/conferences": (Service.propose, {"user"}),
    f"PATCH {API}/conferences/:id": (Service.edit, {"user"}),
    f"DELETE {API}/conferences/:id": (Service.drop, {"user", "event_coordinator"}),
    f"PATCH {API}/conferences/:id/status": (Service.review, {"event_coordinator"}),
    f"POST {API}/registrations": (Service.register, {"user"}),
    f"POST {API}/feedbacks": (Service.comment, {"user"}),
    f"DELETE {API}/feedbacks/:id": (Service.moderate, {"event_coordinator"}),
    f"POST {API}/users": (Service.add_user, {"admin"}),
    f"DELETE {API}/users/:id": (Service.drop_user, {"admin"}),
    f"PATCH {API}/users/me": (Service.profile, None),
    f"POST {API}/auth/login": (Service.login, "public"),
    f"POST {API}/auth/refresh": (Service.refresh, "public"),
    f"POST {API}/auth/logout": (Service.logout, None),
}


def run(root: str, actions=None) -> tuple[dict, Service]:
    """``{cmd_id: (action, error code)}`` and the service afterwards."""
    service, out = Service(root), {}
    log = one.load(root, "api_requests").drop_duplicates("cmd_id").sort_values(["ts", "cmd_id"])
    for r in log.to_dict("records"):
        action = f"{r['method']} {r['route']}"
        if action not in (actions or ACTIONS):
            continue
        method, roles = ACTIONS[action]
        code = None if roles == "public" else one.token_code(r, roles)
        if code is None:
            target = one._segment(r, 4)
            target = target.lower() if target and one.UUID_ANY.fullmatch(target) else None
            code = method(service, r, one.parse_body(one.none(r["body"])), target)
        out[r["cmd_id"]] = (action, code)
    return out, service
