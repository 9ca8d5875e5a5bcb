"""Bearer-token and role checks, as the service's middleware applies them."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_BEARER_TOKEN = "NO_BEARER_TOKEN"
INVALID_BEARER_TOKEN = "INVALID_BEARER_TOKEN"
FORBIDDEN_ROLE = "FORBIDDEN_ROLE"

# Roles an action demands; actions not listed accept any authenticated role.
ROLE_RULES = {
    "POST /api/v1/conferences": ["user"],
    "PATCH /api/v1/conferences/:id": ["user"],
    "DELETE /api/v1/conferences/:id": ["user", "event_coordinator"],
    "PATCH /api/v1/conferences/:id/status": ["event_coordinator"],
    "POST /api/v1/feedbacks": ["user"],
    "DELETE /api/v1/feedbacks/:id": ["event_coordinator"],
    "POST /api/v1/registrations": ["user"],
    "POST /api/v1/users": ["admin"],
    "DELETE /api/v1/users/:id": ["admin"],
}

PUBLIC_PREFIX = "POST /api/v1/auth/"
LOGOUT = "POST /api/v1/auth/logout"


def is_public(action: Column) -> Column:
    return action.startswith(PUBLIC_PREFIX) & (action != LOGOUT)


def token_error(requester_id: Column, token_expires_at: Column, ts: Column) -> Column:
    """NO_BEARER_TOKEN, then INVALID_BEARER_TOKEN for a token that expired before ts."""
    return (F.when(requester_id.isNull(), F.lit(NO_BEARER_TOKEN))
            .when(token_expires_at < ts, F.lit(INVALID_BEARER_TOKEN)))


def role_error(action: Column, role: Column) -> Column:
    """FORBIDDEN_ROLE when the action demands roles and ``role`` is not one."""
    rules = F.create_map(*chain.from_iterable(
        (F.lit(a), F.array(*[F.lit(r) for r in roles])) for a, roles in ROLE_RULES.items()))
    demanded = F.try_element_at(rules, action)
    return F.when(demanded.isNotNull() & ~F.coalesce(F.array_contains(demanded, role), F.lit(False)),
                  F.lit(FORBIDDEN_ROLE))


def auth_error(action: Column, requester_id: Column, role: Column,
               token_expires_at: Column, ts: Column) -> Column:
    """First failing middleware check, NULL when the request passes."""
    return F.when(~is_public(action),
                  F.coalesce(token_error(requester_id, token_expires_at, ts),
                             role_error(action, role)))
