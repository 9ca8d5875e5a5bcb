"""Decoding of the raw request log into typed command rows.

A request row carries the HTTP method, the route pattern, the concrete path,
the principal's claims, and a raw query string or JSON body. Decoding is pure
column arithmetic: the body is parsed with ``from_json`` and the query string
is split and percent-decoded with built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAIL_PARSE_REQUEST = "FAIL_PARSE_REQUEST"
# JSON as the standard has it: double quotes and plain numbers only.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def action(method: Column, route: Column) -> Column:
    """``METHOD /route/pattern``, the key that rules and roles are defined on."""
    return F.concat_ws(" ", method, route)


def route_segment(route: Column, path: Column, placeholder: str = ":id") -> Column:
    """The path segment standing where ``placeholder`` stands in the route."""
    position = F.array_position(F.split(route, "/"), placeholder)
    return F.when(position > 0, F.try_element_at(F.split(path, "/"), position.cast("int")))


def _object_entries(body: Column) -> Column:
    # Wrapping the body in brackets makes trailing text or a second value
    # invalid JSON, so exactly one object parses to an array of size one.
    wrapped = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<map<string,string>>",
                          STRICT_JSON)
    return F.when((F.size(wrapped) == 1) & F.element_at(wrapped, 1).isNotNull(),
                  F.element_at(wrapped, 1))


def body_object(body: Column) -> Column:
    """The body's top-level members as text, NULL unless it is one JSON object.

    Strings are unescaped; numbers, booleans, objects and arrays keep their
    JSON text. Members whose value is JSON null are left out.
    """
    return F.map_filter(_object_entries(body), lambda k, v: v.isNotNull())


def query_map(query: Column) -> Column:
    """``k=v&k=v`` pairs as a map, percent-decoded with ``+`` read as a space.

    A repeated key keeps its first value, as the service's query binding
    does. The pairs are folded into the map left to right, decoding each
    pair once, so the cost stays linear in the length of the query string
    even when the optimizer inlines this expression at several places.
    """
    def key(p: Column) -> Column:
        raw = F.substring_index(p, "=", 1)
        return F.coalesce(F.try_url_decode(raw), raw)

    def value(p: Column) -> Column:
        return F.when(F.instr(p, "=") > 0,
                      F.try_url_decode(F.substring(p, F.instr(p, "=") + 1, F.length(p)))
                      ).otherwise(F.lit(""))

    empty = F.create_map().cast("map<string,string>")
    pairs = F.filter(F.split(query, "&"), lambda p: p != "")
    return F.aggregate(pairs, empty, lambda acc, p: F.when(
        F.map_contains_key(acc, key(p)), acc).otherwise(
        F.map_concat(acc, F.create_map(key(p), value(p)))))


def json_member_type(body: Column, member: str) -> Column:
    """JSON type of one top-level member: STRING, BIGINT, DECIMAL(..), DOUBLE,
    BOOLEAN, OBJECT<..>, ARRAY<..>, VOID for null; NULL when absent or when the
    body does not parse as a variant."""
    value = F.try_parse_json(body)
    return F.schema_of_variant(F.try_variant_get(value, f"$.{member}", "variant"))


def is_json_string(body: Column, member: str) -> Column:
    t = json_member_type(body, member)
    return t.isNull() | (t == "STRING") | (t == "VOID")


def is_json_integer(body: Column, member: str) -> Column:
    """The member is absent, null, or a whole number that fits an int column."""
    t = json_member_type(body, member)
    fits = F.try_variant_get(F.try_parse_json(body), f"$.{member}", "int").isNotNull()
    return t.isNull() | (t == "VOID") | ((t == "BIGINT") & fits)


def is_json_boolean(body: Column, member: str) -> Column:
    t = json_member_type(body, member)
    return t.isNull() | (t == "BOOLEAN") | (t == "VOID")


def decode_fields(body: Column, query: Column) -> Column:
    """Body members when a body is present, else query pairs, else empty."""
    return (F.when(body.isNotNull(), body_object(body))
            .when(query.isNotNull(), query_map(query))
            .otherwise(F.create_map().cast("map<string,string>")))


def parse_commands(requests: DataFrame) -> DataFrame:
    """One typed command per ``cmd_id``: retried copies collapse to one row.

    Columns: cmd_id, ts, action, target_id, requester_id, requester_role,
    token_expires_at, fields (map of member or query values), error_code
    (FAIL_PARSE_REQUEST when a present body is not exactly one JSON object).
    """
    return decode_requests(requests.dropDuplicates(["cmd_id"]))


def decode_requests(requests: DataFrame) -> DataFrame:
    """The typed columns of :func:`parse_commands`, row by row."""
    fields = decode_fields(F.col("body"), F.col("query"))
    return (requests
            .select("cmd_id", "ts",
                    action(F.col("method"), F.col("route")).alias("action"),
                    route_segment(F.col("route"), F.col("path")).alias("target_id"),
                    "requester_id", "requester_role", "token_expires_at",
                    fields.alias("fields"),
                    F.when(F.col("body").isNotNull() & fields.isNull(),
                           F.lit(FAIL_PARSE_REQUEST)).alias("error_code")))


def requests_for(requests: DataFrame, method: str, route: str) -> DataFrame:
    """One row per ``cmd_id`` for one action; the filter reaches the scan.

    Retried copies of a request carry its ``cmd_id``, so one row of each stays.
    """
    return (requests.where((F.col("method") == method) & (F.col("route") == route))
            .dropDuplicates(["cmd_id"]))
