"""Paged reads answered for every request of the log at once: the catalog,
conference rosters, user schedules and feedback lists, each as page rows and
one envelope per request."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.functions.auth import token_error
from seatwise.functions.ids import canonical_uuid, is_uuid
from seatwise.functions.params import as_bool, as_int, bool_ok, cursor, int_ok, param, uuid_ok
from seatwise.functions.patterns import contains_pattern, pattern_grams, text_grams
from seatwise.functions.times import parse_rfc3339
from seatwise.operators.paging import seek_pages, window_pages
from seatwise.operators.ranking import rank_within
from seatwise.plans.common import host_names, live, seats_taken
from seatwise.plans.rulebook import publish
from seatwise.session import checkpoint_root
from seatwise.sources.requests import FAIL_PARSE_REQUEST, query_map, requests_for, route_segment
from seatwise.sources.tables import CONFERENCE_CORE, USER_NAMES, Tables

VALIDATION_ERROR = "VALIDATION_ERROR"
INVALID_PAGINATION = "INVALID_PAGINATION"
NOT_FOUND = "NOT_FOUND"
FORBIDDEN_USER = "FORBIDDEN_USER"

ENVELOPE = ["cmd_id", "error_code", "n_rows", "has_more", "first_id", "last_id"]


def _first_error(*checks: Column) -> Column:
    return F.coalesce(*checks)


def _when(cond: Column, code: str) -> Column:
    return F.when(cond, F.lit(code))


def _page_requests(cmds: DataFrame) -> DataFrame:
    """Page requests with their query map, target and paging parameters.

    The map is produced by a one-row ``inline`` so it is computed once per
    request: filters on verdicts derived from it are pushed down by the
    optimizer, and without this boundary each pushed copy would decode the
    query string again.
    """
    q = F.coalesce(query_map(F.col("query")), F.create_map().cast("map<string,string>"))
    decoded = F.inline(F.array(F.struct(
        q.alias("_q"), route_segment(F.col("route"), F.col("path")).alias("target_id"))))
    return (cmds.select("*", decoded)
            .withColumn("_limit", param(F.col("_q"), "limit"))
            .withColumn("_after", param(F.col("_q"), "after_id"))
            .withColumn("_before", param(F.col("_q"), "before_id")))


def _common_checks(target_is_uuid: Column | None, nil_cursor_absent: bool,
                   both_cursors_error: bool) -> list[Column]:
    parse_ok = uuid_ok(F.col("_after")) & uuid_ok(F.col("_before")) & int_ok(F.col("_limit"))
    if target_is_uuid is not None:
        parse_ok = parse_ok & target_is_uuid
    limit = as_int(F.col("_limit"))
    checks = [token_error(F.col("requester_id"), F.col("token_expires_at"), F.col("ts")),
              _when(~parse_ok, FAIL_PARSE_REQUEST),
              _when(~F.coalesce(limit.between(1, 20), F.lit(False)), VALIDATION_ERROR)]
    if both_cursors_error:
        both = (cursor(F.col("_after"), nil_cursor_absent).isNotNull()
                & cursor(F.col("_before"), nil_cursor_absent).isNotNull())
        checks.append(_when(both, INVALID_PAGINATION))
    return checks


def _envelopes(judged: DataFrame, envelopes: DataFrame) -> DataFrame:
    ok = F.col("error_code").isNull()
    return (judged.select("cmd_id", "error_code").join(envelopes, "cmd_id", "left")
            .select("cmd_id", "error_code",
                    F.when(ok, F.coalesce("n_rows", F.lit(0))).alias("n_rows"),
                    F.when(ok, F.coalesce("has_more", F.lit(False))).alias("has_more"),
                    F.when(ok, F.col("first_id")).alias("first_id"),
                    F.when(ok, F.col("last_id")).alias("last_id")))


# -- rosters -----------------------------------------------------------------

def roster_pages(requests: DataFrame, confs: DataFrame, users: DataFrame,
                 pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Attendee pages by user id for every roster request, plus envelopes.

    Only hosts may page through their own roster when they are plain users;
    coordinators and admins see every roster.
    """
    cmds = _page_requests(requests_for(requests, "GET", "/api/v1/registrations/conferences/:id"))
    found = (live(confs).join(host_names(users), "host_id", "inner")
             .select(F.col("id").alias("conference_id"), F.col("host_id").alias("_host")))
    cmds = (cmds.withColumn("conference_id", canonical_uuid(F.col("target_id")))
            .join(found, "conference_id", "left"))
    error = _first_error(
        *_common_checks(F.coalesce(is_uuid(F.col("target_id")), F.lit(False)), True, True),
        _when(F.col("_host").isNull(), NOT_FOUND),
        _when((F.col("requester_role") == "user") & (F.col("requester_id") != F.col("_host")),
              FORBIDDEN_USER))
    judged = cmds.withColumn("error_code", error)
    ok = (judged.where(F.col("error_code").isNull())
          .select("cmd_id", "conference_id", as_int(F.col("_limit")).alias("limit"),
                  cursor(F.col("_after"), True).alias("after_user_id"),
                  cursor(F.col("_before"), True).alias("before_user_id")))
    attendees = (pairs.join(found.select("conference_id"), "conference_id", "left_semi")
                 .join(users.select(F.col("id").alias("user_id"), "name"), "user_id", "inner"))
    rows, env = seek_pages(ok, attendees, ["conference_id"], ["user_id"], "user_id")
    return rows.select("cmd_id", "rank", "user_id", "name"), _envelopes(judged, env)


def attendee_pages_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return roster_pages(t.raw("api_requests"), t.distinct("conferences", CONFERENCE_CORE), t.distinct("users", USER_NAMES),
                        t.pairs())[0]


def roster_page_info_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return roster_pages(t.raw("api_requests"), t.distinct("conferences", CONFERENCE_CORE), t.distinct("users", USER_NAMES),
                        t.pairs())[1]


# -- feedback ----------------------------------------------------------------

def feedback_pages(requests: DataFrame, feedbacks: DataFrame,
                   users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Live feedback pages by feedback id; both cursors may bound one page.

    The conference is not checked, so an unknown conference yields an empty
    page rather than an error.
    """
    cmds = _page_requests(requests_for(requests, "GET", "/api/v1/feedbacks/conferences/:id"))
    error = _first_error(
        *_common_checks(F.coalesce(is_uuid(F.col("target_id")), F.lit(False)), True, False))
    judged = cmds.withColumn("error_code", error)
    ok = (judged.where(F.col("error_code").isNull())
          .select("cmd_id", canonical_uuid(F.col("target_id")).alias("conference_id"),
                  as_int(F.col("_limit")).alias("limit"),
                  cursor(F.col("_after"), True).alias("after_feedback_id"),
                  cursor(F.col("_before"), True).alias("before_feedback_id")))
    items = (live(feedbacks)
             .join(users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name")),
                   "user_id", "inner")
             .select("conference_id", F.col("id").alias("feedback_id"), "user_id", "user_name",
                     "comment", "created_at"))
    rows, env = seek_pages(ok, items, ["conference_id"], ["feedback_id"], "feedback_id")
    return (rows.select("cmd_id", "rank", "feedback_id", "user_id", "user_name", "comment",
                        "created_at"), _envelopes(judged, env))


def feedback_pages_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return feedback_pages(t.raw("api_requests"), t.distinct("feedbacks"), t.distinct("users", USER_NAMES))[0]


def feedback_page_info_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return feedback_pages(t.raw("api_requests"), t.distinct("feedbacks"), t.distinct("users", USER_NAMES))[1]


# -- schedules ---------------------------------------------------------------

def schedule_pages(requests: DataFrame, confs: DataFrame, users: DataFrame,
                   pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A user's registered conferences by (starts_at, id), deleted ones too.

    Conferences that ended before the request are left out unless it asks
    for ``include_past``. A cursor names a conference; its key comes from any
    conference row, and an unknown one gives an empty page.
    """
    by_id = requests_for(requests, "GET", "/api/v1/registrations/users/:id")
    me = requests_for(requests, "GET", "/api/v1/registrations/users/me")
    cmds = _page_requests(by_id.unionByName(me))
    is_me = F.col("route").endswith("/me")
    past = param(F.col("_q"), "include_past")
    target_ok = is_me | F.coalesce(is_uuid(F.col("target_id")), F.lit(False))
    target = F.when(is_me, F.col("requester_id")).otherwise(canonical_uuid(F.col("target_id")))
    checks = _common_checks(target_ok & bool_ok(past), True, True)
    error = _first_error(*checks, _when((F.col("requester_role") == "user")
                                        & (target != F.col("requester_id")), FORBIDDEN_USER))
    judged = cmds.withColumn("error_code", error)
    keys = confs.select(F.col("id").alias("_cursor"), F.struct("starts_at", "id").alias("_from"))
    ok = (judged.where(F.col("error_code").isNull())
          .select("cmd_id", "ts", target.alias("user_id"), as_int(F.col("_limit")).alias("limit"),
                  as_bool(past).alias("_past"),
                  F.coalesce(cursor(F.col("_after"), True),
                             cursor(F.col("_before"), True)).alias("_cursor"),
                  cursor(F.col("_before"), True).isNotNull().alias("_backward"))
          .join(keys, "_cursor", "left"))
    shown = (confs.join(host_names(users), "host_id", "inner")
             .select(F.col("id").alias("conference_id"), "title", "starts_at", "ends_at", "host_id", "host_name"))
    mine = (pairs.join(ok.select("user_id").distinct(), "user_id", "left_semi")
            .join(shown.select("conference_id", "starts_at", "ends_at"), "conference_id", "inner"))
    key, backward = F.struct("starts_at", "conference_id"), F.col("_backward")
    beyond = F.when(backward, key < F.col("_from")).otherwise(key > F.col("_from"))
    joined = (ok.join(mine, "user_id", "inner")
              .where((F.col("_past") | (F.col("ends_at") > F.col("ts")))
                     & (F.col("_cursor").isNull() | (F.col("_from").isNotNull() & beyond)))
              .select("cmd_id", "limit", "_backward", "conference_id", F.when(~backward, key).alias("_up"),
                      F.when(backward, key).alias("_down")))
    rows, env = window_pages(joined, ok, "conference_id", order=[F.col("_up").asc(), F.col("_down").desc()])
    # Titles, names and counts are fetched for the rows of the pages only.
    rows = (rows.select("cmd_id", "rank", "conference_id").join(shown, "conference_id", "inner")
            .join(seats_taken(pairs), "conference_id", "left")
            .withColumn("seats_taken", F.coalesce("seats_taken", F.lit(0).cast("long"))))
    return (rows.select("cmd_id", "rank", "conference_id", "title", "starts_at", "ends_at",
                        "host_id", "host_name", "seats_taken"), _envelopes(judged, env))


def schedule_pages_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return schedule_pages(t.raw("api_requests"), t.distinct("conferences", CONFERENCE_CORE), t.distinct("users", USER_NAMES),
                          t.pairs())[0]


def schedule_page_info_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return schedule_pages(t.raw("api_requests"), t.distinct("conferences", CONFERENCE_CORE), t.distinct("users", USER_NAMES),
                          t.pairs())[1]


# -- catalog -----------------------------------------------------------------

SEEK_BLOCK = 64
# Each scan of a request reads so many times as many blocks as the one before.
SEEK_GROWTH = 4


def _passes(row: Callable[[str], Column]) -> Column:
    """Whether a conference, whose columns ``row`` gives, passes the filters of a
    request and lies beyond its cursor."""
    beyond = F.when(F.col("_away"), row("key") < F.col("_from")).otherwise(row("key") > F.col("_from"))
    return ((F.col("_past") | (row("ends_at") > F.col("ts")))
            & (F.col("_s_after").isNull() | (row("starts_at") > F.col("_s_after")))
            & (F.col("_s_before").isNull() | (row("starts_at") < F.col("_s_before")))
            & (F.col("_cursor").isNull() | beyond)
            & (F.col("_title").isNull()
               | F.like(F.lower(row("title")), F.lower(contains_pattern(F.col("_title"))))))


def _join_host(requests: DataFrame, listed: DataFrame) -> DataFrame:
    """Every request for one host paired with that host's conferences that pass
    its filters and lie beyond its cursor."""
    key = F.struct(F.when(F.col("_by_start"), F.col("starts_at")).alias("at"), F.col("conference_id").alias("id"))
    return (requests.join(listed, (F.col("_host") == F.col("host_id")) & (F.col("status") == F.col("c_status")))
            .withColumn("key", key).where(_passes(F.col))
            .select("cmd_id", "limit", "_backward", "conference_id", F.lit(0).cast("long").alias("_seek"),
                    F.when(~F.col("_away"), F.col("key")).alias("_up"), F.when(F.col("_away"), F.col("key")).alias("_down")))


def _by_term(requests: DataFrame, listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Requests with the ``_term`` to look up, and conferences once for every term
    they are listed under.

    The term of a title search is that piece of its text which the fewest titles
    contain. All conferences are listed under the empty term, for requests without
    a title or with nothing but wildcards.
    """
    titled = requests.where(F.col("_title").isNotNull())
    asked = titled.select("_title").distinct().select(
        "_title", F.explode(pattern_grams(F.lower(contains_pattern(F.col("_title"))))).alias("_term")).checkpoint()
    holding = (listed.select("conference_id", F.explode(text_grams(F.lower("title"))).alias("_term"))
               .join(asked.select("_term").distinct(), "_term", "left_semi").distinct()).checkpoint()
    sizes = holding.groupBy("_term").agg(F.count(F.lit(1)).alias("_size"))
    rarest = (asked.join(sizes, "_term", "left").groupBy("_title")
              .agg(F.min(F.struct(F.coalesce("_size", F.lit(0)), "_term"))["_term"].alias("_term"))).checkpoint()
    terms = holding.join(rarest.select("_term").distinct(), "_term", "left_semi")
    everything = F.lit("").alias("_term")
    return (requests.where(F.col("_title").isNull()).select("*", everything).unionByName(
                titled.join(rarest, "_title", "left").na.fill("", ["_term"])),
            listed.select("*", everything).unionByName(listed.join(terms, "conference_id")))


def _seek_catalog(requests: DataFrame, listed: DataFrame) -> DataFrame:
    """At least the ``limit + 1`` matching conferences nearest each request's
    cursor, if there are so many, found by scanning blocks of the catalog.

    The conferences of one status and term (see :func:`_by_term`) are sorted by start
    and by id and cut into blocks of ``SEEK_BLOCK``, each kept as one row. A small
    index holds the first and last key of every block and the bounds of its times,
    so that a request passes over all blocks that its cursor and times rule out. It
    reads the first of the others; if its page is not full then, the next four, and
    so on. A scan gives one row per request and block with the ids found, never a row per
    conference looked at, and is written once.
    """
    checkpoint_root(requests.sparkSession)
    requests, listed_by_term = _by_term(requests, listed)
    lists = ["status", "_by_start", "_term"]
    sides = (listed_by_term.withColumn("_by_start", F.explode(F.array(F.lit(True), F.lit(False))))
             .withColumn("_at", F.when(F.col("_by_start"), F.col("starts_at")))
             .select(F.col("c_status").alias("status"), "_by_start", "_term", "_at", "conference_id", "title", "starts_at",
                     "ends_at"))
    ranked = rank_within(sides, lists, ["_at", "conference_id"], out="pos")
    entry = F.struct("pos", F.struct(F.col("_at").alias("at"), F.col("conference_id").alias("id")).alias("key"),
                     "title", "starts_at", "ends_at")
    blocks = (ranked.groupBy(*lists, F.floor(F.col("pos") / SEEK_BLOCK).alias("blk"))
              .agg(F.array_sort(F.collect_list(entry)).alias("entries"), F.min("starts_at").alias("first_start"),
                   F.max("starts_at").alias("last_start"), F.max("ends_at").alias("last_end"))).checkpoint()
    index = blocks.groupBy(*lists).agg(F.array_sort(F.collect_list(F.struct(
        "blk", F.col("entries")[0]["key"].alias("lo"), F.element_at("entries", -1)["key"].alias("hi"),
        "first_start", "last_start", "last_end"))).alias("_index")).checkpoint()

    def may_match(b: Column) -> Column:
        beyond = F.when(F.col("_away"), b["lo"] < F.col("_from")).otherwise(b["hi"] > F.col("_from"))
        unread = F.when(F.col("_away"), b["blk"] < F.col("_read")).otherwise(b["blk"] > F.col("_read"))
        return ((F.col("_past") | (b["last_end"] > F.col("ts")))
                & (F.col("_s_after").isNull() | (b["last_start"] > F.col("_s_after")))
                & (F.col("_s_before").isNull() | (b["first_start"] < F.col("_s_before")))
                & (F.col("_cursor").isNull() | beyond) & (F.col("_read").isNull() | unread))

    def in_seek_order(found: Column) -> Column:
        return F.when(F.col("_away"), F.reverse(found)).otherwise(found)

    def with_index(reqs: DataFrame) -> DataFrame:
        # Most requests look at the few lists of the empty term.
        every, some = F.col("_term") == "", F.col("_term") != ""
        return reqs.where(every).join(F.broadcast(index.where(every)), lists).unionByName(
            reqs.where(some).join(index.where(some), lists))

    open_ = requests.withColumn("_read", F.lit(None).cast("long")).withColumn("_have", F.lit(0).cast("long"))
    found, width = None, 1
    while True:
        ahead = (with_index(open_)
                 .withColumn("_next", F.slice(in_seek_order(F.filter("_index", may_match)), 1, width + 1)["blk"])
                 .drop("_index").where(F.size("_next") > 0)
                 .withColumn("_more", F.size("_next") > width).withColumn("_next", F.slice("_next", 1, width))
                 .withColumn("_read", F.element_at("_next", -1))).checkpoint()
        if ahead.isEmpty():
            break
        hits = (ahead.withColumn("blk", F.explode("_next")).join(blocks, [*lists, "blk"])
                .select("cmd_id", "limit", "_backward", "_away", F.slice(in_seek_order(F.filter(
                    "entries", lambda e: _passes(e.getField))), F.lit(1), F.col("limit").cast("int") + 1).alias("_hits"))
                .where(F.size("_hits") > 0)
                .withColumn("_hits", F.transform("_hits", lambda e: F.struct(e["pos"].alias("pos"), e["key"]["id"].alias("id"))))
                ).checkpoint()
        found = hits if found is None else found.unionByName(hits)
        new = hits.groupBy("cmd_id").agg(F.sum(F.size("_hits")).alias("_new"))
        open_ = (ahead.where("_more").join(new, "cmd_id", "left")
                 .withColumn("_have", F.col("_have") + F.coalesce("_new", F.lit(0)))
                 .where(F.col("_have") <= F.col("limit")).select(open_.columns))
        width *= SEEK_GROWTH
    if found is None:
        return _join_host(requests.limit(0), listed)
    none = F.lit(None).cast("struct<at:timestamp,id:string>")
    return (found.select("cmd_id", "limit", "_backward", "_away", F.explode("_hits").alias("_hit"))
            .select("cmd_id", "limit", "_backward", F.col("_hit.id").alias("conference_id"),
                    F.when(F.col("_away"), -F.col("_hit.pos")).otherwise(F.col("_hit.pos")).alias("_seek"),
                    none.alias("_up"), none.alias("_down")))


CATALOG_STATUSES = ["pending", "approved", "rejected"]


def catalog_pages(requests: DataFrame, confs: DataFrame, users: DataFrame,
                  pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Answer every catalog query: filters, row security, keyset paging.

    A plain user asking for a status other than approved sees only the
    conferences they host, and naming another host is FORBIDDEN_USER.

    Requests limited to one host join on that host; all others scan blocks of
    the catalog from their cursor (see :func:`_seek_catalog`).
    ``order_by=starts_at`` sorts by (starts_at, id), ``created_at`` by id
    (ids are time-ordered); ``after_id`` keeps keys beyond the cursor in the
    listing direction and ``before_id`` keys before it.
    """
    cmds = _page_requests(requests_for(requests, "GET", "/api/v1/conferences"))
    q = F.col("_q")
    status, order_by, order = param(q, "status"), param(q, "order_by"), param(q, "order")
    host, title = param(q, "host_id"), F.try_element_at(q, F.lit("title"))
    s_before, s_after = param(q, "starts_before"), param(q, "starts_after")
    past = param(q, "include_past")
    parse_ok = uuid_ok(host) & bool_ok(past)
    times_ok = ((s_before.isNull() | parse_rfc3339(s_before).isNotNull())
                & (s_after.isNull() | parse_rfc3339(s_after).isNotNull()))
    valid = (F.coalesce(status.isin(CATALOG_STATUSES), F.lit(False))
             & F.coalesce(order_by.isin("created_at", "starts_at"), F.lit(False))
             & F.coalesce(order.isin("asc", "desc"), F.lit(False)) & times_ok)
    checks = _common_checks(parse_ok, False, True)
    checks.insert(3, _when(~valid, VALIDATION_ERROR))
    plain_user = (F.col("requester_role") == "user") & (status != "approved")
    error = _first_error(*checks, _when(plain_user & canonical_uuid(host).isNotNull()
                                        & (canonical_uuid(host) != F.col("requester_id")),
                                        FORBIDDEN_USER))
    judged = cmds.withColumn("error_code", error)
    by_start, backward = order_by == "starts_at", cursor(F.col("_before"), False).isNotNull()
    keys = confs.select(F.col("id").alias("_cursor"), "starts_at").dropDuplicates(["_cursor"])
    ok = (judged.where(F.col("error_code").isNull())
          .select("cmd_id", "ts", status.alias("status"),
                  F.when(plain_user, F.col("requester_id")).otherwise(canonical_uuid(host))
                  .alias("_host"),
                  title.alias("_title"), parse_rfc3339(s_before).alias("_s_before"),
                  parse_rfc3339(s_after).alias("_s_after"), as_bool(past).alias("_past"),
                  by_start.alias("_by_start"), ((order == "desc") != backward).alias("_away"),
                  as_int(F.col("_limit")).alias("limit"),
                  F.coalesce(cursor(F.col("_after"), False),
                             cursor(F.col("_before"), False)).alias("_cursor"),
                  backward.alias("_backward"))
          .join(keys.withColumn("_known", F.lit(True)), "_cursor", "left")
          .withColumn("_from", F.struct(F.when(F.col("_by_start"), F.col("starts_at")).alias("at"),
                                        F.col("_cursor").alias("id"))).drop("starts_at"))
    ok = ok.checkpoint()
    shown = live(confs).join(host_names(users), "host_id", "inner").withColumnRenamed("id", "conference_id")
    listed = shown.select("conference_id", "title", F.col("status").alias("c_status"), "starts_at", "ends_at",
                          "host_id").checkpoint()
    # An unknown cursor gives an empty page.
    asked = ok.where(F.col("_cursor").isNull() | F.col("_known")).drop("_known")
    found = _seek_catalog(asked.where(F.col("_host").isNull()), listed).unionByName(
        _join_host(asked.where(F.col("_host").isNotNull()), listed))
    rows, env = window_pages(found, ok, "conference_id",
                             order=[F.col("_seek").asc(), F.col("_up").asc(), F.col("_down").desc()])
    # Titles, names and counts are fetched for the rows of the pages only.
    rows = (rows.select("cmd_id", "rank", "conference_id").join(shown, "conference_id", "inner")
            .join(seats_taken(pairs), "conference_id", "left")
            .withColumn("seats_taken", F.coalesce("seats_taken", F.lit(0).cast("long"))))
    return (rows.select("cmd_id", "rank", "conference_id", "title", "status", "seats", "seats_taken", "starts_at",
                        "ends_at", "host_id", "host_name"), _envelopes(judged, env))


def catalog_pages_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    rows, envelopes = catalog_pages(t.raw("api_requests"), t.distinct("conferences", CONFERENCE_CORE), t.distinct("users", USER_NAMES),
                         t.pairs())
    return publish(spark, "catalog_pages", rows, envelopes=envelopes)


def catalog_page_info_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog_pages(t.raw("api_requests"), t.distinct("conferences", CONFERENCE_CORE), t.distinct("users", USER_NAMES),
                         t.pairs())[1]


def serve_catalog(spark: SparkSession, root: str, requests_path: str, out_dir: str) -> None:
    """Answer a table of catalog requests against the tables under ``root``
    and write ``pages`` and ``envelopes`` as Parquet tables under ``out_dir``."""
    t = Tables(spark, root)
    reqs = spark.read.parquet(requests_path)
    rows, env = catalog_pages(reqs, t.distinct("conferences", CONFERENCE_CORE), t.distinct("users", USER_NAMES), t.pairs())
    rows.write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/pages")
    env.write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/envelopes")
