from seatwise.plans import allocation, conflicts, directory
from tests import one_by_one
from tests.sql_check import assert_same


def test_calendar_conflicts(spark, medium):
    assert_same(conflicts.calendar_conflicts_job(spark, medium), medium,
                conflicts.CALENDAR_CONFLICTS_SQL)


def test_attendee_conflicts(spark, medium):
    assert_same(conflicts.attendee_conflicts_job(spark, medium), medium,
                conflicts.ATTENDEE_CONFLICTS_SQL)


def test_conflict_details_equal_loop(spark, medium):
    want = one_by_one.conflict_details(medium)
    got = {r.cmd_id: (r.n_conflicts, [c.id for c in r.conflicts])
           for r in conflicts.conflict_details_job(spark, medium).collect()}
    assert want and got == want


def test_active_proposals(spark, medium):
    assert_same(conflicts.active_proposals_job(spark, medium), medium,
                conflicts.ACTIVE_PROPOSALS_SQL)


def test_allocate_seats(spark, medium):
    assert_same(allocation.allocate_seats_job(spark, medium), medium,
                allocation.ALLOCATE_SEATS_SQL)


def test_directory_listings(spark, medium):
    assert_same(directory.conference_rosters_job(spark, medium), medium,
                directory.CONFERENCE_ROSTERS_SQL)
    assert_same(directory.first_roster_pages_job(spark, medium), medium,
                directory.FIRST_ROSTER_PAGES_SQL)
    assert_same(directory.user_schedules_job(spark, medium), medium,
                directory.USER_SCHEDULES_SQL)
    assert_same(directory.feedback_with_authors_job(spark, medium), medium,
                directory.FEEDBACK_WITH_AUTHORS_SQL)
    assert_same(directory.public_profiles_job(spark, medium), medium,
                directory.PUBLIC_PROFILES_SQL)


def test_profiles_match_sql(spark, medium):
    from seatwise.plans import profiles
    assert_same(profiles.profiles_job(spark, medium), medium, profiles.PROFILES_SQL)
