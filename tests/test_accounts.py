from seatwise.plans import codes, session_replay
from tests import one_by_one as ref


def _outcomes(df):
    return {r.cmd_id: r.error_code for r in df.collect()}


def _utc(times):
    return times.dt.tz_localize("UTC")


def _check(got, want):
    diff = [(k, got.get(k), want.get(k)) for k in set(got) | set(want) if got.get(k) != want.get(k)]
    assert not diff, diff[:10]


def test_replay_codes_equals_loop(spark, medium):
    got = {r.event_id: r.outcome for r in codes.replay_codes_job(spark, medium).collect()}
    _check(got, ref.replay_codes(medium))


def test_replay_sessions_equals_loop(spark, medium):
    got = {r.event_id: (r.outcome, r.expires_at)
           for r in session_replay.replay_sessions_job(spark, medium).collect()}
    _check(got, ref.replay_sessions(medium))
