"""The repair of stored registrations against a plain loop."""

import datetime as dt
import random

import pytest
from seatwise.plans import repairs
from seatwise.sources.tables import CONFERENCES, REGISTRATIONS

T0 = dt.datetime(2024, 1, 16)


def plain(registrations, confs):
    """The verdict of every pair, registered one at a time."""
    times = {}
    for user, conf, at in registrations:
        times[user, conf] = min(at, times.get((user, conf), at))
    taken, mine, out = {}, {}, {}
    for at, user, conf in sorted((at, u, c) for (u, c), at in times.items()):
        code = None
        if conf in confs:
            seats, start, end = confs[conf]
            if taken.get(conf, 0) >= seats:
                code = "CONFERENCE_FULL"
            elif any(confs[o][1] <= end and confs[o][2] >= start for o in mine.get(user, ())):
                code = "CONFLICTING_REGISTRATIONS"
            else:
                taken[conf] = taken.get(conf, 0) + 1
                mine.setdefault(user, []).append(conf)
        out[user, conf] = (at, code)
    return out


@pytest.fixture(scope="module")
def contended(spark):
    """Made-up conferences with few seats that overlap in long chains."""
    rng = random.Random(3)
    confs = []
    for i in range(40):
        start = T0 + dt.timedelta(hours=i)
        confs.append((f"c{i}", "t", "d", "s", "s", "a", None, rng.choice([0, 3, 8, 60]), start, start + dt.timedelta(
            minutes=rng.choice([30, 60, 90, -60])), "h", "approved", T0, T0, T0 if i % 13 == 5 else None))
    regs = [(f"u{rng.randrange(50)}", f"c{rng.randrange(42)}", T0 + dt.timedelta(minutes=rng.randrange(90)))
            for _ in range(900)]
    return spark.createDataFrame(regs, REGISTRATIONS), spark.createDataFrame(confs, CONFERENCES)


def test_chain_of_one_user_settles_at_once(spark):
    """Each made-up conference overlaps the next, so every second one stays."""
    confs = [(f"c{i:02}", "t", "d", "s", "s", "a", None, 5, T0 + dt.timedelta(hours=i), T0 + dt.timedelta(hours=i + 1),
              "h", "approved", T0, T0, None) for i in range(30)]
    regs = [("u", f"c{i:02}", T0 + dt.timedelta(minutes=i)) for i in range(30)]
    judged = repairs.repair_registrations(spark.createDataFrame(regs, REGISTRATIONS),
                                          spark.createDataFrame(confs, CONFERENCES), max_rounds=2)
    kept = judged.where("error_code IS NULL").select("conference_id").collect()
    assert sorted(r.conference_id for r in kept) == [f"c{i:02}" for i in range(0, 30, 2)]
