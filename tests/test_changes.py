from seatwise.plans import changes
from tests.sql_check import assert_same


def test_bulk_changes_match_sql(spark, medium):
    assert_same(changes.bulk_enroll_job(spark, medium), medium, changes.BULK_ENROLL_SQL)
    assert_same(changes.bulk_soft_delete_job(spark, medium), medium, changes.BULK_SOFT_DELETE_SQL)
    assert_same(changes.purge_users_job(spark, medium), medium, changes.PURGE_USERS_SQL)


def test_export_documents_leave_out_empty_members(spark):
    import datetime as dt
    import json

    from seatwise.plans import export
    from seatwise.sources.tables import CONFERENCES, USERS
    t0 = dt.datetime(2024, 1, 2, 3, 4, 5)
    t1 = dt.datetime(2024, 1, 2, 3, 4, 5, 500000)
    confs = spark.createDataFrame([
        ("c1", "Title", "", "Ann", "Dr", "All", "", 0, t0, t1, "h", "approved", t0, t0, None),
        ("c2", "T2", "Desc", "Bo", "Mr", "All", None, 5, t0, t0, "h", "pending", t0, t0, None),
        ("c3", "Gone", "D", "C", "M", "A", None, 5, t0, t0, "h", "pending", t0, t0, t0),
    ], CONFERENCES)
    users = spark.createDataFrame([("h", "Host", "h@x.example", "x", "user", None, t0, t0, None)],
                                  USERS)
    pairs = spark.createDataFrame([("u", "c2")], "user_id string, conference_id string")
    docs = {r.conference_id: json.loads(r.doc)
            for r in export.conference_documents(confs, users, pairs).collect()}
    assert set(docs) == {"c1", "c2"}
    assert "description" not in docs["c1"] and docs["c1"]["prerequisites"] == ""
    assert "seats" not in docs["c1"] and docs["c1"]["seats_taken"] == 0
    assert docs["c1"]["starts_at"] == "2024-01-02T03:04:05Z"
    assert docs["c1"]["ends_at"] == "2024-01-02T03:04:05.5Z"
    assert "prerequisites" not in docs["c2"] and docs["c2"]["seats"] == 5
    assert docs["c2"]["seats_taken"] == 1 and docs["c2"]["host"] == {"id": "h", "name": "Host"}


def test_time_buckets_and_text_do_not_depend_on_the_session_zone(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from seatwise.functions.times import utc_day, utc_floor, utc_text
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([(1705363199,)], "s long").select(
            F.timestamp_seconds("s").alias("ts"))
        row = df.select(F.unix_seconds(utc_floor(F.col("ts"), 3600)).alias("h"),
                        utc_day(F.col("ts")).alias("d"),
                        utc_text(F.col("ts"), "yyyy-MM-dd HH:mm:ss").alias("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.h == 1705363199 // 3600 * 3600
    assert row.d == dt.date(2024, 1, 15) and row.t == "2024-01-15 23:59:59"
