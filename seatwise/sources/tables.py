"""Declared schemas and typed scans of the service's tables.

Every table is read with its declared schema, never inferred. Readers return
lazy DataFrames, so Catalyst prunes columns and pushes filters into the
Parquet scan of whatever the caller selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, I, D, TS, B = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                     T.TimestampType(), T.BooleanType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


USERS = _schema(("id", S), ("name", S), ("email", S), ("password_hash", S), ("role", S),
                ("bio", S), ("created_at", TS), ("updated_at", TS), ("deleted_at", TS))

CONFERENCES = _schema(("id", S), ("title", S), ("description", S), ("speaker_name", S),
                      ("speaker_title", S), ("target_audience", S), ("prerequisites", S),
                      ("seats", I), ("starts_at", TS), ("ends_at", TS), ("host_id", S),
                      ("status", S), ("created_at", TS), ("updated_at", TS), ("deleted_at", TS))

REGISTRATIONS = _schema(("user_id", S), ("conference_id", S), ("created_at", TS))

FEEDBACKS = _schema(("id", S), ("user_id", S), ("conference_id", S), ("comment", S),
                    ("created_at", TS), ("deleted_at", TS))

AUTH_SESSIONS = _schema(("token", S), ("user_id", S), ("created_at", TS), ("expires_at", TS))

API_REQUESTS = _schema(("cmd_id", L), ("ts", TS), ("method", S), ("route", S), ("path", S),
                       ("requester_id", S), ("requester_role", S), ("token_expires_at", TS),
                       ("query", S), ("body", S))

CODE_EVENTS = _schema(("event_id", L), ("ts", TS), ("email", S), ("purpose", S),
                      ("action", S), ("code", S))

SESSION_EVENTS = _schema(("event_id", L), ("ts", TS), ("user_id", S), ("action", S),
                         ("token", S))

METRIC_SAMPLES = _schema(("metric", S), ("instance", S), ("ts", TS), ("value", D))

ACCESS_LOG = _schema(("time", TS), ("level", S), ("message", S), ("referer", S), ("ip", S),
                     ("host", S), ("url", S), ("ua", S), ("latency", S), ("status", I),
                     ("method", S))

ACCOUNT_REQUESTS = _schema(("request_id", L), ("ts", TS), ("purpose", S), ("action", S), ("email", S),
                           ("code", S), ("name", S), ("password_hash", S))

SCHEMAS: dict[str, T.StructType] = {
    "users": USERS,
    "conferences": CONFERENCES,
    "registrations": REGISTRATIONS,
    "feedbacks": FEEDBACKS,
    "auth_sessions": AUTH_SESSIONS,
    "api_requests": API_REQUESTS,
    "code_events": CODE_EVENTS,
    "session_events": SESSION_EVENTS,
    "metric_samples": METRIC_SAMPLES,
    "access_log": ACCESS_LOG,
    "account_requests": ACCOUNT_REQUESTS,
}

# Columns declared NOT NULL in the service's table definitions.
NOT_NULL = {
    "users": ["id", "name", "email", "password_hash", "role", "created_at", "updated_at"],
    "conferences": ["id", "title", "description", "speaker_name", "speaker_title",
                    "target_audience", "seats", "starts_at", "ends_at", "host_id", "status",
                    "created_at", "updated_at"],
    "registrations": ["user_id", "conference_id", "created_at"],
    "feedbacks": ["id", "user_id", "conference_id", "comment", "created_at"],
    "auth_sessions": ["token", "created_at", "expires_at"],
}

# Maximum lengths, in code points, of the service's text columns.
MAX_LENGTH = {
    "users": {"name": 100, "email": 320, "password_hash": 60, "bio": 500},
    "conferences": {"title": 100, "description": 1000, "speaker_name": 100,
                    "speaker_title": 100, "target_audience": 255, "prerequisites": 255},
    "feedbacks": {"comment": 1000},
    "auth_sessions": {"token": 32},
}

# Column sets most read and rule jobs need.
CONFERENCE_CORE = ["id", "title", "status", "seats", "starts_at", "ends_at", "host_id",
                   "deleted_at"]
USER_NAMES = ["id", "name"]

ROLES = ["admin", "event_coordinator", "user"]
STATUSES = ["pending", "approved", "rejected"]


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Typed scan of one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table read as a file stream, in file order."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("basePath", root)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A one-file glob: the file source treats a plain path as its own base
    # folder, and a single file is not a folder.
    path = table_path(root, name)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


class Tables:
    """Lazy access to the tables of one folder, raw or de-duplicated.

    ``distinct`` removes exact repeats. For tables whose rows sharing a key
    are copies, it keeps one row per key: the other columns become ``first``
    aggregates that the optimizer drops when a job does not use them, so the
    scan reads only the columns the job needs.
    """

    COPY_KEYS = {"users": ["id"], "conferences": ["id"], "feedbacks": ["id"]}

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def distinct(self, name: str, columns: list[str] | None = None) -> DataFrame:
        """Distinct rows; with ``columns``, distinct rows of those columns
        and the key, which reads only them and de-duplicates by hashing."""
        return self._dedupe(self.raw(name), name, columns)

    def live(self, name: str, columns: list[str] | None = None) -> DataFrame:
        """Distinct rows that are not soft-deleted. The filter comes before
        the de-duplication (copies agree on every column), so it reaches the
        Parquet scan."""
        return self._dedupe(self.raw(name).where(F.col("deleted_at").isNull()), name, columns)

    def _dedupe(self, rows: DataFrame, name: str, columns: list[str] | None) -> DataFrame:
        keys = self.COPY_KEYS.get(name)
        if columns is not None:
            wanted = list(dict.fromkeys([*(keys or []), *columns]))
            return rows.select(*wanted).dropDuplicates()
        return rows.dropDuplicates(keys) if keys else rows.dropDuplicates()

    def pairs(self) -> DataFrame:
        """Distinct (user_id, conference_id) registration pairs."""
        return self.raw("registrations").select("user_id", "conference_id").distinct()
