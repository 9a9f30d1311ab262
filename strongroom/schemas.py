"""Schemas for each ingestion step, from the API to staging."""

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_TIME = TimestampNTZType()


def _struct(**field_types) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


LOCATION_REF = _struct(name=_TEXT, url=_TEXT)

# A character record as returned by the API. All fields are required.
RECORD = _struct(
    id=_LONG,
    name=_TEXT,
    status=_TEXT,
    species=_TEXT,
    type=_TEXT,
    gender=_TEXT,
    origin=LOCATION_REF,
    location=LOCATION_REF,
    image=_TEXT,
    episode=ArrayType(_TEXT),
    url=_TEXT,
    created=_TEXT,
)

STAGING = _struct(
    id=_LONG,
    name=_TEXT,
    status=_TEXT,
    species=_TEXT,
    type=_TEXT,
    gender=_TEXT,
    image=_TEXT,
    episode=_TEXT,
    url=_TEXT,
    created=_TEXT,
    origin_name=_TEXT,
    origin_url=_TEXT,
    location_name=_TEXT,
    location_url=_TEXT,
)

# Historical snapshots of staging. Rows with the same load_ts form a run; within a run, a higher
# record_seq means the row was fetched later.
SNAPSHOT = StructType(
    _struct(record_seq=_LONG, load_ts=_TIME, arrived_at=_TIME).fields + STAGING.fields
)

# Snapshots from a source that is validated upstream and has no late-arriving data.
VALIDATED_SNAPSHOT = StructType(
    [field for field in SNAPSHOT if field.name != "arrived_at"]
)

LANDED_PAGE = _struct(landing_id=_LONG, url=_TEXT, fetched_at=_TIME, body=_TEXT)

API_RESPONSE = _struct(
    response_id=_LONG,
    url=_TEXT,
    requested_at=_TIME,
    elapsed_ms=_INT,
    http_status=_INT,
    body=_TEXT,
)

CRAWL_START = _struct(crawl_id=_LONG, start_url=_TEXT)

NUMBERED_FEED = _struct(feed_id=_LONG, url_template=_TEXT)

RECORD_LINE = _struct(line_id=_LONG, batch_id=_LONG, line=_TEXT)

# The two status values that indicate a known status.
ALIVE = "Alive"
DEAD = "Dead"
