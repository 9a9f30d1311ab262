"""Small hand-written test inputs. All characters, URLs and malformed pages are synthetic."""

import json
from datetime import datetime

import pyarrow
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strongroom import schemas

LOAD_TS_BY_DAY = {day: datetime(2026, 1, day, 8, 30) for day in range(1, 10)}


def character(id, name="Ada", **values):
    """Return a staging row as a dict."""
    return {
        "id": id,
        "name": name,
        "status": "Alive",
        "species": "Human",
        "type": "",
        "gender": "Female",
        "image": f"img/{name}",
        "episode": "ep/1,ep/2",
        "url": f"char/{name}",
        "created": "2024-01-01T00:00:00.000Z",
        "origin_name": "Terra",
        "origin_url": "loc/1",
        "location_name": "Terra",
        "location_url": "loc/1",
        **values,
    }


_VARYING_COLUMNS = "status species type gender origin_name origin_url location_name location_url".split()

# Seven rows covering each kind of data quality issue, few enough to compute expected results by hand.
SAMPLE_CHARACTERS = [
    character(id, name, **dict(zip(_VARYING_COLUMNS, values)))
    for id, name, *values in [
        (1, "Ada", "Alive", "Human", "", "Female", "Terra", "loc/1", "Terra", "loc/1"),
        (2, "Bo", "Dead", "Human", "Clone", "Male", "Terra", "loc/1", "Spire", "loc/9"),
        (
            3,
            "Cy",
            "unknown",
            "Alien",
            None,
            "unknown",
            "unknown",
            "",
            "Spire",
            "loc/10",
        ),
        (4, "Di", "alive", "human", "unknown", "Female", None, None, None, None),
        (5, "Ed", None, None, "", "Male", "", "", "unknown", ""),
        (
            6,
            "Fa",
            "Alive",
            "Human",
            " ",
            "Female",
            " Terra ",
            " loc/1 ",
            "Terra",
            "loc/1",
        ),
        (None, "Gu", "Dead", "Robot", "", None, "Forge", "loc/4", None, None),
    ]
]


def make_df(spark, rows, schema):
    """Create a DataFrame from dicts or tuples, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, struct), struct)


def make_arrow_table(rows, schema):
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pyarrow.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def staging(spark, rows=SAMPLE_CHARACTERS):
    return make_df(spark, rows, schemas.STAGING)


def snapshots(spark, *runs):
    """Build snapshots from one list of staging rows per daily run, numbering rows in input order."""
    timestamped_rows = [
        (LOAD_TS_BY_DAY[day], row) for day, rows in enumerate(runs, 1) for row in rows
    ]
    rows = [
        {"record_seq": record_seq, "load_ts": load_ts, "arrived_at": load_ts, **row}
        for record_seq, (load_ts, row) in enumerate(timestamped_rows)
    ]
    return make_df(spark, rows, schemas.SNAPSHOT)


def record(id, **values):
    """Return a character record in the API's nested format."""
    flat_row = character(id)
    nested_fields = {
        "origin": {"name": "Terra", "url": "loc/1"},
        "location": {"name": "Terra", "url": "loc/1"},
        "episode": ["ep/1", "ep/2"],
    }
    return {
        **{name: flat_row.get(name) for name in schemas.RECORD.names},
        **nested_fields,
        **values,
    }


def page(next_url, *records):
    return json.dumps({"info": {"next": next_url}, "results": list(records)})


def landed(spark, *bodies):
    rows = [
        (number, f"p{number}", LOAD_TS_BY_DAY[1], body)
        for number, body in enumerate(bodies, 1)
    ]
    return make_df(spark, rows, schemas.LANDED_PAGE)
