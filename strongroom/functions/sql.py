"""DuckDB SQL equivalents of the column expressions, used by each package's ``sql`` module."""

DETAIL_COLUMNS = (
    "name",
    "status",
    "gender",
    "type",
    "image",
    "url",
    "created",
    "episode",
)


def clean(name: str) -> str:
    """Return SQL that trims a name and defaults to 'unknown' if it is null or blank."""
    return f"coalesce(nullif(trim({name}, ' '), ''), 'unknown')"


def key(name: str) -> str:
    """Return SQL for a name's business key: the cleaned name in lower case."""
    return f"lower({clean(name)})"


def pipe_join_sql(*values: str) -> str:
    """Return SQL that concatenates values with pipes, treating nulls as empty strings."""
    return "concat(" + ", '|', ".join(values) + ")"


def pieces(expr: str) -> str:
    """Return SQL that splits a comma-separated string into distinct, trimmed, non-empty items."""
    return (
        f"list_distinct([trim(piece, ' ') FOR piece IN string_split(coalesce({expr}, ''), ',')"
        " IF trim(piece, ' ') <> ''])"
    )


DETAILS_TEXT = pipe_join_sql(*DETAIL_COLUMNS)

STATES_CTE = """
    states AS (
        SELECT * FROM character_snapshots WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id, load_ts ORDER BY record_seq DESC) = 1)"""

LATEST_CTE = """
    latest AS (
        SELECT *, min(load_ts) OVER (PARTITION BY id) AS first_load_ts
        FROM character_snapshots WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_ts DESC, record_seq DESC) = 1)"""

RUNS_CTE = """
    runs AS (
        SELECT load_ts, lag(load_ts) OVER (ORDER BY load_ts) AS previous_ts,
               lead(load_ts) OVER (ORDER BY load_ts) AS next_ts
        FROM (SELECT DISTINCT load_ts FROM character_snapshots))"""
