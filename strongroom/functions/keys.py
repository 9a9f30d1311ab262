"""Business keys, hash keys and hashdiffs for Data Vault rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"
DELIMITER = "|"

_HASH_BYTES = 16
_PADDING = bytes(_HASH_BYTES + 1)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing Columns through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def blank_to_null(text: Column | str) -> Column:
    """Trim spaces and return null if the result is empty. Tabs and non-breaking spaces are kept."""
    return F.nullif(F.trim(text), F.lit(""))


def clean_name(name: Column | str) -> Column:
    """Clean a name for storage in a hub: trim, preserve case, and use 'unknown' if null or blank."""
    return F.coalesce(blank_to_null(name), F.lit(UNKNOWN))


def name_key(name: Column | str) -> Column:
    """Return the business key for a name: the cleaned name in lower case."""
    return F.lower(clean_name(name))


def hash_key(prefix: str, *keys: Column | str) -> Column:
    """Return the hash key of a hub or link row: the MD5 of ``prefix|key|key...``.

    It depends only on business keys, so loads need no lookups in other tables.
    """
    return hashdiff(F.lit(prefix), *keys)


def hashdiff(*attributes: Column | str) -> Column:
    """Return the hashdiff of a satellite version: the MD5 of its pipe-delimited attributes.

    Nulls are treated as empty strings and pipes within values are not escaped, so distinct
    versions can collide. ``strongroom.quality.fingerprints`` detects these collisions.
    """
    string_cols = [
        F.coalesce(as_column(value).cast("string"), F.lit("")) for value in attributes
    ]
    return F.md5(F.concat_ws(DELIMITER, *string_cols))


def pack_key(key: Column | str) -> Column:
    """Losslessly encode a string key as binary, halving the shuffle size of a hex hash.

    Non-hash keys are padded beyond the length of a hash, so distinct keys never collide.
    """
    key_col = as_column(key)
    is_hash = key_col.rlike(rf"\A[0-9a-f]{{{2 * _HASH_BYTES}}}\z")
    return F.when(is_hash, F.unhex(key_col)).otherwise(
        F.concat(key_col.cast("binary"), F.lit(_PADDING))
    )


def unpack_key(packed: Column | str) -> Column:
    """Decode the output of ``pack_key`` back to the original string."""
    num_bytes = F.length(packed)
    unpadded = F.substring(packed, 1, num_bytes - len(_PADDING)).cast("string")
    return F.when(num_bytes == _HASH_BYTES, F.lower(F.hex(packed))).otherwise(unpadded)


def row_digest(*values: Column | str) -> Column:
    """Return a 64-bit hash that, unlike ``hashdiff``, is sensitive to nulls and field boundaries."""
    return F.xxhash64(*[part for value in values for part in (F.isnull(value), value)])
