"""Parse and profile JSON Lines records whose schema drifts between extracts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from strongroom.functions.json import get_json_kind, with_parsed_json
from strongroom.functions.values import is_distinct_from
from strongroom.schemas import LOCATION_REF, RECORD

_SCALAR_TYPES = ("STRING", "BIGINT", "DOUBLE", "BOOLEAN", "DECIMAL")
_JSON_KINDS = {
    LongType: "integer",
    StringType: "string",
    StructType: "object",
    ArrayType: "list",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each ``line``'s top-level ``fields`` as a map; null unless it is a single JSON object."""
    fields = F.try_variant_get("_value", "$", "map<string, variant>")
    return (
        with_parsed_json(lines, "line", "_value")
        .withColumn("fields", fields)
        .drop("_value")
    )


def build_required_field_report(lines: DataFrame) -> DataFrame:
    """Report the required fields missing from every record of each ``batch_id``.

    A key with a null value counts as present.
    """
    missing_fields = [
        F.when(F.count_if(F.map_contains_key("fields", name)) == 0, name)
        for name in RECORD.names
    ]
    return (
        parse_lines(lines)
        .groupBy("batch_id")
        .agg(
            F.count("fields").alias("record_cnt"),
            F.count_if(F.isnull("fields")).alias("bad_line_cnt"),
            F.concat_ws(",", *missing_fields).alias("missing_fields"),
        )
        .withColumn("accepted", F.col("missing_fields") == "")
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Count values that violate the schema, per ``batch_id``, ``field`` and JSON type ``found``.

    ``expected`` is the field's declared JSON type, or null if the field is not in the schema.
    Nested location fields use dotted names such as 'origin.url'.
    """
    location_fields = [field.name for field in RECORD if field.dataType == LOCATION_REF]
    fields = {
        f"{parent}.{subfield.name}": subfield
        for parent in location_fields
        for subfield in LOCATION_REF
    }
    fields |= {field.name: field for field in RECORD}
    declared_types = {
        name: _JSON_KINDS[type(field.dataType)] for name, field in fields.items()
    }
    subfields = F.try_variant_get("value", "$", "map<string, variant>")
    nested_entries = F.transform_keys(
        subfields, lambda key, _: F.concat_ws(".", "field", key)
    )
    top_level_entry = F.create_map("field", "value")
    all_entries = F.coalesce(
        F.when(
            F.col("field").isin(location_fields),
            F.map_concat(top_level_entry, nested_entries),
        ),
        top_level_entry,
    )
    expected_types = F.map_from_arrays(
        F.lit(list(declared_types)), F.lit(list(declared_types.values()))
    )
    return (
        parse_lines(lines)
        .select("batch_id", F.explode("fields").alias("field", "value"))
        .select("batch_id", F.explode(all_entries).alias("field", "value"))
        .filter(~F.is_variant_null("value"))
        .withColumns(
            {
                "expected": F.try_element_at(expected_types, "field"),
                "found": get_json_kind("value"),
            }
        )
        .filter(is_distinct_from("expected", "found"))
        .groupBy("batch_id", "field", "expected", "found")
        .agg(F.count("*").alias("record_cnt"))
    )


def get_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that do not parse as a JSON object."""
    return parse_lines(lines).filter(F.isnull("fields")).drop("fields")


def build_records_table(lines: DataFrame) -> DataFrame:
    """Build a table with one row per record and one column per top-level key in any record.

    A key whose values are all strings, all numbers or all booleans is cast to that type. Other
    keys stay variants, so type inference loses no data. Spark column names are case-insensitive,
    so when keys differ only in case, the later ones get a trailing underscore.
    """
    records = parse_lines(lines).filter(F.isnotnull("fields"))
    # Only the schema is collected: one row per column.
    inferred_types = (
        records.select(F.explode("fields"))
        .groupBy("key")
        .agg(F.schema_of_variant_agg("value"))
    )
    columns, fields = {}, F.col("fields")
    for key, dtype in sorted(inferred_types.collect()):
        raw_value = fields[key]
        value = F.when(~F.is_variant_null(raw_value), raw_value)
        name = key
        while not name or name.lower() in columns:
            name += "_"
        typed_value = value.cast(dtype) if dtype.startswith(_SCALAR_TYPES) else value
        columns[name.lower()] = typed_value.alias(name, metadata={"json_key": key})
    return records.select(*columns.values())


def count_populated_fields(lines: DataFrame, record_count: int) -> DataFrame:
    """Count each key's populated and null or missing values, out of ``record_count`` records."""
    populated_count = F.count_if(~F.is_variant_null("value"))
    by_field = (
        parse_lines(lines)
        .select(F.explode("fields").alias("field", "value"))
        .groupBy("field")
    )
    return by_field.agg(
        populated_count.alias("filled_cnt"),
        (record_count - populated_count).alias("null_cnt"),
    )
