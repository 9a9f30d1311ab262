"""Strict JSON parsing into Spark's variant type.

``from_json`` returns null for malformed JSON, a missing key and an explicit null alike.
Ingestion needs to distinguish these cases, which the variant type allows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from strongroom.functions.values import quoted
from strongroom.session import ALLOW_DUPLICATE_JSON_KEYS_CONF

# Strict JSON syntax, without the variant parser's limits on strings, numbers and nesting depth.
_PERMISSIVE_LIMIT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)),
}

_PARSER_LIMIT_MESSAGE = (
    "well-formed JSON of %s bytes exceeds what Spark can parse: a string of 20 million characters, "
    "128 MB in all, a number of 1,000 digits or 1,000 levels; or it repeats a key while "
    f"{ALLOW_DUPLICATE_JSON_KEYS_CONF} is off. It begins: %s"
)

# Maps the prefix of a variant's Spark type name to its JSON kind. Any other type is a number.
_JSON_KIND_BY_TYPE_PREFIX = {
    "OBJE": "object",
    "ARRA": "list",
    "STRI": "string",
    "BOOL": "boolean",
    "VOID": "null",
    "BIGI": "integer",
}


def with_parsed_json(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Parse ``json_col`` into the variant ``output_col``; null unless it is exactly one JSON value.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array that ends with its checksum: trailing content either makes the array
    invalid or shifts the checksum's position.

    Null always means malformed input. Well-formed JSON that exceeds parser limits fails the job.
    """
    checksum = F.xxhash64(json_col).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), json_col, F.lit(","), checksum, F.lit("]"))
    )
    is_single_value = F.try_variant_get(output_col, "$[1]", "string") == checksum
    error_message = F.format_string(
        _PARSER_LIMIT_MESSAGE, F.octet_length(json_col), F.substring(json_col, 1, 80)
    )
    parsed = F.when(
        is_single_value, F.try_variant_get(output_col, "$[0]", "variant")
    ).when(
        F.isnull(output_col),
        F.when(_is_well_formed(json_col, checksum), F.raise_error(error_message)),
    )
    return df.withColumn(output_col, evaluate_once(wrapped)).withColumn(
        output_col, evaluate_once(parsed)
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a generator so the optimizer does not inline it at each use."""
    return F.explode(F.array(expr))


def is_object(variant: Column | str) -> Column:
    """Return true if the variant is a JSON object."""
    return F.try_variant_get(variant, "$", "struct<>").isNotNull()


def has_key(variant: Column | str, path: str) -> Column:
    """Return true if the variant has a key at the dotted ``path``, even if its value is null."""
    return F.try_variant_get(variant, f"$.{path}", "variant").isNotNull()


def get_json_kind(variant: Column | str) -> Column:
    """Return a variant's JSON kind per ``_JSON_KIND_BY_TYPE_PREFIX``; 'integer' fits in 64 bits."""
    kind_map = F.map_from_arrays(
        F.lit(list(_JSON_KIND_BY_TYPE_PREFIX)),
        F.lit(list(_JSON_KIND_BY_TYPE_PREFIX.values())),
    )
    kind = F.try_element_at(kind_map, F.substring(F.schema_of_variant(variant), 1, 4))
    return F.coalesce(kind, F.lit("number"))


def extract_typed(variant_col: str, data_type: DataType, path: str = "$") -> Column:
    """Extract ``path`` from a variant as ``data_type``, made of structs, arrays, strings and longs.

    Type mismatches become null, whereas a cast would coerce ``true`` to 1 and 7.9 to 7.
    """
    return F.expr(_extract_typed_sql(quoted(variant_col), path, data_type))


def _extract_typed_sql(variant_sql: str, path: str, data_type: DataType) -> str:
    def variant_get_sql(sql_type: str) -> str:
        return f"try_variant_get({variant_sql}, '{path}', '{sql_type}')"

    if isinstance(data_type, ArrayType):
        element_sql = _extract_typed_sql("item", "$", data_type.elementType)
        return f"transform({variant_get_sql('array<variant>')}, item -> {element_sql})"
    if isinstance(data_type, StructType):
        field_exprs = {
            f.name: _extract_typed_sql(variant_sql, f"{path}.{f.name}", f.dataType)
            for f in data_type
        }
        struct_args = [f"'{name}', {sql}" for name, sql in field_exprs.items()]
        return f"if({variant_get_sql('struct<>')} IS NULL, NULL, named_struct({', '.join(struct_args)}))"
    sql_type = data_type.simpleString().upper()
    return f"if(schema_of_variant({variant_get_sql('variant')}) = '{sql_type}', {variant_get_sql(sql_type)}, NULL)"


def _is_well_formed(json_col: str, checksum: Column) -> Column:
    """Check syntax with ``from_json``, which reaches the checksum only if the text is valid."""
    wrapped = F.concat(
        F.lit('{"skipped":['),
        json_col,
        F.lit(',0],"checksum":"'),
        checksum,
        F.lit('"}'),
    )
    return (
        F.from_json(wrapped, "checksum string", _PERMISSIVE_LIMIT_OPTIONS)["checksum"]
        == checksum
    )
