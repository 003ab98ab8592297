"""Parse and serialize JSON payloads using only JVM-native Spark expressions."""

import secrets
from collections.abc import Iterable, Iterator
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from tillflow.functions.binding import let
from tillflow.schemas import TEXT, TIME, record

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL = secrets.token_hex(8)
_WIRE_FORMAT = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timeZone": "UTC"}

_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Unicode escapes allow the same field name to be encoded in more than one way.
_ESCAPED_LETTER = r"\\u00[3-7]"
# Checks whether a string looks like a non-string JSON value. The first character usually decides.
_NON_STRING_SQL_TEMPLATE = (
    r"contains('[{{tf-0123456789', left({0}, 1))"
    r" AND {0} RLIKE r'^(?:[\[{{]|(?:true|false|[-+.\deE]++)$)'"
)


def with_parsed_json(
    df: DataFrame, name: str, text: Column, data_type: DataType
) -> DataFrame:
    """Parse ``text`` into column ``name`` as a struct or array of structs, nulling mistyped values.

    The column is null unless the input is exactly one complete JSON value of the expected type.
    ``from_json`` alone accepts trailing garbage, so the input is wrapped in an array between two
    sentinels unknown to producers. Nearly all rows pass this fast path and are parsed only once.

    Timestamp fields of a struct are left as strings for :func:`parse_timestamp`.
    """
    if isinstance(data_type, ArrayType):
        wrapped_json = F.concat(F.lit(f'{{"{name}":'), text, F.lit("}"))
        wrapped_df = with_parsed_json(
            df, name, wrapped_json, record(**{name: data_type})
        )
        return wrapped_df.withColumn(name, F.col(name)[name])

    sentinel_json = f'{{"_seal":"{_SENTINEL}"}}'
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"body":[{sentinel_json},'),
            F.try_validate_utf8(text),
            F.lit(f",{sentinel_json}]}}"),
        ),
        record(
            body=ArrayType(record(_to_wire_type(data_type), _seal=TEXT)), _fault=TEXT
        ),
        {**_STRICT_JSON, "columnNameOfCorruptRecord": "_fault"},
    )
    record_sql = "get(_envelope.body, 1)"
    is_well_formed = F.expr("_envelope._fault IS NULL") & _has_sentinels(
        F.col("_envelope.body._seal")
    )
    may_be_coerced = F.expr(
        " OR ".join(
            ["false", *dict(_iter_coercion_checks(record_sql, data_type)).values()]
        )
    )
    strict_result = F.when(
        _is_single_json_object(text), _parse_record_strictly(text, data_type)
    )
    fast_result = F.expr(record_sql).dropFields("_seal")
    value = F.when(
        is_well_formed & ~may_be_coerced.eqNullSafe(True), fast_result
    ).otherwise(strict_result)
    parsed_df = df.withColumn("_envelope", envelope).withColumn(name, value)
    # Spark would repeat the parse to push a filter below the projection; a generator blocks that.
    return parsed_df.select(*df.columns, F.explode(F.array(name)).alias(name))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 date and time, defaulting to UTC. Return null for any other input."""
    has_date_and_time = (text.substr(5, 1) == "-") & (
        F.octet_length(text) > len("yyyy-mm-dd")
    )
    as_utc = F.try_to_timestamp(F.concat(text, F.lit("Z")))
    return F.when(has_date_and_time, F.coalesce(as_utc, F.try_to_timestamp(text)))


def to_payload(fields: Column) -> Column:
    """Serialize a struct to JSON, with microsecond UTC timestamps that have no zone suffix."""
    return F.to_json(fields, _WIRE_FORMAT)


def with_updated_json_fields(
    df: DataFrame, name: str, payload: Column, **fields: Column
) -> DataFrame:
    """Add column ``name`` holding the valid JSON ``payload`` with scalar top-level ``fields`` set.

    All other fields keep their JSON type, including unknown and mistyped ones.

    Existing values are usually absent or follow the last nested value, where a regex can remove
    them. Only payloads that may still contain one are fully parsed. Each field has its own
    pattern, because Java matches a literal many times faster than an alternation.
    """
    members = _extract_members(payload)
    for field in fields:
        member_pattern = rf'"{field}"(?<!\\"{field}")\s*+:\s*+{_JSON_STRING}\s*+,'
        members = F.regexp_replace(members, member_pattern + r"(?=[^\[\]{}]*+\z)", "")
    key_patterns = [*(f'"{field}"' for field in fields), _ESCAPED_LETTER]
    needs_full_parse = reduce(or_, map(F.col(name).rlike, key_patterns))
    retained_members = F.when(
        needs_full_parse, _extract_members_except(payload, fields)
    ).otherwise(F.col(name))
    updates_json = F.to_json(
        F.struct(*(value.alias(field) for field, value in fields.items())),
        {**_WIRE_FORMAT, "ignoreNullFields": "false"},
    )
    updated_payload = F.concat(
        F.lit("{"), retained_members, F.substr(updates_json, F.lit(2))
    )
    return df.withColumn(name, members).withColumn(name, updated_payload)


def _extract_members(json_object: Column) -> Column:
    """Return a JSON object's members as a string, each followed by a comma."""
    trimmed_bytes = F.btrim(json_object, F.lit(" \t\r\n{")).cast("binary")
    length = F.length(trimmed_bytes) - 1
    comma = F.when(length > 0, ",").otherwise("")
    return F.concat(F.substring(trimmed_bytes, 1, length).cast("string"), comma)


def _extract_members_except(
    json_object: Column, excluded_keys: Iterable[str]
) -> Column:
    # A map<string,string> cannot distinguish the string "1" from the number 1. Parse a second copy
    # with every string literal masked as "", so that an empty value identifies a string.
    entries = F.map_entries(
        F.from_json(json_object, "map<string,string>", _STRICT_JSON)
    )
    masked_json = F.regexp_replace(json_object, _JSON_STRING, '""')
    masked_values = F.map_values(
        F.from_json(masked_json, "map<string,string>", _STRICT_JSON)
    )

    def serialize_member(entry: Column, masked_value: Column) -> Column:
        value = F.coalesce(
            F.when(masked_value == "", _quote_json_string(entry["value"])),
            entry["value"],
            F.lit("null"),
        )
        member = F.concat(
            _quote_json_string(entry["key"]), F.lit(":"), value, F.lit(",")
        )
        return F.when(~entry["key"].isin(*excluded_keys), member)

    return F.array_join(F.zip_with(entries, masked_values, serialize_member), "")


def _quote_json_string(text: Column) -> Column:
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def _to_wire_type(data_type: DataType) -> DataType:
    """Retype timestamp fields as strings, since Spark would accept a number or a bare year."""
    if not isinstance(data_type, StructType):
        return data_type
    return record(
        data_type, **{field.name: TEXT for field in data_type if field.dataType == TIME}
    )


def _has_sentinels(texts: Column) -> Column:
    return (
        (F.size(texts) == 3)
        & (F.get(texts, 0) == _SENTINEL)
        & (F.get(texts, 2) == _SENTINEL)
    )


def _is_single_json_object(text: Column) -> Column:
    """Validate by parsing as a string array, since Spark ignores syntax errors inside a struct."""
    wrapped_json = F.concat(
        F.lit(f'["{_SENTINEL}",'), F.try_validate_utf8(text), F.lit(f',"{_SENTINEL}"]')
    )
    return text.rlike(r"\A[ \t\r\n]*+\{") & let(
        _parse_array_elements(wrapped_json), _has_sentinels
    )


def _parse_record_strictly(text: Column, schema: StructType) -> Column:
    """Parse a well-formed JSON object into a struct, field by field and element by element.

    Spark coerces any JSON value to a string, so string and array fields sent with another type
    are renamed first, which makes them parse as missing.
    """
    array_types = {
        field.name: field.dataType
        for field in schema
        if isinstance(field.dataType, ArrayType)
    }
    for field_names, opening_char in (
        (dict(_iter_coercion_checks("", schema)), '"'),
        (array_types, r"\["),
    ):
        if field_names:
            text = F.regexp_replace(
                text,
                rf'"(?=(?:{"|".join(field_names)})"\s*+:\s*+[^{opening_char}])',
                '"~',
            )

    def parse_array_fields(fields: Column) -> Column:
        parsed = {
            name: _parse_record_array(fields[name], array_types[name].elementType)
            for name in array_types
        }
        return F.struct(
            *(parsed.get(name, fields[name]).alias(name) for name in schema.names)
        )

    flat_schema = record(_to_wire_type(schema), **dict.fromkeys(array_types, TEXT))
    return let(F.from_json(text, flat_schema, _STRICT_JSON), parse_array_fields)


def _parse_record_array(json_array: Column, schema: StructType) -> Column:
    def parse_element(element: Column, masked_element: Column) -> Column:
        return F.when(
            masked_element.startswith("{"), F.from_json(element, schema, _STRICT_JSON)
        )

    masked_json = F.regexp_replace(json_array, _JSON_STRING, '""')
    return F.zip_with(
        _parse_array_elements(json_array),
        _parse_array_elements(masked_json),
        parse_element,
    )


def _parse_array_elements(json_array: Column) -> Column:
    return F.from_json(json_array, ArrayType(TEXT), _STRICT_JSON)


def _iter_coercion_checks(
    path: str, data_type: DataType, in_list: bool = False
) -> Iterator[tuple[str, str]]:
    """Yield each string field's name under ``path`` and a SQL predicate for possible coercion."""
    if isinstance(data_type, ArrayType):
        yield from _iter_coercion_checks(path, data_type.elementType, in_list=True)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_coercion_checks(
                f"{path}.{field.name}", field.dataType, in_list
            )
    elif data_type == TEXT:
        array_check = (
            f"exists({path}, text -> {_NON_STRING_SQL_TEMPLATE.format('text')})"
        )
        yield path.rpartition(".")[2], (
            array_check if in_list else _NON_STRING_SQL_TEMPLATE.format(path)
        )
