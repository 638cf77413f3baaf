"""Strict, lossless JSON parsing.

``from_json`` alone is too permissive for this data: it ignores text after the first value, coerces ``"1.5"`` to a
number and ``7`` to a string, and round-trips numbers in nested JSON through doubles. To avoid this, a single regex
pass first tags every scalar with its type: the string ``"abc"`` becomes ``"|abc"`` and the number ``1.5`` becomes
``"1.5|"``. ``parse`` and ``parse_array`` return tagged values, and the other functions extract their contents.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from bandwatch.functions.binding import let
from bandwatch.schemas import Schema, to_ddl

# Field of a parsed record that maps the name of each overflowing numeric field to its value as the nearest double.
OVERFLOWS_FIELD = "_overflows"

_TAG = "|"
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_NUMBER_PATTERN = r"(?<!\\)(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:)"
# Casting a number such as 1e9999999 directly would stall the task, so it is normalised first.
_LARGE_EXPONENT_PATTERN = r"[eE][+-]?0*+\d{4}"
# Exceeds the number of digits any decimal type can hold on either side of the decimal point.
_MAX_DIGITS = 40
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse(text: Column) -> Column:
    """Parse ``text`` into a tagged value. Return null unless the entire input is valid JSON."""
    return _parse_single_value(text, "string", '"end"', F.lit("end"))


def parse_array(text: Column) -> Column:
    """Parse ``text`` into an array of tagged values. Return null unless the entire input is one valid JSON array."""
    return _parse_single_value(text, "array<string>", '["end"]', F.lit(["end"]))


def _parse_single_value(
    text: Column, sql_type: str, sentinel_json: str, sentinel: Column
) -> Column:
    """Parse ``[text, sentinel]``. The untagged sentinel is the second element only if ``text`` is exactly one value."""
    tagged = F.regexp_replace(
        text, f"{_STRING_PATTERN}|{_NUMBER_PATTERN}", f'"$2{_TAG}$1"'
    )
    pair = F.from_json(
        F.concat(F.lit("["), tagged, F.lit(f",{sentinel_json}]")),
        f"array<{sql_type}>",
        _STRICT_JSON_OPTIONS,
    )
    return let(pair, lambda items: F.when(F.get(items, 1) == sentinel, F.get(items, 0)))


def parse_records(text: Column, schema: Schema) -> Column:
    """Like ``parse_array``, but return each element as a struct of the ``schema`` fields plus ``OVERFLOWS_FIELD``.

    Tagging costs twice as much as parsing, so a fast path skips it in the common case where there are no type
    mismatches and ``from_json`` reports no errors. Permissive parsing cannot affect the result in that case.
    """

    def unwrap_if_valid(parsed: Column) -> Column:
        is_valid = (
            parsed["corrupt"].isNull() & F.get(F.get(parsed["_pair"], 1), 0)["_end"]
        )
        return F.when(is_valid, F.get(parsed["_pair"], 0))

    def cast_record(record: Column) -> Column:
        def add_overflows(values: Column) -> Column:
            numeric_fields = [
                name for name, sql_type in schema.items() if sql_type != "string"
            ]
            magnitudes = [
                F.when(
                    values[name].isNull(),
                    _overflow_magnitude(record[name], schema[name]),
                )
                for name in numeric_fields
            ]
            by_name = F.map_from_arrays(
                F.lit(numeric_fields), F.array(*magnitudes)
            ).cast("map<string,double>")
            return values.withField(
                OVERFLOWS_FIELD,
                F.map_filter(by_name, lambda _, magnitude: magnitude.isNotNull()),
            )

        typed_fields = [
            scalar(record[name], sql_type).alias(name)
            for name, sql_type in schema.items()
        ]
        return let(F.struct(*typed_fields, F.lit(False).alias("_end")), add_overflows)

    record_type = (
        f"struct<{to_ddl(schema)}, _end boolean, {OVERFLOWS_FIELD} map<string,double>>"
    )
    wrapped = F.concat(F.lit('{"_pair":['), text, F.lit(',[{"_end":true}]]}'))
    fast_path = F.from_json(
        wrapped,
        f"_pair array<array<{record_type}>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    fallback = F.transform(
        parse_array(text),
        lambda element: let(extract_fields(element, schema), cast_record),
    )
    return F.coalesce(
        F.when(~_needs_tags(text, schema), let(fast_path, unwrap_if_valid)), fallback
    )


def _needs_tags(text: Column, schema: Schema) -> Column:
    """Check whether parsing without tags could give a wrong result. False positives only affect performance."""
    string_fields = "|".join(
        re.escape(name) for name, sql_type in schema.items() if sql_type == "string"
    )
    numeric_fields = "|".join(
        re.escape(name) for name, sql_type in schema.items() if sql_type != "string"
    )
    string_type_mismatch = rf'(?:{string_fields})"\s*+:\s*+[^"n]'
    quoted_or_huge_number = (
        rf'(?:{numeric_fields})"\s*+:\s*+(?:"|[-.\d]++{_LARGE_EXPONENT_PATTERN})'
    )
    reserved_field = '_(?:pair|end|overflows)"'
    may_have_escaped_key = text.contains(r"\u00") & text.rlike(r"\\u00[2-7]")
    return (
        text.rlike(
            f'"(?:{string_type_mismatch}|{quoted_or_huge_number}|{reserved_field})'
        )
        | may_have_escaped_key
    )


def extract_fields(value: Column, names: Iterable[str]) -> Column:
    """Extract the named fields of a JSON object as a struct. Return null if the value is not an object."""
    names = list(names)
    parsed = F.from_json(
        _when_starts_with(value, "{"),
        ", ".join(f"`{_TAG}{name}` string" for name in names),
    )
    return parsed.cast(
        "struct<" + ", ".join(f"`{name}`: string" for name in names) + ">"
    )


def members(value: Column) -> Column:
    """Convert a JSON object to an array of ``(key, value, repeated)``, keeping the last entry for each key."""

    def deduplicate_members(raw_map: Column) -> Column:
        entries = F.map_entries(raw_map)
        all_members = F.transform(
            entries, lambda entry: _build_member(entry, F.lit(False))
        )
        indexed = F.transform(
            entries,
            lambda entry, i: F.struct(
                entry["key"].alias("key"), i.alias("i"), entry["value"].alias("value")
            ),
        )
        has_unique_keys = F.size(F.array_distinct(F.map_keys(raw_map))) == F.size(
            raw_map
        )
        return F.when(has_unique_keys, all_members).otherwise(
            let(F.sort_array(indexed), _deduplicate_adjacent_keys)
        )

    return let(
        F.from_json(_when_starts_with(value, "{"), "map<string,string>"),
        deduplicate_members,
    )


def _deduplicate_adjacent_keys(entries: Column) -> Column:
    def keep_if_last(entry: Column, i: Column) -> Column:
        is_last = ~entry["key"].eqNullSafe(F.get(entries, i + 1)["key"])
        return F.when(
            is_last,
            _build_member(entry, entry["key"].eqNullSafe(F.get(entries, i - 1)["key"])),
        )

    return F.filter(
        F.transform(entries, keep_if_last), lambda member: member.isNotNull()
    )


def _build_member(entry: Column, is_duplicate: Column) -> Column:
    key = scalar(entry["key"], "string")
    return F.struct(
        key.alias("key"), entry["value"].alias("value"), is_duplicate.alias("repeated")
    )


def elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null if the value is not an array."""
    return F.from_json(_when_starts_with(value, "["), "array<string>")


def scalar(value: Column, sql_type: str) -> Column:
    """Cast a JSON string to ``string`` or a JSON number to a numeric type.

    Return null on a type mismatch or if the value does not fit the target type.
    """
    if sql_type == "string":
        return F.substr(_when_starts_with(value, _TAG), F.lit(2))
    number = F.when(
        value.endswith(_TAG) & ~value.startswith(_TAG),
        F.substring_index(value, _TAG, 1),
    )
    if sql_type == "double":
        return number.try_cast("double")
    return let(number, lambda number_text: _parse_exact_number(number_text, sql_type))


def _parse_exact_number(number_text: Column, sql_type: str) -> Column:
    """Normalise a number to ``0.<digits>e<exponent>`` and cast it to a decimal type or, if whole, an integer type."""

    def extract_group(group: int) -> Column:
        return F.regexp_extract(number_text, r"(-?)(\d++)\.?(\d*+)[eE]?(.*)", group)

    def cast_digits(digits: Column) -> Column:
        exponent = (
            F.length(digits)
            - F.length(extract_group(3))
            + F.coalesce(extract_group(4).try_cast("double"), F.lit(0))
        )
        clamped_exponent = F.greatest(
            F.least(exponent, F.lit(_MAX_DIGITS)), F.lit(-_MAX_DIGITS)
        ).cast("int")
        mantissa = F.concat(
            extract_group(1), F.lit("0."), F.substring(digits, 1, _MAX_DIGITS)
        )
        text = F.concat(mantissa, F.lit("e"), clamped_exponent.cast("string"))
        if sql_type.startswith("decimal"):
            return F.when(digits == "", "0").otherwise(text).try_cast(sql_type)
        integer_text = F.when(digits == "", "0").when(
            F.length(F.rtrim(digits, F.lit("0"))) <= exponent, text
        )
        return integer_text.try_cast("decimal(38,0)").try_cast(sql_type)

    return let(
        F.ltrim(F.concat(extract_group(2), extract_group(3)), F.lit("0")), cast_digits
    )


def _overflow_magnitude(value: Column, sql_type: str) -> Column:
    """Return a number rejected by ``scalar`` as a double, or null for an in-range fraction in an integer field."""
    magnitude = scalar(value, "double")
    return (
        magnitude
        if sql_type.startswith("decimal")
        else F.when(F.round(magnitude).try_cast(sql_type).isNull(), magnitude)
    )


def _when_starts_with(value: Column, prefix: str) -> Column:
    return F.when(value.startswith(prefix), value)
