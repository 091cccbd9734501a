"""Reading loosely typed provider JSON (company profiles).

A profile is parsed twice, both times on executors with built-in expressions:

* into ``map<string, variant>``, which keeps each value's JSON kind (string,
  integer, decimal, double, boolean, array, object or null), and
* into ``map<string, string>``, which keeps each value's JSON spelling.

Spark's JSON reader accepts ``NaN``, ``Infinity`` and ``-Infinity`` as numbers
and decodes ``\\u`` escapes, so escaped and raw non-ASCII text parse alike.
A null map means the text is null, invalid or not a JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockyard.functions.columns import col_of

KIND_MAP = "map<string,variant>"
TEXT_MAP = "map<string,string>"

# NaN, Infinity and -Infinity are numbers.  Passing the option explicitly also
# keeps Catalyst from splitting one parse into a separate single-field parse
# per accessed key (it only does that to option-less parses).
JSON_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}


def parse_whole(info: str | Column, schema: str) -> Column:
    """``info`` as a struct whose field ``value`` has type ``schema``; null unless the whole text is one valid JSON value.

    The parser stops after the first value, so the text is put into an object
    with another field behind it.  That field is only found when nothing else
    follows the value.
    """
    whole = F.concat(F.lit('{"value":'), col_of(info), F.lit(',"end":1}'))
    parsed = F.from_json(whole, f"struct<value:{schema},end:int>", JSON_OPTIONS)
    return F.get(F.filter(F.array(parsed), lambda p: p.end == 1), F.lit(0))


def parse_json(info: str | Column, schema: str) -> Column:
    """``info`` as ``schema``; null unless the whole text is one valid JSON value."""
    return parse_whole(info, schema).getField("value")


def is_object(info: str | Column) -> Column:
    """Whether a text that is valid JSON holds an object."""
    return col_of(info).rlike(r"^[ \t\r\n]*\{")


_NON_FINITE_QUOTED = r'^"(NaN|Infinity|-Infinity)"$'


def kind_map(info: str | Column) -> Column:
    """Top-level keys -> variant values; null unless ``info`` is a JSON object."""
    return parse_json(info, KIND_MAP)


def raw_text_map(info: str | Column) -> Column:
    return parse_json(info, TEXT_MAP)


def value_kind(value: Column) -> Column:
    """Schema name of one variant value: BIGINT, DECIMAL(p,s), DOUBLE, STRING,
    BOOLEAN, OBJECT<...>, ARRAY<...> or VOID (JSON null)."""
    return F.schema_of_variant(value)


def value_text(raw_text: Column, kind: Column) -> Column:
    """JSON spelling of a value held in the text map.

    Strings come unquoted, numbers and booleans as written, arrays and objects
    as compact JSON.  The text parser quotes non-finite numbers; undo that.
    """
    return F.when(kind == "STRING", raw_text).otherwise(
        F.regexp_replace(raw_text, _NON_FINITE_QUOTED, "$1"))


def text_map(info: str | Column) -> Column:
    """``map<string,string>`` of the top-level values as JSON text (null stays null)."""
    kinds = kind_map(info)
    texts = raw_text_map(info)
    return F.when(kinds.isNotNull(), F.transform_values(
        texts, lambda k, v: value_text(v, value_kind(kinds[k]))))


def is_number_kind(kind: Column) -> Column:
    return kind.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)")


def is_integer_literal(raw_text: Column) -> Column:
    """A JSON number written without fraction or exponent."""
    return raw_text.rlike(r"^-?[0-9]+$")


def json_class(kind: Column, raw_text: Column) -> Column:
    """Coarse JSON class of a value: null, integer, number, boolean, string, array, object."""
    return (F.when(kind.isNull() | (kind == "VOID"), F.lit("null"))
            .when(is_number_kind(kind) & is_integer_literal(raw_text), F.lit("integer"))
            .when(is_number_kind(kind), F.lit("number"))
            .when(kind == "BOOLEAN", F.lit("boolean"))
            .when(kind == "STRING", F.lit("string"))
            .when(kind.startswith("ARRAY"), F.lit("array"))
            .when(kind.startswith("OBJECT"), F.lit("object"))
            .otherwise(F.lit("string")))


def selected_keys(info: str | Column, keys) -> tuple[Column, Column]:
    """Parse only ``keys`` of each object: (struct of variants, struct of texts).

    The parser skips every other field without building it, which matters
    for profiles carrying long free text.  Invalid JSON and non-objects give
    all-null fields, so a key present with a non-null value implies a valid
    object.  Key names are matched exactly (case-sensitive).
    """
    names = list(dict.fromkeys(keys))
    kinds = parse_json(info, ", ".join(f"`{k}`: variant" for k in names).join(("struct<", ">")))
    texts = parse_json(info, ", ".join(f"`{k}`: string" for k in names).join(("struct<", ">")))
    return kinds, texts


def is_present(value: Column) -> Column:
    """A parsed variant field holds a value other than JSON null."""
    return F.coalesce(value.isNotNull() & (value_kind(value) != "VOID"), F.lit(False))


# Kinds of typed output columns and the Spark type each casts to.
_INT_RANGE = {"int": (-(2 ** 31), 2 ** 31 - 1), "bigint": (-(2 ** 63), 2 ** 63 - 1)}


def typed_value(value: Column, raw: Column, spark_type: str) -> tuple[Column, Column]:
    """A parsed value cast to ``spark_type`` and a flag that it is of the wrong kind.

    ``value`` is the key's variant and ``raw`` its JSON text.  Absent keys and
    JSON null give (null, false).  Text columns take JSON strings only; float
    columns any finite JSON number; integer columns only integer literals
    within the type's range.
    """
    kind = value_kind(value)
    missing = value.isNull() | (kind == "VOID")
    if spark_type == "string":
        ok = kind == "STRING"
        cast = F.try_variant_get(value, "$", "string")
    elif spark_type in ("float", "double"):
        as_double = F.try_variant_get(value, "$", "double")
        ok = is_number_kind(kind) & ~F.isnan(as_double) & (F.abs(as_double) != float("inf"))
        cast = F.try_variant_get(value, "$", spark_type)
    elif spark_type in _INT_RANGE:
        low, high = _INT_RANGE[spark_type]
        as_long = F.try_variant_get(value, "$", "bigint")
        ok = (is_number_kind(kind) & is_integer_literal(raw) & as_long.isNotNull()
              & as_long.between(low, high))
        cast = as_long.cast(spark_type)
    else:
        raise ValueError(f"unsupported column type {spark_type}")
    wrong = F.when(missing, F.lit(False)).otherwise(~F.coalesce(ok, F.lit(False)))
    result = F.when(~missing & ~wrong, cast)
    return result, wrong
