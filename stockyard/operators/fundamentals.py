"""Company profiles: choosing the latest response, key tests, typed extraction.

Profiles are JSON objects with optional, loosely typed keys and sometimes
long free text.  The fundamentals path parses only the keys it needs, once
per row, into variants (kinds) and texts (spellings); reports over every key
parse whole objects into maps.  See :mod:`stockyard.functions.json`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard import schemas
from stockyard.functions.json import (is_object, is_present, json_class, kind_map, parse_whole, raw_text_map,
                                      selected_keys, typed_value, value_kind, value_text)

REQUIRED_KEYS = ("trailingEps", "debtToEquity", "averageVolume")
DEFAULT_FIELDS = ("sector", "industry", "marketCap")

# Output column -> (profile key, Spark type), in the fundamentals table's order.
# ``ticker`` comes from the row's symbol, not from the JSON.  trailingEps feeds
# two columns on purpose.
FUNDAMENTAL_FIELDS = [
    ("industry", "industry", "string"),
    ("sector", "sector", "string"),
    ("full_time_employees", "fullTimeEmployees", "int"),
    ("beta", "beta", "float"),
    ("market_cap", "marketCap", "bigint"),
    ("trailing_eps", "trailingEps", "float"),
    ("forward_eps", "forwardEps", "float"),
    ("first_trade_date", "firstTradeDateEpochUtc", "bigint"),
    ("earnings_per_share", "trailingEps", "float"),
    ("debt_to_equity", "debtToEquity", "float"),
    ("avg_volume", "averageVolume", "bigint"),
]


def latest_profile(profiles: DataFrame) -> DataFrame:
    """Each symbol's newest response (greatest fetched_at), even if its info is bad.

    Rows sharing symbol and fetched_at are identical copies, so the choice is
    unique.
    """
    newest = F.max_by(F.struct("fetched_at", "info"), F.col("fetched_at"))
    return (profiles.groupBy("symbol").agg(newest.alias("p"))
            .select("symbol", "p.fetched_at", "p.info"))


PROFILE_KEYS = tuple(dict.fromkeys([key for _, key, _ in FUNDAMENTAL_FIELDS] + list(REQUIRED_KEYS)))


def has_keys(kinds: Column, keys) -> Column:
    """Every key present with a non-null value (implies a valid JSON object)."""
    cond = F.lit(True)
    for key in keys:
        cond = cond & is_present(kinds.getField(key))
    return cond


def require_keys(profiles: DataFrame, keys=REQUIRED_KEYS) -> DataFrame:
    """Rows whose info is a JSON object holding every key with a non-null value.

    Zero, negatives, empty strings and wrong types pass; null, invalid or
    empty info drops the row.  Only the required keys are parsed.
    """
    kinds, _ = selected_keys("info", keys)
    return profiles.where(has_keys(kinds, keys))


def extract_fields(profiles: DataFrame, keys=DEFAULT_FIELDS) -> DataFrame:
    """symbol, fetched_at and one text column per key (null when absent or null).

    Strings come unquoted, numbers in their JSON spelling, arrays and objects
    as compact JSON.  Only the chosen keys are parsed.
    """
    kinds, texts = selected_keys("info", keys)
    parsed = profiles.select("symbol", "fetched_at", kinds.alias("_k"), texts.alias("_t"))
    return parsed.select("symbol", "fetched_at", *[
        value_text(F.col("_t").getField(k), value_kind(F.col("_k").getField(k))).alias(k)
        for k in keys])


def parse_fundamentals(profiles: DataFrame) -> DataFrame:
    """Adds ``_k`` and ``_t``: the fundamentals keys parsed once per row."""
    kinds, texts = selected_keys("info", PROFILE_KEYS)
    return profiles.withColumns({"_k": kinds, "_t": texts})


def typed_fundamentals(parsed: DataFrame, keep=()) -> DataFrame:
    """The twelve typed fundamentals columns plus ``_bad``: failing column names.

    ``parsed`` comes from :func:`parse_fundamentals`.  ``_bad`` is a sorted
    array of the output columns whose JSON value is not of the column's kind
    (empty when the row conforms).
    """
    values, flags = [], []
    for column, key, spark_type in FUNDAMENTAL_FIELDS:
        value, wrong = typed_value(F.col("_k").getField(key), F.col("_t").getField(key), spark_type)
        values.append(value.alias(column))
        flags.append(F.when(wrong, F.lit(column)))
    bad = F.array_sort(F.filter(F.array(*flags), lambda x: x.isNotNull()))
    return parsed.select(F.col("symbol").alias("ticker"), "info", *values, bad.alias("_bad"), *keep)


def split_conformed(typed: DataFrame, keep=()) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) from the output of :func:`typed_fundamentals`, each with the ``keep`` columns first."""
    rows = (typed.where(F.size("_bad") == 0)
            .select(*keep, *[F.col(f.name).cast(f.dataType).alias(f.name)
                             for f in schemas.FINANCIALS.fields]))
    rejects = (typed.where(F.size("_bad") > 0)
               .select(*keep, "ticker", F.array_join("_bad", ",").alias("columns"), "info"))
    return rows, rejects


def conform_fundamentals(profiles: DataFrame, keys=REQUIRED_KEYS) -> tuple[DataFrame, DataFrame]:
    """Impose the fixed fundamentals schema on rows holding the required keys.

    Rows without every required key are left out; the others are split into
    (rows, rejects).  ``rows`` has the declared columns and types; ``rejects``
    has ticker, columns (failing column names, sorted, joined by ',') and the
    raw info.
    """
    parsed = parse_fundamentals(profiles)
    return split_conformed(typed_fundamentals(parsed.where(has_keys(F.col("_k"), keys))))


def latest_parsed(profiles: DataFrame, per=("symbol",)) -> DataFrame:
    """The newest response of each symbol (or of each ``per``), its fundamentals keys already parsed.

    Every response is parsed exactly once, before the choice, and the small
    parsed structs travel with the chosen row; later filters and casts read
    them as plain columns instead of parsing the text again.
    """
    parsed = parse_fundamentals(profiles)
    newest = F.max_by(F.struct("fetched_at", "info", "_k", "_t"), F.col("fetched_at"))
    return (parsed.groupBy(*per).agg(newest.alias("p"))
            .select(*per, "p.fetched_at", "p.info", "p._k", "p._t"))


def typed_snapshot(profiles: DataFrame, symbols: DataFrame | None = None, keys=REQUIRED_KEYS, run=()) -> DataFrame:
    """Typed fundamentals of each symbol's latest profile, good and bad values alike (see :func:`split_conformed`).

    With ``symbols``, only those symbols are considered (semi-join before
    parsing).  A latest profile that is bad or lacks a required key yields
    nothing; older responses are never used instead.  ``run`` names columns
    that tell runs apart: each run gets a snapshot of its own.
    """
    if symbols is not None:
        profiles = profiles.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
    latest = latest_parsed(profiles, ("symbol", *run))
    return typed_fundamentals(latest.where(has_keys(F.col("_k"), keys)), keep=run)


def fundamentals(profiles: DataFrame, symbols: DataFrame | None = None,
                 keys=REQUIRED_KEYS) -> tuple[DataFrame, DataFrame]:
    """Fundamentals snapshot from each symbol's latest profile, and its rejects."""
    return split_conformed(typed_snapshot(profiles, symbols, keys))


def profile_quarantine(profiles: DataFrame) -> DataFrame:
    """Responses that are null, invalid JSON, not an object, or an empty object.

    Objects that repeat a key are valid, here as in the fundamentals, where the last value counts.
    """
    whole = parse_whole("info", "string")
    reason = (F.when(F.col("info").isNull(), F.lit("null"))
              .when(whole.isNull(), F.lit("invalid_json"))
              .when(~is_object("info"), F.lit("not_object"))
              .when(whole.getField("value") == "{}", F.lit("empty")))
    return (profiles.select("symbol", "fetched_at", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def profile_reason(profiles: DataFrame, keys=REQUIRED_KEYS) -> DataFrame:
    """For each profile row: why it yields no fundamentals row, or null when it does.

    bad_json (info null, invalid or not an object), missing_key (a required
    key absent or null), reject (a value of the wrong type).
    """
    parsed = parse_fundamentals(profiles).withColumns({
        "_has": has_keys(F.col("_k"), keys),
        "_object": parse_whole("info", "string").isNotNull() & is_object("info")})
    typed = typed_fundamentals(parsed, keep=("_has", "_object"))
    return typed.select(
        F.col("ticker").alias("symbol"),
        F.when(~F.col("_object"), F.lit("bad_json"))
        .when(~F.col("_has"), F.lit("missing_key"))
        .when(F.size("_bad") > 0, F.lit("reject")).alias("profile_reason"))


def key_entries(profiles: DataFrame) -> DataFrame:
    """One row per (profile row, top-level key): key and its JSON class."""
    parsed = profiles.select(kind_map("info").alias("_k"), raw_text_map("info").alias("_t"))
    entries = parsed.where(F.col("_k").isNotNull()).select(
        F.explode("_k").alias("key", "value"), "_t")
    return entries.select(
        "key", json_class(value_kind(F.col("value")),
                          F.try_element_at(F.col("_t"), F.col("key"))).alias("cls"))


def profile_key_coverage(profiles: DataFrame) -> DataFrame:
    """Per key of the latest profiles: objects holding it, and those where it is not null."""
    entries = key_entries(latest_profile(profiles))
    return entries.groupBy("key").agg(
        F.count(F.lit(1)).alias("present"),
        F.count_if(F.col("cls") != "null").alias("non_null"))


def infer_profile_schema(profiles: DataFrame) -> DataFrame:
    """Widest type of each top-level key over all valid JSON objects.

    Only integers give BIGINT; integers and other numbers give DOUBLE; only
    booleans give BOOLEAN; arrays ARRAY and objects STRUCT; any other mix, and
    a key that is only ever null, gives STRING.
    """
    entries = key_entries(profiles)
    classes = F.array_sort(F.collect_set(F.when(F.col("cls") != "null", F.col("cls"))))
    agg = entries.groupBy("key").agg(
        classes.alias("classes"),
        F.count_if(F.col("cls") != "null").alias("rows"))
    c = F.col("classes")
    widened = (F.when(F.size(c) == 0, F.lit("STRING"))
               .when(c == F.array(F.lit("integer")), F.lit("BIGINT"))
               .when(F.array_except(c, F.array(F.lit("integer"), F.lit("number"))) == F.array().cast("array<string>"),
                     F.lit("DOUBLE"))
               .when(c == F.array(F.lit("boolean")), F.lit("BOOLEAN"))
               .when(c == F.array(F.lit("array")), F.lit("ARRAY"))
               .when(c == F.array(F.lit("object")), F.lit("STRUCT"))
               .otherwise(F.lit("STRING")))
    return agg.select("key", widened.alias("type"), "rows")
