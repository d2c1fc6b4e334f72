"""Decoding of JSON message payloads with a declared schema.

A payload is parsed once into Spark's VARIANT type (``try_parse_json``); every
declared field is then taken from the variant only when its JSON kind fits the
declared type, so a quoted number in a numeric field, a number in a text
field, or an epoch number in a time field give null instead of a silently
converted value. Nested structs and arrays are checked the same way, all in
JVM expressions that stay inside whole-stage code generation.

Times: JSON text in ISO form, with ``T`` or a space and an optional zone, is
read as that instant; text without a zone is taken as UTC whatever the session
time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# JSON kinds as reported by schema_of_variant for each family of declared types.
_INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_NUMBER_KINDS = _INTEGER_KINDS + ["DECIMAL", "FLOAT", "DOUBLE"]

# A trailing zone: Z, +hh, +hhmm, +hh:mm(:ss), or a UTC/GMT name.
_ZONE_SUFFIX = r"(?i)(z|[+-]\d{2}(:?\d{2}(:?\d{2})?)?|\s*utc|\s*gmt)$"


#: A text longer than this that does not parse may just be too large for a VARIANT.
LARGEST_TEXT = 100 << 20


def parse_payload(value: Column) -> Column:
    """Parse a binary or text column as JSON into a VARIANT; what is not one
    complete JSON value gives null.

    Spark's parser stops after the first value and ignores what follows, so the
    text is parsed as the first of two array elements, the second being its own
    hash: text after the value leaves the hash in another place. Of members with
    the same name the last counts. A text over ``LARGEST_TEXT`` bytes that does not
    parse raises, since it may be valid but too large.
    """
    return _first_value(_with_hash(value), value)


def _with_hash(value: Column) -> Column:
    """The text of ``value`` and its hash, parsed as the elements of one array."""
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = value.cast("string")
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def _first_value(both: Column, value: Column) -> Column:
    """The first element of ``both``, made by ``_with_hash``, when the hash follows it."""
    text = value.cast("string")
    ends = F.try_variant_get(both, "$[1]", "bigint") == F.xxhash64(text)
    too_large = F.raise_error(F.lit("a JSON text is invalid or too large to parse")).cast("variant")
    return F.when(ends, F.try_variant_get(both, "$[0]", "variant")).when(F.octet_length(text) > LARGEST_TEXT, too_large)


def json_kind(v: Column) -> Column:
    """The JSON kind of a variant: OBJECT, ARRAY, STRING, BIGINT, DECIMAL, DOUBLE,
    BOOLEAN, or VOID for a JSON null; SQL null when the value is absent."""
    return F.regexp_extract(F.schema_of_variant(v), r"^[A-Z]+", 0)


def field_path(name: str) -> str:
    """JSON path selecting one object member, safe for any member name."""
    return "$['" + name.replace("\\", "\\\\").replace("'", "\\'") + "']"


def member(v: Column, name: str) -> Column:
    return F.try_variant_get(v, field_path(name), "variant")


def accepted_kinds(dt: T.DataType) -> list[str]:
    """JSON kinds that may fill a column of type ``dt``."""
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return _INTEGER_KINDS
    if isinstance(dt, (T.DecimalType, T.FloatType, T.DoubleType)):
        return _NUMBER_KINDS
    if isinstance(dt, T.BooleanType):
        return ["BOOLEAN"]
    if isinstance(dt, (T.StructType, T.MapType)):
        return ["OBJECT"]
    if isinstance(dt, T.ArrayType):
        return ["ARRAY"]
    return ["STRING"]


def parse_instant(text: Column) -> Column:
    """ISO text to a timestamp; text without a zone is read as UTC. Surrounding
    white space is ignored and a time without seconds (``10:00Z``) is accepted."""
    trimmed = F.trim(text)
    full = F.regexp_replace(trimmed, r"([T ]\d{2}:\d{2})(?=[Zz+-]|\s*(?i:utc|gmt)?$)", "$1:00")
    return F.concat(full, F.when(trimmed.rlike(_ZONE_SUFFIX), "").otherwise("Z")).try_cast("timestamp")


def typed_value(v: Column, dt: T.DataType, kind: Column | None = None) -> Column:
    """Convert variant ``v`` to ``dt`` when its JSON kind fits, else null.
    ``kind`` may pass the already computed ``json_kind(v)``."""
    kind = json_kind(v) if kind is None else kind
    fits = kind.isin(accepted_kinds(dt))
    if isinstance(dt, T.StructType):
        fields = [typed_value(member(v, f.name), f.dataType).alias(f.name) for f in dt.fields]
        return F.when(fits, F.struct(*fields))
    if isinstance(dt, T.ArrayType):
        items = F.try_variant_get(v, "$", "array<variant>")
        return F.when(fits, F.transform(items, lambda e: typed_value(e, dt.elementType)))
    if isinstance(dt, T.MapType):
        entries = F.try_variant_get(v, "$", "map<string,variant>")
        return F.when(fits, F.transform_values(entries, lambda _, e: typed_value(e, dt.valueType)))
    if isinstance(dt, T.TimestampType):
        return F.when(fits, parse_instant(F.try_variant_get(v, "$", "string")))
    if isinstance(dt, (T.TimestampNTZType, T.DateType)):
        return F.when(fits, F.try_variant_get(v, "$", "string").try_cast(dt))
    return F.when(fits, F.try_variant_get(v, "$", dt.simpleString()))


PARSED = "__inflow_payload"
TEXT = "__inflow_text"
ROW = "__inflow_row"


def computed_once(df: DataFrame, keep: list[str], columns: dict[str, Column]) -> DataFrame:
    """Select ``keep`` and the named ``columns``, computed once per row.

    The columns come out of a one-row generator, and Catalyst does not push a
    filter on generator output below the generator; a filter on a decoded
    field therefore tests the computed value instead of repeating the whole
    decoding inside the filter condition (filters get no common-subexpression
    elimination). They are computed in a projection before it, since a generator
    that holds a higher-order function is interpreted, not compiled."""
    row = F.struct(*[c.alias(n) for n, c in columns.items()]).alias(ROW)
    return df.select(*[F.col(k) for k in keep], row).select(*[F.col(k) for k in keep], F.inline(F.array(ROW)))


def with_parsed_payload(df: DataFrame, value_col: str = "value", name: str = PARSED) -> DataFrame:
    """Add the parsed payload as a VARIANT column.

    Parsing once in its own projection matters: expressions that use the
    parsed value several times then read the column, and Catalyst does not
    inline an expensive expression back into each use."""
    return df.withColumn(name, parse_payload(F.col(value_col)))


def decode_json_payload(
    df: DataFrame,
    schema: T.StructType,
    src_format: str = "json",
    value_col: str = "value",
    carry: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Decode ``value_col`` (binary or text JSON) with ``schema`` and lift the
    fields to columns, nested fields staying nested; ``carry`` columns follow.

    Undeclared fields are dropped and missing ones are null; a null, non-JSON,
    non-object or cut-off value gives every field null; a field of the wrong
    JSON type is null. Only ``json`` is supported as ``src_format``.

    The payload is parsed once, then each declared member and its JSON kind
    are taken in their own projections, so no work is repeated per field.
    """
    if src_format is None or src_format.lower() != "json":
        raise ValueError(f"message format {src_format!r} is not supported; only 'json' is")
    keep = [F.col(c) for c in carry]
    n = len(schema.fields)
    v = F.col(PARSED)
    # Parsed in a projection of its own: inside one condition Spark would parse twice.
    both = df.select(*keep, F.col(value_col).alias(TEXT), _with_hash(F.col(value_col)).alias(PARSED))
    parsed = both.select(*keep, _first_value(v, F.col(TEXT)).alias(PARSED))
    members = parsed.select(
        *keep,
        (json_kind(v) == F.lit("OBJECT")).alias("__inflow_obj"),
        *[member(v, f.name).alias(f"__inflow_m{i}") for i, f in enumerate(schema.fields)],
    )
    kinds = members.select(
        *keep,
        "__inflow_obj",
        *[F.col(f"__inflow_m{i}") for i in range(n)],
        *[json_kind(F.col(f"__inflow_m{i}")).alias(f"__inflow_k{i}") for i in range(n)],
    )
    values = {
        f.name: F.when(F.col("__inflow_obj"), typed_value(F.col(f"__inflow_m{i}"), f.dataType, F.col(f"__inflow_k{i}")))
        for i, f in enumerate(schema.fields)
    }
    decoded = computed_once(kinds, list(carry), values)
    return decoded.select(*[f.name for f in schema.fields], *keep)


def add_lineage(df: DataFrame, topic_col: str = "topic", time_col: str = "timestamp") -> DataFrame:
    """Append ``kafka_topic`` (the source topic) and then ``row_insert_ts`` (the
    record's own timestamp, not the load time) after the payload columns; the
    source columns themselves are moved, not repeated."""
    payload = [F.col(c) for c in df.columns if c not in (topic_col, time_col)]
    return df.select(*payload, F.col(topic_col).alias("kafka_topic"), F.col(time_col).alias("row_insert_ts"))


def event_time(v: Column, field: str = "event_ts") -> Column:
    """The event time carried in a parsed payload, decoded as ``decode_json_payload`` does."""
    is_object = json_kind(v) == F.lit("OBJECT")
    return F.when(is_object, typed_value(member(v, field), T.TimestampType()))


def payload_issue_rows(df: DataFrame, schema: T.StructType, keep: list[str], v_col: str = PARSED) -> DataFrame:
    """One row per issue of each parsed payload, with ``keep`` columns:
    ``field, issue`` for top-level fields the schema does not declare
    (``undeclared``) and declared fields whose JSON value is neither null nor
    of the declared kind (``wrong_type``). Names compare exactly; payloads
    that are not JSON objects have no issues. Member kinds are computed once
    in their own projection."""
    v = F.col(v_col)
    declared = [f.name for f in schema.fields]
    kinds = df.select(
        *[F.col(k) for k in keep],
        (json_kind(v) == F.lit("OBJECT")).alias("__inflow_obj"),
        F.map_keys(F.try_variant_get(v, "$", "map<string,variant>")).alias("__inflow_keys"),
        *[json_kind(member(v, f.name)).alias(f"__inflow_k{i}") for i, f in enumerate(schema.fields)],
    )
    undeclared = F.transform(
        F.filter(F.col("__inflow_keys"), lambda k: ~k.isin(declared)),
        lambda k: F.struct(k.alias("field"), F.lit("undeclared").alias("issue")),
    )
    wrong = []
    for i, f in enumerate(schema.fields):
        kind = F.col(f"__inflow_k{i}")
        bad = kind.isNotNull() & (kind != F.lit("VOID")) & ~kind.isin(accepted_kinds(f.dataType))
        wrong.append(F.when(bad, F.struct(F.lit(f.name).alias("field"), F.lit("wrong_type").alias("issue"))))
    wrong_arr = F.filter(F.array(*wrong), lambda x: x.isNotNull())
    issues = F.when(F.col("__inflow_obj"), F.concat(undeclared, wrong_arr))
    return kinds.select(*[F.col(k) for k in keep], F.inline_outer(issues)).where(F.col("field").isNotNull())
