"""Column payloads and push envelopes, checked and decoded with built-in JSON expressions.

A column payload is a JSON object mapping each view column to a list of values; list position i
gives row i. Times travel as whole epoch seconds. Payloads are parsed once into a VARIANT value;
the type of each member is read from it (schema_of_variant), so a text where a number belongs,
a scalar where a list belongs, a missing column, uneven lists and bad JSON are all told apart.
Unlike a bare from_json + arrays_zip, nothing is lost silently: every record either yields its
rows or is rejected with the first reason that applies.

Reasons, in the order they are checked:
  empty_value       the record value is null
  bad_json          not UTF-8, not JSON, or not a JSON object
  missing_column    a view column is absent
  not_a_list        a view column is not a list (null included)
  uneven_lists      the lists differ in length
  wrong_type        an element is neither null nor of the column's type
  null_key_or_time  some row has a null key or event time
Members that are not view columns are ignored. Where a member is repeated its last value counts, as JSON readers usually
have it; Spark does so only with the session option spark.sql.variant.allowDuplicateKeys, which the checks set.

Endpoints that build a table from a payload repeat a single value down its column. With repeat_single the check does the
same, as long as another column is a list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timecask.functions.times import epoch_seconds
from timecask.views import DIRECTIONS, FeatureView

REASONS = ("empty_value", "bad_json", "missing_column", "not_a_list", "uneven_lists", "wrong_type",
           "null_key_or_time")

# Element types a payload list may hold, by the Spark type of the view column it fills.
# Timestamps travel as integer epoch seconds.
_ACCEPTED: dict[type, tuple[str, ...]] = {
    T.LongType: ("BIGINT",),
    T.IntegerType: ("BIGINT",),
    T.TimestampType: ("BIGINT",),
    T.StringType: ("STRING",),
    T.DoubleType: ("BIGINT", "DOUBLE", "DECIMAL"),
    T.FloatType: ("BIGINT", "DOUBLE", "DECIMAL"),
    T.BooleanType: ("BOOLEAN",),
}
#: Epoch seconds that a time can hold: years 1 to 9999.
TIME_RANGE = (-62135596800, 253402300799)
_EXTRACT: dict[type, str] = {
    T.LongType: "bigint",
    T.IntegerType: "int",
    T.TimestampType: "bigint",
    T.StringType: "string",
    T.DoubleType: "double",
    T.FloatType: "float",
    T.BooleanType: "boolean",
}


def accept_repeated_members(df: DataFrame) -> None:
    """Let JSON objects repeat a member in this session; there is no such setting for a single expression."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_any(text: Column) -> Column:
    """VARIANT of a JSON text, or null when the text is not exactly one JSON value.

    The parser stops after the first value and ignores what follows. Inside a list and inside an object, anything after the
    value is either an error or one more element.
    """
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when((F.size(listed) == 1) & member.isNotNull(), F.try_parse_json(text))


def parse_object(text: Column) -> Column:
    """VARIANT of a JSON object text, or null when the text is not exactly one JSON object."""
    return F.when(F.regexp_like(text, F.lit(r"^\s*\{")), parse_any(text))


def utf8_text(value: Column) -> Column:
    """UTF-8 text of a binary value, or null when the bytes are not valid UTF-8."""
    return F.when(F.is_valid_utf8(value), value.cast("string"))


def _elem_type_ok(schema: Column, accepted: tuple[str, ...]) -> Column:
    ok = schema == F.lit("ARRAY<VOID>")
    for a in accepted:
        if a == "DECIMAL":
            ok = ok | F.startswith(schema, F.lit("ARRAY<DECIMAL("))
        else:
            ok = ok | (schema == F.lit(f"ARRAY<{a}>"))
    return ok


def _repeated(staged: DataFrame, keep: list[str], cols: list[tuple[str, T.DataType]]) -> DataFrame:
    """Put a list in place of each single value, as long as the longest list."""
    length = F.greatest(*[F.when(F.startswith(F.col(f"__s_{n}"), F.lit("ARRAY<")), F.col(f"__z_{n}")) for n, _ in cols])
    staged = staged.withColumn("__n", length)
    out = [F.col(c) for c in keep]
    for n, t in cols:
        kind = F.col(f"__s_{n}")
        single = (kind.isin("STRING", "BIGINT", "DOUBLE", "FLOAT", "VOID") | F.startswith(kind, F.lit("DECIMAL("))) & F.col("__n").isNotNull()
        value = F.try_variant_get(F.col(f"__m_{n}"), "$", _EXTRACT[type(t)])
        lists = F.when(F.col("__n") == 0, F.lit("ARRAY<VOID>")).otherwise(F.concat(F.lit("ARRAY<"), kind, F.lit(">")))
        out += [F.when(single, lists).otherwise(kind).alias(f"__s_{n}"),
                F.when(single, F.col("__n")).otherwise(F.col(f"__z_{n}")).alias(f"__z_{n}"),
                F.when(single, F.array_repeat(value, F.col("__n"))).otherwise(F.col(f"__a_{n}")).alias(f"__a_{n}")]
    return staged.select(*out)


def check_payloads(
    df: DataFrame,
    obj: str,
    view: FeatureView,
    present: str | None = None,
    reason: str = "reason",
    n_rows: str = "n_rows",
    rows: str | None = "rows",
    rows_with_null_keys: bool = False,
    repeat_single: bool = False,
) -> DataFrame:
    """Add the check of the payload in column `obj` (a VARIANT object, null when not one).

    present names a boolean column telling whether there was a value at all (false gives
    empty_value). Adds `reason` (null when valid), `n_rows` (list length of a valid payload) and
    `rows` (array of typed view rows, times as TIMESTAMP, for valid payloads, and with
    rows_with_null_keys also for those whose only fault is a null key or time; rows=None skips
    them). repeat_single takes a text, a number or null in place of a list as that value in every row, if some column is a
    list. The work is staged in projections so each member is extracted once per record.
    """
    accept_repeated_members(df)
    cols = view.column_types()
    keep = df.columns
    m = {n: f"__m_{n}" for n, _ in cols}
    a = {n: f"__a_{n}" for n, _ in cols}
    staged = df.select(*keep, *[F.try_variant_get(F.col(obj), f"$.{n}", "variant").alias(m[n]) for n, _ in cols])
    staged = staged.select(
        *keep,
        *[F.schema_of_variant(F.col(m[n])).alias(f"__s_{n}") for n, _ in cols],
        *[F.size(F.try_variant_get(F.col(m[n]), "$", "array<variant>")).alias(f"__z_{n}") for n, _ in cols],
        *[F.try_variant_get(F.col(m[n]), "$", f"array<{_EXTRACT[type(t)]}>").alias(a[n]) for n, t in cols],
        *([F.col(c) for c in m.values()] if repeat_single else []),
    )
    if repeat_single:
        staged = _repeated(staged, keep, cols)
    missing = F.lit(False)
    not_list = F.lit(False)
    wrong = F.lit(False)
    for n, t in cols:
        sch = F.col(f"__s_{n}")
        missing = missing | sch.isNull()
        not_list = not_list | ~F.startswith(sch, F.lit("ARRAY<"))
        wrong = wrong | ~_elem_type_ok(sch, _ACCEPTED[type(t)])
        if isinstance(t, T.TimestampType):
            wrong = wrong | F.exists(F.col(a[n]), lambda x: ~x.between(*TIME_RANGE))
    first = cols[0][0]
    uneven = F.lit(False)
    for n, _ in cols[1:]:
        uneven = uneven | (F.col(f"__z_{n}") != F.col(f"__z_{first}"))
    null_req = F.lit(False)
    for n in [*view.keys, view.timestamp_field]:
        null_req = null_req | F.exists(F.col(a[n]), lambda x: x.isNull())
    chain = (F.when(F.col(obj).isNull(), F.lit("bad_json"))
             .when(missing, F.lit("missing_column"))
             .when(not_list, F.lit("not_a_list"))
             .when(uneven, F.lit("uneven_lists"))
             .when(wrong, F.lit("wrong_type"))
             .when(null_req, F.lit("null_key_or_time")))
    why = F.when(~F.col(present), F.lit("empty_value")).otherwise(chain) if present else chain
    staged = staged.select(*keep, *[a[n] for n, _ in cols], f"__z_{first}", why.alias(reason))
    zipped = F.arrays_zip(*[F.col(a[n]) for n, _ in cols])
    typed = F.transform(zipped, lambda z: F.struct(*[
        (F.timestamp_seconds(F.when(z[a[n]].between(*TIME_RANGE), z[a[n]])) if isinstance(t, T.TimestampType) else z[a[n]]).alias(n)
        for n, t in cols]))
    has_rows = F.col(reason).isNull()
    if rows_with_null_keys:
        has_rows = has_rows | (F.col(reason) == F.lit("null_key_or_time"))
    outputs = [F.col(reason).alias(reason),
               F.when(has_rows, F.col(f"__z_{first}")).cast("int").alias(n_rows)]
    if rows:
        outputs.append(F.when(has_rows, typed).alias(rows))
    return settle(staged, keep, outputs)


def settle(df: DataFrame, keep: list[str], outputs: list[Column]) -> DataFrame:
    """Select keep and outputs, computing the outputs once per row even under later filters.

    The outputs come out of a one-row generator. A filter on a generator's output stays above
    it, whereas a filter on a projected column would be pushed below the projections with every
    intermediate column substituted, re-parsing each document once per use.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*outputs))))


def check_values(df: DataFrame, value: str, view: FeatureView, **names) -> DataFrame:
    """Add the check of a payload held as UTF-8 JSON bytes in column `value` (a record value)."""
    accept_repeated_members(df)
    staged = df.withColumn("__present", F.col(value).isNotNull()) \
        .withColumn("__obj", parse_object(utf8_text(F.col(value))))
    out = check_payloads(staged, "__obj", view, present="__present", **names)
    return out.drop("__present", "__obj")


def explode_rows(df: DataFrame, rows_col: str, view: FeatureView, pos: str = "pos") -> DataFrame:
    """One output row per payload row: the other columns of df, the position and the view columns."""
    keep = [c for c in df.columns if c != rows_col]
    out = df.select(*keep, F.posexplode(rows_col).alias(pos, "__row"))
    return out.select(*keep, F.col(pos).cast("int").alias(pos),
                      *[F.col(f"__row.{n}").alias(n) for n in view.view_columns])


def encode_payload(view: FeatureView, columns: list[str] | None = None) -> Column:
    """UTF-8 JSON bytes of a one-row column payload: each view column as a one-element list.

    Timestamps are written as whole epoch seconds truncated toward zero; nulls are JSON nulls.
    """
    fields = []
    for n, t in view.column_types():
        if columns is not None and n not in columns:
            continue
        e = epoch_seconds(n) if isinstance(t, T.TimestampType) else F.col(n)
        fields.append(F.array(e).alias(n))
    return F.encode(F.to_json(F.struct(*fields)), "UTF-8")


# Push envelopes -----------------------------------------------------------------------------

PUSH_REASONS = ("bad_json", "unknown_source", "bad_direction", "bad_payload", "null_key_or_time")
_PAYLOAD_FAULTS = ("bad_json", "missing_column", "not_a_list", "uneven_lists", "wrong_type")


def _given_text(m: Column, sch: Column) -> Column:
    # A member as given: its string value, its JSON text for other types, null when absent or null.
    return (F.when(m.isNull() | F.is_variant_null(m), F.lit(None).cast("string"))
            .when(sch == F.lit("STRING"), F.try_variant_get(m, "$", "string"))
            .otherwise(F.to_json(m)))


def check_envelopes(
    df: DataFrame,
    body: str,
    view: FeatureView,
    sources: list[str],
    rows_with_null_keys: bool = False,
) -> DataFrame:
    """Add the check of push envelopes {push_source_name, to, df} held as JSON text in `body`.

    Adds push_source_name and to as given (null when missing), source (the name when it is a
    JSON string), direction (to, with a missing to meaning online), reason (the first of PUSH_REASONS that applies, null when accepted), n_rows
    and rows (typed view rows). sources lists the push source names that feed some view; the name
    must match one exactly. Case and spaces matter in names and directions.
    """
    accept_repeated_members(df)
    keep = df.columns
    env = parse_object(F.col(body))
    staged = df.select(*keep, env.alias("__env")).select(
        *keep, "__env",
        F.try_variant_get(F.col("__env"), "$.push_source_name", "variant").alias("__src"),
        F.try_variant_get(F.col("__env"), "$.to", "variant").alias("__to"),
        F.try_variant_get(F.col("__env"), "$.df", "variant").alias("__df"),
    ).select(
        *keep, "__env", "__src", "__to", "__df",
        F.schema_of_variant(F.col("__src")).alias("__src_t"),
        F.schema_of_variant(F.col("__to")).alias("__to_t"),
        F.schema_of_variant(F.col("__df")).alias("__df_t"),
    )
    staged = staged.select(
        *keep, "__env",
        _given_text(F.col("__src"), F.col("__src_t")).alias("push_source_name"),
        _given_text(F.col("__to"), F.col("__to_t")).alias("to"),
        F.when(F.col("__src_t") == F.lit("STRING"), F.try_variant_get(F.col("__src"), "$", "string"))
        .alias("__source"),
        (F.col("__env").isNotNull() & F.col("__to").isNull()).alias("__to_missing"),
        F.when(F.col("__to_t") == F.lit("STRING"), F.try_variant_get(F.col("__to"), "$", "string"))
        .alias("__to_text"),
        F.when(F.startswith(F.col("__df_t"), F.lit("OBJECT<")), F.col("__df")).alias("__payload"),
    )
    checked = check_payloads(staged, "__payload", view, reason="__preason", n_rows="n_rows", rows="rows",
                             rows_with_null_keys=rows_with_null_keys)
    known = F.col("__source").isin(list(sources)) if sources else F.lit(False)
    direction = F.when(F.col("__to_missing"), F.lit("online")).otherwise(F.col("__to_text"))
    reason = (F.when(F.col("__env").isNull(), F.lit("bad_json"))
              .when(F.col("__source").isNull() | ~known, F.lit("unknown_source"))
              .when(direction.isNull() | ~direction.isin(*DIRECTIONS), F.lit("bad_direction"))
              .when(F.col("__preason").isin(*_PAYLOAD_FAULTS), F.lit("bad_payload"))
              .when(F.col("__preason") == F.lit("null_key_or_time"), F.lit("null_key_or_time")))
    return settle(checked, keep, [
        F.col("push_source_name").alias("push_source_name"), F.col("to").alias("to"),
        F.when(direction.isin(*DIRECTIONS), direction).alias("direction"),
        F.col("__source").alias("source"),
        reason.alias("reason"),
        F.col("__preason").alias("payload_reason"),
        F.col("n_rows").alias("n_rows"), F.col("rows").alias("rows"),
    ])


def route_views(source: Column, views: list[FeatureView]) -> Column:
    """Array of names of the views fed by a push source (empty when none); a literal map lookup."""
    by_source: dict[str, list[str]] = {}
    for v in views:
        if v.push_source_name is not None:
            by_source.setdefault(v.push_source_name, []).append(v.name)
    if not by_source:
        return F.array().cast("array<string>")
    pairs = []
    for src, names in by_source.items():
        pairs += [F.lit(src), F.array(*[F.lit(n) for n in names])]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), source), F.array().cast("array<string>"))


def wrap_envelope(payload_text: Column, source: str, to: str) -> Column:
    """Push envelope text {push_source_name, to, df} around a JSON payload text.

    The payload is parsed and written back as JSON (null when it is not JSON); the source name
    and direction are properly escaped by to_json.
    """
    return F.to_json(F.struct(
        F.lit(source).alias("push_source_name"),
        F.lit(to).alias("to"),
        parse_any(payload_text).alias("df"),
    ))
