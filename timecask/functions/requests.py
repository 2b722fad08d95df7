"""Retrieval request documents decoded in bulk into entity frames.

An online request is {"features": [refs], "entities": {"entity_no": [keys]}}; a historical one is
{"features": [refs], "entity_df": {"entity_no": [keys], "sys_eff_from": "time text"}}. A ref is
"view:feature". Documents are parsed once into VARIANT values and checked with built-in
expressions; each key position becomes one row of an entity frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timecask.functions.payloads import accept_repeated_members, parse_object, settle
from timecask.functions.times import parse_time_text
from timecask.views import FeatureView

ONLINE = "get-online-features"
HISTORICAL = "get-historical-features"
REQUEST_REASONS = ("bad_json", "bad_features", "bad_keys", "bad_time", "unknown_endpoint")


def _int_list(sch: Column, arr: Column) -> Column:
    typed = (sch == F.lit("ARRAY<BIGINT>")) | ((sch == F.lit("ARRAY<VOID>")) & (F.size(arr) == 0))
    return typed & ~F.exists(arr, lambda x: x.isNull())


def check_requests(df: DataFrame, body: str, endpoint: str, view: FeatureView, key: str) -> DataFrame:
    """Add the decoded parts of retrieval documents and two verdicts.

    Adds features (ARRAY<STRING> as given), keys (ARRAY<BIGINT>), time_text, at (the parsed
    request time of historical documents, null when unparsable or online), decodable (the
    document has the shape of its endpoint with a list of strings as features and integer keys)
    and reason (null when the document can be served: it is decodable, its features are a
    non-empty list of refs to features of the view, and a historical time parses).
    """
    accept_repeated_members(df)
    keep = df.columns
    online = F.col(endpoint) == F.lit(ONLINE)
    historical = F.col(endpoint) == F.lit(HISTORICAL)
    staged = df.select(*keep, parse_object(F.col(body)).alias("__doc"))
    staged = staged.select(
        *keep, "__doc",
        F.try_variant_get(F.col("__doc"), "$.features", "variant").alias("__f"),
        F.when(online, F.try_variant_get(F.col("__doc"), f"$.entities.{key}", "variant"))
        .otherwise(F.try_variant_get(F.col("__doc"), f"$.entity_df.{key}", "variant")).alias("__k"),
        F.try_variant_get(F.col("__doc"), f"$.entity_df.{view.timestamp_field}", "variant").alias("__t"),
    )
    staged = staged.select(
        *keep, "__doc", "__t",
        F.schema_of_variant(F.col("__f")).alias("__f_t"),
        F.schema_of_variant(F.col("__k")).alias("__k_t"),
        F.schema_of_variant(F.col("__t")).alias("__t_t"),
        F.try_variant_get(F.col("__f"), "$", "array<string>").alias("features"),
        F.try_variant_get(F.col("__k"), "$", "array<bigint>").alias("keys"),
    )
    time_text = F.when(F.col("__t_t") == F.lit("STRING"), F.try_variant_get(F.col("__t"), "$", "string"))
    staged = staged.select(
        *keep, "__doc", "__f_t", "__k_t", "features", "keys",
        F.col("__t").isNotNull().alias("__has_time"),
        time_text.alias("time_text"),
    ).withColumn("at", F.when(historical, parse_time_text(F.col("time_text"))))

    features_ok = ((F.col("__f_t") == F.lit("ARRAY<STRING>")) | (F.col("__f_t") == F.lit("ARRAY<VOID>"))) & \
        ~F.exists(F.col("features"), lambda x: x.isNull())
    keys_ok = _int_list(F.col("__k_t"), F.col("keys"))
    shape_ok = online | (historical & F.col("__has_time"))
    decodable = F.col("__doc").isNotNull() & features_ok & keys_ok & shape_ok
    allowed = [f"{view.name}:{f}" for f in view.feature_names]
    refs_ok = (F.size(F.col("features")) > 0) & F.forall(F.col("features"), lambda x: x.isin(*allowed))
    reason = (F.when(~(online | historical), F.lit("unknown_endpoint"))
              .when(F.col("__doc").isNull(), F.lit("bad_json"))
              .when(~features_ok | ~refs_ok, F.lit("bad_features"))
              .when(~keys_ok, F.lit("bad_keys"))
              .when(historical & F.col("at").isNull(), F.lit("bad_time")))
    return settle(staged, keep, [F.when(features_ok, F.col("features")).alias("features"),
                                 F.when(keys_ok, F.col("keys")).alias("keys"),
                                 F.col("time_text").alias("time_text"), F.col("at").alias("at"),
                                 decodable.alias("decodable"), reason.alias("reason")])


def entity_frame(checked: DataFrame, key: str, pos: str = "pos") -> DataFrame:
    """One row per key position of each decodable document: its columns, pos and the key."""
    keep = [c for c in checked.columns if c not in ("keys",)]
    return checked.where(F.col("decodable")).select(
        *keep, F.posexplode("keys").alias(pos, key)).withColumn(pos, F.col(pos).cast("int"))


def mask_unrequested(features: Column, view: FeatureView) -> list[Column]:
    """The view's features, each null unless the document's refs name it."""
    return [F.when(F.array_contains(features, F.lit(f"{view.name}:{f}")), F.col(f)).alias(f)
            for f in view.feature_names]
