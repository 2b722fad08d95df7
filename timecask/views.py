"""Feature views: which columns are keys, event time and features, and how long values stay fresh.

A view is a plain Python value handed to operators. `load_views` reads a registry table (one row
per view) into such values; the registry is configuration, a handful of rows that does not grow
with the data, so collecting it to the driver is safe.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Feature type names used in view definitions, mapped to the Spark type a column holds.
DTYPES: dict[str, T.DataType] = {
    "String": T.StringType(),
    "UnixTimestamp": T.TimestampType(),
    "Int64": T.LongType(),
    "Int32": T.IntegerType(),
    "Float64": T.DoubleType(),
    "Float32": T.FloatType(),
    "Bool": T.BooleanType(),
}

DIRECTIONS = ("online", "offline", "online_and_offline")


@dataclass(frozen=True)
class FeatureView:
    """A named, typed projection of a keyed history.

    join_keys and timestamp_field name the entity key and event-time columns; features lists
    (name, dtype) pairs in view order. ttl bounds how old a version may be at request time in
    point-in-time joins (None: no bound). load_time names an optional column (such as the time a
    row was loaded) that breaks ties between versions with the same event time in the offline
    store; it is not a feature and is not carried to the online store.
    """

    name: str
    join_keys: tuple[str, ...]
    timestamp_field: str
    features: tuple[tuple[str, str], ...]
    ttl: timedelta | None = None
    online: bool = True
    push_source_name: str | None = None
    batch_path: str | None = None
    entity_name: str | None = None
    key_types: tuple[tuple[str, str], ...] = field(default=())
    load_time: str | None = None

    @property
    def feature_names(self) -> list[str]:
        return [n for n, _ in self.features]

    @property
    def keys(self) -> list[str]:
        return list(self.join_keys)

    @property
    def view_columns(self) -> list[str]:
        """Key, feature and event-time columns in the order payloads and online rows carry them."""
        return [*self.join_keys, *self.feature_names, self.timestamp_field]

    def feature_type(self, name: str) -> T.DataType:
        return dict((n, DTYPES[d]) for n, d in self.features)[name]

    def key_type(self, name: str) -> T.DataType:
        return DTYPES[dict(self.key_types).get(name, "Int64")]

    def column_types(self) -> list[tuple[str, T.DataType]]:
        """(name, Spark type) for every view column, in view_columns order."""
        out = [(k, self.key_type(k)) for k in self.join_keys]
        out += [(n, DTYPES[d]) for n, d in self.features]
        out.append((self.timestamp_field, T.TimestampType()))
        return out

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.column_types()])

    def history_order(self) -> list[str]:
        """Version order in the offline store: event time, then load time, then the features."""
        lead = [self.timestamp_field] + ([self.load_time] if self.load_time else [])
        return lead + self.feature_names

    def online_order(self) -> list[str]:
        """Version order in the online store: event time, then the features."""
        return [self.timestamp_field, *self.feature_names]

    @property
    def history_table(self) -> str:
        """Name of the table that holds the view's history: the file name of its batch path without the ending."""
        if not self.batch_path:
            raise ValueError(f"view {self.name!r} has no history")
        return self.batch_path.rstrip("/").rsplit("/", 1)[-1].removesuffix(".parquet")

    def with_ttl(self, ttl: timedelta | None) -> "FeatureView":
        return replace(self, ttl=ttl)


# The person view of the feature definitions: one entity keyed by entity_no, three text features
# and two timestamps, event time sys_eff_from, values fresh for one day.
PERSON = FeatureView(
    name="person",
    join_keys=("entity_no",),
    timestamp_field="sys_eff_from",
    features=(
        ("title", "String"),
        ("firstname", "String"),
        ("surname", "String"),
        ("date_of_birth", "UnixTimestamp"),
        ("sys_eff_to", "UnixTimestamp"),
    ),
    ttl=timedelta(days=1),
    online=True,
    push_source_name="person_push",
    entity_name="person",
    key_types=(("entity_no", "Int64"),),
    load_time="created_at",
)


def load_views(spark: SparkSession, path: str, load_time: str | None = "created_at") -> dict[str, FeatureView]:
    """Read a view registry table into FeatureView values keyed by view name.

    The registry has one row per view (view_name, entity_name, join_keys, timestamp_field,
    ttl_seconds, online, push_source_name, batch_path, fields). It is bounded by the number of
    views a project defines, so it is collected.
    """
    rows = spark.read.parquet(path).collect()
    views: dict[str, FeatureView] = {}
    for r in rows:
        views[r["view_name"]] = FeatureView(
            name=r["view_name"],
            join_keys=tuple(r["join_keys"]),
            timestamp_field=r["timestamp_field"],
            features=tuple((f["name"], f["dtype"]) for f in r["fields"]),
            ttl=None if r["ttl_seconds"] is None else timedelta(seconds=int(r["ttl_seconds"])),
            online=bool(r["online"]),
            push_source_name=r["push_source_name"],
            batch_path=r["batch_path"],
            entity_name=r["entity_name"],
            key_types=tuple((k, "Int64") for k in r["join_keys"]),
            load_time=load_time,
        )
    return views


def conform(df: DataFrame, view: FeatureView, extra: list[str] | None = None) -> DataFrame:
    """Shape a table to the view: keys, features and event time, cast to the view's types.

    Columns listed in extra (for example a load-time column) are kept after the view columns.
    """
    cols: list[Column] = [F.col(n).cast(t).alias(n) for n, t in view.column_types()]
    cols += [F.col(c) for c in (extra or [])]
    return df.select(*cols)


def select_features(view: FeatureView, refs: list[str]) -> list[str]:
    """Resolve feature references "view:feature" (or bare names) to feature names of one view."""
    out: list[str] = []
    for ref in refs:
        vname, _, fname = ref.rpartition(":")
        if vname and vname != view.name:
            raise ValueError(f"reference {ref!r} is not in view {view.name!r}")
        if fname not in view.feature_names:
            raise ValueError(f"unknown feature {ref!r}")
        if fname in out:
            raise ValueError(f"feature {ref!r} requested twice")
        out.append(fname)
    return out
