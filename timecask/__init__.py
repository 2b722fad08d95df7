"""timecask: a feature store for keyed, timestamped records, built on Spark DataFrames.

Records are versions of an entity's attributes stamped with an event time. The library keeps
their full history (the offline store) and the newest version per key (the online store), builds
point-in-time-correct training sets with as-of joins, materializes time ranges of history into the
online table, decodes and validates column payloads arriving on a topic or through push requests,
and audits where the two stores disagree. Every operator takes and returns DataFrames, so Catalyst
plans the work and executors do it; nothing passes whole through the driver.
"""

from timecask.views import FeatureView, PERSON, load_views

__all__ = ["FeatureView", "PERSON", "load_views"]
