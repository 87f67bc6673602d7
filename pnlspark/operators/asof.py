"""As-of join: attach to each row the latest (or next) row of another table by time.

Spark has no as-of join. A range join would pair every left row with every earlier right
row of its key, and a window over the whole key would put a hot key in one task. Instead
the time axis is cut into day buckets:

1. per key and bucket, the best right row is found by an aggregate (partial aggregation
   keeps hot keys cheap);
2. a window over those per-bucket summaries carries the best row of all *earlier* buckets
   to each bucket that has left rows; it sees at most one row per key and day;
3. a window partitioned by key *and* bucket finds the best right row within the left
   row's own bucket;

and the answer is the in-bucket match, else the carried one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_K, _V, _B, _KIND, _IN, _PRIOR = "_asof_k", "_asof_v", "_asof_b", "_asof_kind", "_asof_in", "_asof_prior"


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_key: Column,
    right_key: Column,
    right_value: Column,
    out: str,
    *,
    time_field: str | None = None,
    forward: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Add column ``out`` to ``left``: the ``right_value`` of the matching right row.

    Backward (default): the right row with the greatest ``right_key`` <= ``left_key``;
    forward: the one with the least ``right_key`` >= ``left_key``. ``strict`` excludes
    equality. ``left_key`` and ``right_key`` must have the same type: a timestamp, or a
    struct whose field ``time_field`` is the timestamp (later fields break ties).
    ``out`` is null when nothing matches. ``right_value`` is any column of ``right``.
    """
    keys = list(keys)
    agg = F.min if forward else F.max

    def bucket(k: Column) -> Column:
        return F.to_date(k.getField(time_field) if time_field else k)

    # Right rows: ordering key, payload (ordered by the key first) and bucket.
    r = right.select(*keys, right_key.alias(_K), F.struct(right_key.alias("k"), right_value.alias("v")).alias(_V))
    r = r.withColumn(_B, bucket(F.col(_K)))
    lcols = left.columns
    lft = left.withColumn(_K, left_key).withColumn(_B, bucket(F.col(_K)))

    # 1. Best right row per key and bucket.
    per_bucket = r.groupBy(*keys, _B).agg(agg(_V).alias(_V))

    # 2. Best row of strictly earlier (forward: later) buckets, for buckets with left rows.
    left_buckets = lft.select(*keys, _B).distinct()
    marks = left_buckets.withColumn(_V, F.lit(None).cast(per_bucket.schema[_V].dataType)).withColumn(_KIND, F.lit(0))
    summaries = per_bucket.withColumn(_KIND, F.lit(1))
    order_b = F.col(_B).desc() if forward else F.col(_B).asc()
    w_prior = Window.partitionBy(*keys).orderBy(order_b, F.col(_KIND)).rowsBetween(Window.unboundedPreceding, -1)
    prior = (
        marks.unionByName(summaries)
        .withColumn(_PRIOR, agg(_V).over(w_prior))
        .where(F.col(_KIND) == 0)
        .select(*keys, _B, _PRIOR)
    )

    # 3. Best right row within the left row's own bucket. At equal keys right rows come
    #    first when equality counts, and after the left row when it does not.
    right_first = 0 if not strict else 2
    rr = r.withColumn(_KIND, F.lit(right_first))
    ll = lft.withColumn(_KIND, F.lit(1)).withColumn(_V, F.lit(None).cast(per_bucket.schema[_V].dataType))
    order_k = F.col(_K).desc() if forward else F.col(_K).asc()
    w_in = Window.partitionBy(*keys, _B).orderBy(order_k, F.col(_KIND)).rowsBetween(Window.unboundedPreceding, 0)
    within = (
        ll.unionByName(rr, allowMissingColumns=True)
        .withColumn(_IN, agg(_V).over(w_in))
        .where(F.col(_KIND) == 1)
    )

    joined = within.join(prior, on=[*keys, _B], how="left")
    best = F.coalesce(F.col(_IN), F.col(_PRIOR))
    return joined.select(*[F.col(c) for c in lcols], best.getField("v").alias(out))
