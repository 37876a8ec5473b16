"""Exact quantiles without gathering a group's values in one place.

The values of each group are first reduced to a histogram (value, count),
which partial aggregation builds inside the map tasks; only the histogram
is sorted, per group, to find the values at the needed ranks.  Delays are
whole or fractional minutes, so a histogram is small even when one group
(a large carrier) holds a third of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def exact_quantiles(df: DataFrame, key: str, value: str, probs: dict[str, float]) -> DataFrame:
    """Linearly interpolated quantiles of ``value`` per ``key`` (NULL and NaN values skipped).

    For n values sorted ascending, quantile p is v[k] + f x (v[k+1] - v[k]) with
    h = (n - 1) p, k = floor(h), f = h - k.  Every key gets a row, with n = 0
    and NULL quantiles when it has no values.  NULL keys are a group of their own.
    """
    v = F.col(value)
    ok = v.isNotNull() & ~F.isnan(v)
    keys = df.groupBy(key).agg(F.count_if(ok).alias("n"))
    hist = df.where(ok).groupBy(key, value).agg(F.count(F.lit(1)).alias("c"))
    upto = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumns({"cum": F.sum("c").over(upto), "n": F.sum("c").over(Window.partitionBy(key))})
    aggs = []
    for name, p in probs.items():
        h = (F.col("n") - 1) * F.lit(p)
        k0 = F.floor(h)
        k1 = F.least(k0 + 1, F.col("n") - 1)
        aggs += [F.min(F.when(F.col("cum") > k0, v)).alias(f"_{name}_lo"),
                 F.min(F.when(F.col("cum") > k1, v)).alias(f"_{name}_hi"),
                 F.first(h - k0).alias(f"_{name}_f")]
    picked = hist.groupBy(key).agg(*aggs)
    cond = keys[key].eqNullSafe(picked[key])
    out = keys.join(picked, cond, "left").select(keys[key], "n", *[
        (F.col(f"_{name}_lo") + F.col(f"_{name}_f") * (F.col(f"_{name}_hi") - F.col(f"_{name}_lo"))).alias(name)
        for name in probs])
    return out
