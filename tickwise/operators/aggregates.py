"""Panel aggregates: universes, label means, correlations and robust scaling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.columns import nan_to_null, safe_corr, safe_div

PARTS = 4096


def security_universe(panel: DataFrame) -> DataFrame:
    """One row per code with its first and last date and its number of distinct dates."""
    days = panel.select("code", "date").distinct()
    return days.groupBy("code").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("bars"),
    )


def target_mean(panel: DataFrame, target: str = "target") -> DataFrame:
    """Mean of the non-null label per code and the number of labels it used."""
    t = nan_to_null(target)
    return panel.groupBy("code").agg(
        F.avg(t).alias("target_mean"), F.count(t).alias("labelled")
    )


def correlation_matrix(panel: DataFrame, cols: Sequence[str] = ("target", "close", "volume")) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols`` over pairwise-complete rows.

    One aggregate pass computes all pairs; the result is unpivoted to
    ``(a, b, n, corr)``. ``corr`` is null below 2 rows or on a constant side;
    a column against itself is 1 whenever defined.
    """
    vals = {k: nan_to_null(F.col(k).cast("double")) for k in cols}
    aggs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            both = vals[a].isNotNull() & vals[b].isNotNull()
            aggs.append(F.count(F.when(both, F.lit(1))).alias(f"n__{a}__{b}"))
            r = safe_corr(vals[a], vals[b])
            if a == b:
                r = F.when(F.stddev_pop(vals[a]) > 0, F.lit(1.0))
            aggs.append(r.alias(f"r__{a}__{b}"))
    wide = panel.agg(*aggs)
    rows = []
    for a in cols:
        for b in cols:
            x, y = (a, b) if cols.index(a) <= cols.index(b) else (b, a)
            n = F.col(f"n__{x}__{y}")
            r = F.when(n >= 2, F.col(f"r__{x}__{y}"))
            rows.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), n.alias("n"), r.alias("corr")))
    return wide.select(F.explode(F.array(*rows)).alias("p")).select("p.a", "p.b", "p.n", "p.corr")


def order_statistics(vals: DataFrame, positions: Sequence[int]) -> dict[int, float]:
    """The values of ``v`` at some zero-based positions in ascending order, without sorting.

    Each pass counts the values in equal parts of the range that holds a wanted
    position, and goes on with the part that it falls in, from the least to the
    greatest value there. A part of one value is the answer. So a pass shuffles
    a few thousand counts, whatever the number of rows.
    """
    least, greatest = vals.agg(F.min("v"), F.max("v")).first()
    # range of values -> how many values are smaller, and the positions wanted in it
    open_ranges = {(least, greatest): (0, sorted(set(positions)))}
    found: dict[int, float] = {}
    while open_ranges:
        for low, high in [r for r in open_ranges if r[0] == r[1]]:
            found |= dict.fromkeys(open_ranges.pop((low, high))[1], low)
        if not open_ranges:
            break
        part = F.lit(None).cast("struct<low: double, part: int>")
        for low, high in open_ranges:
            share = F.try_divide(F.col("v") / 2 - low / 2, F.lit(high / 2 - low / 2))
            place = F.least(F.floor(F.coalesce(share, F.lit(0.0)) * PARTS), F.lit(PARTS - 1)).cast("int")
            part = F.when(F.col("v").between(low, high), F.struct(F.lit(low).alias("low"), place.alias("part"))).otherwise(part)
        counts = vals.select("v", part.alias("p")).where("p is not null").groupBy("p").agg(F.count("*").alias("n"), F.min("v").alias("a"), F.max("v").alias("b"))
        parts = sorted(counts.select("p.low", "a", "b", "n").collect())
        narrower = {}
        for (low, _), (smaller, wanted) in open_ranges.items():
            for _, a, b, size in [p for p in parts if p[0] == low]:
                if inside := [w for w in wanted if smaller <= w < smaller + size]:
                    narrower[a, b] = smaller, inside
                smaller += size
        open_ranges = narrower
    return found


def exact_percentiles(df: DataFrame, col: str, qs: Sequence[float]) -> list[float | None]:
    """Exact percentiles with linear interpolation between order statistics."""
    vals = df.select(nan_to_null(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    n = vals.count()
    if n == 0:
        return [None for _ in qs]
    places = [(int(q * (n - 1)), q * (n - 1) % 1) for q in qs]
    picked = order_statistics(vals, [i for at, _ in places for i in (at, min(at + 1, n - 1))])
    return [picked[at] + (picked[min(at + 1, n - 1)] - picked[at]) * part for at, part in places]


def approx_percentiles(df: DataFrame, col: str, qs: Sequence[float], accuracy: int = 10_000) -> list[float | None]:
    """Percentiles from a mergeable quantile sketch (rank error about n / accuracy)."""
    v = nan_to_null(col).cast("double")
    row = df.agg(F.percentile_approx(v, list(qs), accuracy).alias("p")).collect()[0]
    return list(row["p"]) if row["p"] is not None else [None for _ in qs]


def robust_scale(
    panel: DataFrame,
    fit_rows: DataFrame,
    cols: Sequence[str],
    approximate: bool = False,
    suffix: str = "_scaled",
) -> DataFrame:
    """``(x - median) / (p75 - p25)`` with percentiles fitted on ``fit_rows``; divisor 1 when the IQR is 0."""
    fitted = {}
    for k in cols:
        pick = approx_percentiles if approximate else exact_percentiles
        p25, p50, p75 = pick(fit_rows, k, (0.25, 0.5, 0.75))
        fitted[k] = (p25, p50, p75)
    out = {}
    for k, (p25, p50, p75) in fitted.items():
        x = F.col(k).cast("double")
        if p50 is None:
            out[f"{k}{suffix}"] = F.lit(None).cast("double")
            continue
        iqr = p75 - p25
        out[f"{k}{suffix}"] = (x - F.lit(p50)) / F.lit(iqr if iqr != 0 else 1.0)
    return panel.withColumns(out)


