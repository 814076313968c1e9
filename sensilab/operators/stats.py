"""Descriptive statistics as single-pass aggregates.

Every measure here is a built-in aggregate, so Spark computes partial results per task and
merges them after the shuffle (map-side combine); a hot group never has to fit in one task.
Exact quantiles go through :mod:`sensilab.operators.ordering`.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensilab.operators.ordering import exact_quantiles


def _c(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def moment_columns(value: Column, prefix: str = "") -> list[Column]:
    """n, min, max, mean, population deviation sqrt(m2), skewness m3/m2^1.5 and kurtosis m4/m2^2
    (3 for a normal sample). Skewness and kurtosis are null when m2 is 0; all but n are null
    when there are no values."""
    return [
        F.count(value).alias(f"{prefix}n"),
        F.min(value).alias(f"{prefix}min"),
        F.max(value).alias(f"{prefix}max"),
        F.avg(value).alias(f"{prefix}mean"),
        F.stddev_pop(value).alias(f"{prefix}sd"),
        F.skewness(value).alias(f"{prefix}skewness"),
        (F.kurtosis(value) + F.lit(3.0)).alias(f"{prefix}kurtosis"),
    ]


def unpivot(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (), name: str = "axis",
            value: str = "value", cast: str = "double") -> DataFrame:
    """Long form: one row per input row and column, the column name in ``name``."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast(cast).alias(value)) for c in cols]))
    return df.select(*keep, pairs.alias("_p")).select(*keep, f"_p.{name}", f"_p.{value}")


def axis_moments(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), name: str = "axis") -> DataFrame:
    """:func:`moment_columns` for each of ``cols`` per ``by`` group, one row per group and column."""
    long = unpivot(df, cols, by, name)
    return long.groupBy(*by, name).agg(*moment_columns(F.col("value")))


def pair_measures(a: Column, b: Column) -> dict[str, Column]:
    """Aggregates over the rows where both ``a`` and ``b`` are present: count, population
    covariance and Pearson r (null when either population deviation is 0)."""
    both = a.isNotNull() & b.isNotNull()
    aa, bb = F.when(both, a), F.when(both, b)
    cov = F.covar_pop(aa, bb)
    sda, sdb = F.stddev_pop(aa), F.stddev_pop(bb)
    r = F.when((sda > 0) & (sdb > 0), cov / (sda * sdb))
    return {"n": F.count(F.when(both, F.lit(1))), "cov": cov, "r": r}


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r and covariance for every ordered pair of ``cols``, diagonal included, each
    over the rows where both are present. All pairs come from one aggregate (one pass)."""
    aggs, pairs = [], []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            m = pair_measures(F.col(a).cast("double"), F.col(b).cast("double"))
            tag = f"{i}_{cols.index(b)}"
            aggs += [m["n"].alias(f"n_{tag}"), m["cov"].alias(f"cov_{tag}"), m["r"].alias(f"r_{tag}")]
    for a, b in product(cols, cols):
        i, j = sorted((cols.index(a), cols.index(b)))
        tag = f"{i}_{j}"
        pairs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"n_{tag}").alias("n"),
                              F.col(f"cov_{tag}").alias("cov"), F.col(f"r_{tag}").alias("r")))
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")


def kurtosis_variants(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Kurtosis conventions per column: m4/m2^2, excess, sample-scaled m4/s^4 (0 for a constant
    series) and the bias-corrected non-excess estimate."""
    long = unpivot(df, cols, (), "column")
    g = long.groupBy("column").agg(F.count("value").alias("n"), F.kurtosis("value").alias("g"),
                                   F.stddev_pop("value").alias("sd"))
    n = F.col("n").cast("double")
    kurt = F.col("g") + 3
    return g.select(
        "column", "n",
        kurt.alias("kurtosis"),
        F.col("g").alias("excess"),
        F.when(F.col("n") == 0, None).when(F.col("sd") == 0, F.lit(0.0))
         .otherwise(kurt * ((n - 1) / n) * ((n - 1) / n)).alias("sample_scaled"),
        F.when(F.col("n") >= 4, F.lit(3.0) + ((n + 1) * F.col("g") + 6) * (n - 1) / ((n - 2) * (n - 3))).alias("bias_corrected"),
    )


def describe(df: DataFrame, cols: Sequence[str], approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """count, mean, sample deviation, min, quartiles and max per column, one row per column.

    Quartiles are exact with linear interpolation, or with ``approx`` a mergeable sketch
    (``percentile_approx``) whose rank error is at most n / ``accuracy``.
    """
    long = unpivot(df, cols, (), "metric").where(F.col("value").isNotNull())
    base = long.groupBy("metric").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        *([F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q")] if approx else []))
    if approx:
        quart = base.select("*", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["q25", "q50", "q75"])]).drop("_q")
    else:
        q = exact_quantiles(long, "value", [0.25, 0.5, 0.75], ["metric"], ["q25", "q50", "q75"]).drop("n")
        quart = base.join(q, "metric", "left")
    names = F.array(*[F.lit(c) for c in cols])
    every = long.sparkSession.range(1).select(F.explode(names).alias("metric"))
    out = every.join(quart, "metric", "left")
    return out.select("metric", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean",
                      "std", "min", "q25", "q50", "q75", "max")


def histogram(df: DataFrame, value: str, bins: int = 10) -> DataFrame:
    """Equal-width bins over min..max, ``[lower, upper)`` with the last bin closed; a constant
    series spans value +- 0.5. All bins are returned, empty ones with count 0; no rows when
    there are no values. Only the one-row bounds table is broadcast."""
    v = F.col(value).cast("double")
    present = df.select(v.alias("v")).where(F.col("v").isNotNull())
    bounds = present.agg(F.min("v").alias("lo0"), F.max("v").alias("hi0"), F.count("v").alias("nv")).where(F.col("nv") > 0)
    bounds = bounds.select(
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"))
    bounds = bounds.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    tagged = present.crossJoin(F.broadcast(bounds))
    guess = F.least(F.greatest(F.floor((F.col("v") - F.col("lo")) / F.col("w")), F.lit(0)), F.lit(bins - 1)).cast("int")
    lower = lambda b: F.col("lo") + b * F.col("w")
    fixed = (F.when((guess > 0) & (F.col("v") < lower(guess)), guess - 1)
              .when((guess < bins - 1) & (F.col("v") >= lower(guess + 1)), guess + 1)
              .otherwise(guess))
    counts = tagged.groupBy(fixed.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select("lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select(F.col("bin").cast("int"), lower(F.col("bin")).alias("lower"), lower(F.col("bin") + 1).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def boxplot_stats(df: DataFrame, value: str, whis: float = 1.5) -> DataFrame:
    """Quartiles (exact, interpolated), whiskers at the furthest values within ``whis`` IQR of
    the box, and the number of values beyond the whiskers. One row; nulls and n 0 when empty."""
    v = F.col(value).cast("double")
    present = df.select(v.alias("v")).where(F.col("v").isNotNull())
    q = exact_quantiles(present, "v", [0.25, 0.5, 0.75], (), ["q1", "median", "q3"])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    tagged = present.crossJoin(F.broadcast(q.select("q1", "q3", "iqr")))
    lo_fence = F.col("q1") - whis * F.col("iqr")
    hi_fence = F.col("q3") + whis * F.col("iqr")
    whiskers = tagged.agg(F.min(F.when(F.col("v") >= lo_fence, F.col("v"))).alias("whisker_low"),
                          F.max(F.when(F.col("v") <= hi_fence, F.col("v"))).alias("whisker_high"))
    one = present.sparkSession.range(1).select(F.lit(1).alias("_k"))
    out = one.join(q.withColumn("_k", F.lit(1)), "_k", "left").join(whiskers.withColumn("_k", F.lit(1)), "_k", "left")
    tagged2 = present.crossJoin(F.broadcast(whiskers))
    outliers = tagged2.agg(F.count(F.when((F.col("v") < F.col("whisker_low")) | (F.col("v") > F.col("whisker_high")), 1)).alias("n_outliers"))
    out = out.crossJoin(outliers)
    return out.select(F.coalesce("n", F.lit(0)).cast("long").alias("n"), "q1", "median", "q3", "whisker_low", "whisker_high",
                      F.when(F.col("n") > 0, F.col("n_outliers")).cast("long").alias("n_outliers"))


def classification_report(df: DataFrame, label: str, prediction: str, classes: Sequence) -> DataFrame:
    """Precision, recall, F1 and support per class, then macro and weighted averages and
    accuracy. Only the (label, prediction) count table, at most k^2 rows, is aggregated further.
    Each ratio is 0 when its denominator is 0."""
    pairs = df.groupBy(F.col(label).alias("t"), F.col(prediction).alias("p")).agg(F.count(F.lit(1)).alias("c"))
    aggs = []
    for k in classes:
        lit = F.lit(k)
        aggs += [F.sum(F.when((F.col("t") == lit) & (F.col("p") == lit), F.col("c")).otherwise(0)).alias(f"tp{k}"),
                 F.sum(F.when((F.col("t") != lit) & (F.col("p") == lit), F.col("c")).otherwise(0)).alias(f"fp{k}"),
                 F.sum(F.when((F.col("t") == lit) & (F.col("p") != lit), F.col("c")).otherwise(0)).alias(f"fn{k}")]
    aggs += [F.sum("c").alias("total"), F.sum(F.when(F.col("t") == F.col("p"), F.col("c")).otherwise(0)).alias("hit")]
    wide = pairs.agg(*aggs)

    def ratio(a, b):
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    rows, per = [], []
    for k in classes:
        tp, fp, fn = F.col(f"tp{k}"), F.col(f"fp{k}"), F.col(f"fn{k}")
        p, r = ratio(tp, tp + fp), ratio(tp, tp + fn)
        f1 = ratio(2 * p * r, p + r)
        sup = (tp + fn).cast("long")
        per.append((p, r, f1, sup))
        rows.append(F.struct(F.lit(str(k)).alias("class"), p.alias("precision"), r.alias("recall"), f1.alias("f1"), sup.alias("support")))
    total = F.col("total").cast("long")
    kk = float(len(classes))
    macro = [sum(x[i] for x in per) / kk for i in range(3)]
    weighted = [ratio(sum(x[i] * x[3] for x in per), total) for i in range(3)]
    acc = ratio(F.col("hit"), total)
    rows.append(F.struct(F.lit("macro avg").alias("class"), *[m.alias(n) for m, n in zip(macro, ["precision", "recall", "f1"])], total.alias("support")))
    rows.append(F.struct(F.lit("weighted avg").alias("class"), *[m.alias(n) for m, n in zip(weighted, ["precision", "recall", "f1"])], total.alias("support")))
    rows.append(F.struct(F.lit("accuracy").alias("class"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1"), total.alias("support")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def accuracy(df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()) -> DataFrame:
    """Share of rows whose prediction equals the label, per ``by`` group."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                               F.avg(F.when(F.col(label) == F.col(prediction), 1.0).otherwise(0.0)).alias("accuracy"))
