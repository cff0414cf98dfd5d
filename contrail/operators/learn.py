"""Learned delay estimates: hierarchical shrinkage models and airline clustering.

The models are smoothed group means. Training reads the flights once, aggregating count and sum
at the finest key; coarser levels are roll-ups of that small table. Each level's mean is pulled
toward its parent's: ``m = (sum + k * parent) / (n + k)``, so a group with few flights borrows
strength from its airline, month or route. The level chain and ``k`` are chosen by fitting on
one training year and scoring on another, both ways round; the simple baseline is the default
and a richer model replaces it only when it wins in every direction.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from contrail.operators.delays import with_delay
from contrail.schema import MONTH_COLUMNS
from contrail.session import checkpointed


@dataclass
class SmoothedMeans:
    """A fitted chain: the global mean and one table of smoothed means per level."""

    global_mean: float
    levels: list[tuple[list[str], DataFrame]]

    def predict(self, groups: DataFrame) -> DataFrame:
        """Adds ``pred``: the deepest level's smoothed mean known for each group."""
        out = groups.withColumn("pred", F.lit(self.global_mean))
        for keys, table in self.levels:
            out = out.join(table, keys, "left").withColumn("pred", F.coalesce(F.col("m"), F.col("pred"))).drop("m")
        return out


def group_sums(rows: DataFrame, keys: list[str], y: Column) -> DataFrame:
    """(keys, n, s): count and sum of the target per finest key -- the only pass over the rows."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum(y.cast("double")).alias("s"))


def fit_chain(sums: DataFrame, chain: list[list[str]], k: float) -> SmoothedMeans:
    totals = sums.agg(F.sum("n").alias("n"), F.sum("s").alias("s")).first()
    g = (totals.s / totals.n) if totals.n else 0.0
    levels = []
    parent, parent_keys = None, None
    for keys in chain:
        t = sums.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
        if parent is None:
            t = t.withColumn("pm", F.lit(g))
        else:
            t = t.join(parent.select(*parent_keys, F.col("m").alias("pm")), parent_keys)
        t = t.withColumn("m", (F.col("s") + k * F.col("pm")) / (F.col("n") + k)).select(*keys, "m")
        levels.append((keys, t))
        parent, parent_keys = t, keys
    return SmoothedMeans(g, levels)


def _weighted_abs_error(model: SmoothedMeans, actual: DataFrame, keys: list[str]) -> float:
    p = model.predict(actual)
    r = p.agg((F.sum(F.col("n") * F.abs(F.col("pred") - F.col("s") / F.col("n"))) / F.sum("n")).alias("e")).first()
    return r.e if r.e is not None else 0.0


def _brier(model: SmoothedMeans, actual: DataFrame, keys: list[str]) -> float:
    # sum over flights of (p - y)^2 with y in {0, 1}: n p^2 - 2 p s + s per group
    p = model.predict(actual)
    sq = F.col("n") * F.col("pred") * F.col("pred") - 2 * F.col("pred") * F.col("s") + F.col("s")
    r = p.agg((F.sum(sq) / F.sum("n")).alias("e")).first()
    return r.e if r.e is not None else 0.0


def select_and_fit(sums: DataFrame, train_years, keys: list[str], candidates: list[tuple[list[list[str]], float]], score, margin: float = 0.005) -> SmoothedMeans:
    """Picks a (chain, k) by fitting on one training year and scoring on another, in every
    direction, then refits it on all training years.

    ``sums`` has count and sum of the target per year and ``keys``. ``candidates[0]`` is the baseline; another candidate is
    chosen only if it scores at least ``margin`` (relative) better than the baseline in every direction -- then the one with the
    lowest total score -- so a model that only wins on one year's noise is not taken.
    """
    years = sorted(train_years)
    per_year = {yr: sums.where(F.col("Year") == yr).drop("Year") for yr in years}
    folds = [(a, b) for a in years for b in years if a != b]
    best = candidates[0]
    if folds:
        scores = [[score(fit_chain(per_year[a], c[0], c[1]), per_year[b], keys) for a, b in folds] for c in candidates]
        base = scores[0]
        winners = [i for i in range(1, len(candidates)) if all(s < b * (1 - margin) for s, b in zip(scores[i], base))]
        best = candidates[min(winners, key=lambda i: sum(scores[i]))] if winners else candidates[0]
    full = sums.where(F.col("Year").isin(*years)).groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    return fit_chain(full, best[0], best[1])


def delay_regressor(flights: DataFrame, train_years=(2006, 2007), predict_year: int = 2008) -> DataFrame:
    """Predicted mean delay of each (AirlineID, Origin, Dest, Month) flown in ``predict_year``,
    learned only from ``train_years``."""
    keys = ["AirlineID", "Origin", "Dest", "Month"]
    rows = with_delay(flights).select(*keys, "Year", "ArrDelayMinutes")
    sums = checkpointed(group_sums(rows, ["Year", *keys], F.col("ArrDelayMinutes")))
    cands = [
        ([["AirlineID"]], 0.0),  # the airline-mean baseline
        ([["AirlineID"], ["AirlineID", "Month"], ["AirlineID", "Month", "Origin"], keys], 5.0),
        ([["AirlineID"], ["AirlineID", "Month"], ["AirlineID", "Month", "Origin"], keys], 50.0),
        ([["AirlineID"], ["AirlineID", "Origin", "Dest"], ["AirlineID", "Origin", "Dest", "Month"]], 5.0),
        ([["AirlineID"], ["AirlineID", "Origin", "Dest"], ["AirlineID", "Origin", "Dest", "Month"]], 50.0),
    ]
    model = select_and_fit(sums, train_years, keys, cands, _weighted_abs_error)
    targets = sums.where(F.col("Year") == predict_year).select(*keys)
    return model.predict(targets).select(*keys, F.col("pred").alias("predicted"))


def late_classifier(flights: DataFrame, train_years=(2006, 2007), predict_year: int = 2008,
                    late_minutes: float = 15.0) -> DataFrame:
    """Probability of arriving ``late_minutes`` or more late per (AirlineID, Origin, Month,
    DepTimeBlk) flown in ``predict_year``, learned only from ``train_years``."""
    keys = ["AirlineID", "Origin", "Month", "DepTimeBlk"]
    rows = with_delay(flights).select(*keys, "Year", (F.col("ArrDelayMinutes") >= late_minutes).cast("int").alias("late"))
    sums = checkpointed(group_sums(rows, ["Year", *keys], F.col("late")))
    cands = [
        ([], 0.0),  # the overall late share
        ([["AirlineID"], ["AirlineID", "Month"], ["AirlineID", "Month", "DepTimeBlk"], ["AirlineID", "Month", "DepTimeBlk", "Origin"]], 10.0),
        ([["AirlineID"], ["AirlineID", "Month"], ["AirlineID", "Month", "DepTimeBlk"], ["AirlineID", "Month", "DepTimeBlk", "Origin"]], 100.0),
        ([["AirlineID"], ["AirlineID", "DepTimeBlk"], ["AirlineID", "DepTimeBlk", "Origin"], ["AirlineID", "DepTimeBlk", "Origin", "Month"]], 10.0),
        ([["AirlineID"], ["AirlineID", "DepTimeBlk"], ["AirlineID", "DepTimeBlk", "Origin"], ["AirlineID", "DepTimeBlk", "Origin", "Month"]], 100.0),
    ]
    model = select_and_fit(sums, train_years, keys, cands, _brier)
    targets = sums.where(F.col("Year") == predict_year).select(*keys)
    return model.predict(targets).select(*keys, F.col("pred").alias("p_late"))


def delay_clusters(flights: DataFrame, k: int = 3, seed: int = 7) -> DataFrame:
    """Airlines clustered (k-means) by their month-of-year mean delay profile over all years.

    One feature row per airline, built by a single conditional aggregation; the clustering runs
    on Spark ML.
    """
    d = F.col("ArrDelayMinutes")
    aggs = []
    for m in range(1, 13):
        hit = F.col("Month") == m
        aggs += [F.count(F.when(hit, 1)).alias(f"n{m:02d}"), F.sum(F.when(hit, d)).alias(f"s{m:02d}")]
    wide = with_delay(flights).groupBy("AirlineID").agg(F.count(F.lit(1)).alias("n_flights"), *aggs)
    # A month without flights tells nothing, so it stands at the airline's own mean.
    own = sum((F.coalesce(f"s{m:02d}", F.lit(0.0)) for m in range(1, 13)), F.lit(0.0)) / F.col("n_flights")
    profile = wide.select("AirlineID", "n_flights", *[F.coalesce(F.try_divide(f"s{m:02d}", f"n{m:02d}"), own).alias(c) for m, c in zip(range(1, 13), MONTH_COLUMNS)])
    profile = checkpointed(profile)
    n_airlines = profile.count()
    if n_airlines == 0:
        return profile.withColumn("cluster", F.lit(0))
    feats = VectorAssembler(inputCols=MONTH_COLUMNS, outputCol="features").transform(profile)
    model = KMeans(k=max(1, min(k, n_airlines)), seed=seed, featuresCol="features", predictionCol="cluster").fit(feats)
    out = model.transform(feats).select("AirlineID", F.col("cluster").cast("int").alias("cluster"), "n_flights", *MONTH_COLUMNS)
    return out
