"""How far the daily metrics that feed the models shift from month to month.

A month is kept as counts of its values in a few bins. Such counts are all that
a comparison needs, so old months are never read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MODEL_INPUTS = ("gsc_impressions", "gsc_clicks", "gsc_avg_position", "sessions", "pageviews", "engaged_sessions")


def bin_of(value: Column) -> Column:
    """``missing``, ``zero`` (0 or less), or the k for which 2^k <= value < 2^(k+1)."""
    value = value.cast("double")
    guess = F.floor(F.log2(value))
    power = F.pow(F.lit(2.0), guess)  # exact, unlike the logarithm
    exact = F.when(value < power, guess - 1).when(value >= 2 * power, guess + 1).otherwise(guess)
    missing = value.isNull() | F.isnan(value) | (F.abs(value) == F.lit(float("inf")))
    return F.when(missing, "missing").when(value <= 0, "zero").otherwise(exact.cast("string"))


def bin_counts(rows: DataFrame) -> DataFrame:
    """``metric``, ``bin``, ``month`` and ``n`` for the months of ``rows``."""
    values = F.array(*[F.struct(F.lit(c).alias("metric"), bin_of(F.col(c)).alias("bin")) for c in MODEL_INPUTS])
    return rows.select("month", F.inline(values)).groupBy("metric", "bin", "month").agg(F.count("*").alias("n"))


def monthly_drift(counts: DataFrame) -> DataFrame:
    """Each month's share of missing values, and its drift against the calendar month before.

    Drift adds up (p - q) ln(p / q) over the bins filled in either month, where p
    and q are a bin's shares. Half a row is added to each bin, so none is empty.
    """
    following = F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1), "yyyy-MM")
    both = counts.select("month", "metric", "bin", F.col("n").alias("now"), F.lit(0).alias("before")).unionByName(
        counts.select(following.alias("month"), "metric", "bin", F.lit(0).alias("now"), F.col("n").alias("before")))
    bins = both.groupBy("month", "metric", "bin").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    # A metric has at most a few dozen bins, as they double in width.
    months = bins.groupBy("month", "metric").agg(
        F.sum("now").alias("rows"), F.sum("before").alias("rows_before"), F.count("*").alias("b"),
        F.sum(F.when(F.col("bin") == "missing", F.col("now")).otherwise(0)).alias("missing"),
        F.array_sort(F.collect_list(F.struct("bin", "now", "before"))).alias("bins")).where("rows > 0")

    def term(total: Column, one: Column) -> Column:
        p = (one["now"] + 0.5) / (F.col("rows") + 0.5 * F.col("b"))
        q = (one["before"] + 0.5) / (F.col("rows_before") + 0.5 * F.col("b"))
        return total + (p - q) * F.log(p / q)

    drift = F.aggregate("bins", F.lit(0.0), term)
    return months.select("month", "metric", "rows", (F.col("missing") / F.col("rows")).alias("missing_share"),
                         F.when(F.col("rows_before") > 0, drift).alias("drift"))
