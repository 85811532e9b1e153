"""Per-user summaries and service-wide views over the weekly tables."""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilotrack.functions.numeric import div_half_even, div_toward_zero, from_hundredths
from kilotrack.functions.scoring import DEFAULT_GOAL, GOALS, MAINTAIN_TOLERANCE
from kilotrack.functions.text import fixed_text, signed_text
from kilotrack.operators import weekly as wk
from kilotrack.operators.filters import DateLike, filter_date_range


def _h(c: str) -> Column:
    """Two-decimal double column -> BIGINT hundredths (exact for 2-decimal values)."""
    return F.rint(F.col(c) * 100).cast("long")


def metrics_aggregates(change_h: Column, prc_h: Column, calories: Column, week: Column) -> list[Column]:
    """Aggregates for period metrics, leaving out the oldest week by position.

    Written as sums minus the oldest row's value (``min_by`` on week_start),
    so it is a plain hash aggregate with map-side combining, with no window.
    """
    n = F.count(F.lit(1)) - 1
    total = F.sum(change_h) - F.min_by(change_h, week)
    prc = F.sum(prc_h) - F.min_by(prc_h, week)
    cal = F.sum(calories) - F.min_by(calories, week)
    return [
        total.alias("_total_h"),
        prc.alias("_prc_h"),
        cal.alias("_cal"),
        n.alias("_n"),
    ]


def metrics_columns() -> list[Column]:
    zero = F.lit(0).cast("long")
    n = F.col("_n")
    return [
        from_hundredths(F.when(n > 0, F.col("_total_h")).otherwise(zero)).alias("total_change"),
        from_hundredths(F.coalesce(div_half_even(F.col("_total_h"), n), zero)).alias("avg_change"),
        from_hundredths(F.coalesce(div_half_even(F.col("_prc_h"), n), zero)).alias("avg_change_prc"),
        F.coalesce(div_toward_zero(F.col("_cal"), n), zero).alias("avg_net_calories"),
    ]


def progress_metrics(weekly: DataFrame) -> DataFrame:
    """Period metrics per user from weekly rows, leaving out the oldest week.

    total_change is the exact sum of the remaining changes; avg_change and
    avg_change_prc are means rounded half to even; avg_net_calories is the
    mean truncated toward zero. One week gives zeros.
    """
    return (
        weekly.groupBy("user_id")
        .agg(*metrics_aggregates(_h("weight_change"), _h("weight_change_prc"), F.col("net_calories"), F.col("week_start")))
        .select("user_id", *metrics_columns())
    )


LATEST = ["week_start", "avg_weight", "weight_change", "weight_change_prc", "net_calories", "result"]


def summarize_report(report: DataFrame, keys: list[str]) -> DataFrame:
    """Metrics plus the newest row (as latest_* columns) per key of a weekly report."""
    latest = F.max_by(F.struct(*[F.col(c) for c in LATEST]), F.col("week_start")).alias("_latest")
    return (
        report.groupBy(*keys)
        .agg(*metrics_aggregates(_h("weight_change"), _h("weight_change_prc"), F.col("net_calories"), F.col("week_start")), latest)
        .select(*keys, *metrics_columns(), *[F.col("_latest")[c].alias(f"latest_{c}") for c in LATEST])
    )


def progress_summary(entries: DataFrame, date_from: DateLike = None, date_to: DateLike = None,
                     weeks_limit: int | None = 4) -> DataFrame:
    """Period metrics of the weekly report with its latest week, always scored for losing weight.

    The weekly report's output is already partitioned by user, so the
    per-user aggregate here adds no shuffle.
    """
    report = wk.weekly_report(entries, DEFAULT_GOAL, date_from, date_to, weeks_limit)
    return summarize_report(report, ["user_id"])


def relative_total_change(report: DataFrame) -> DataFrame:
    """Change from the baseline week to the newest week, in kg and as a percentage of the baseline."""
    agg = report.groupBy("user_id").agg(
        F.min("week_start").alias("baseline_week"),
        F.min_by("avg_weight", "week_start").alias("baseline_avg"),
        F.max("week_start").alias("latest_week"),
        F.max_by("avg_weight", "week_start").alias("latest_avg"),
    )
    total_h = _h("latest_avg") - _h("baseline_avg")
    return agg.select(
        "user_id", "baseline_week", "baseline_avg", "latest_week", "latest_avg",
        from_hundredths(total_h).alias("total_change"),
        from_hundredths(F.coalesce(div_half_even(total_h * 10000, _h("baseline_avg")), F.lit(0).cast("long"))).alias("total_change_prc"),
    )


def latest_entry_date(entries: DataFrame) -> DataFrame:
    """Most recent date with data, per user."""
    return entries.groupBy("user_id").agg(F.max("entry_date").alias("latest_date"))


def latest_entry(entries: DataFrame) -> DataFrame:
    """The whole row with the greatest date, per user."""
    return entries.groupBy("user_id").agg(
        F.max("entry_date").alias("entry_date"), F.max_by("weight", "entry_date").alias("weight")
    )


def daily_history(entries: DataFrame, date_from: DateLike = None, date_to: DateLike = None) -> DataFrame:
    """Date-filtered entries numbered newest first per user (position 1 = newest)."""
    kept = filter_date_range(entries, date_from, date_to)
    win = Window.partitionBy("user_id").orderBy(F.col("entry_date").desc())
    return kept.withColumn("position", F.row_number().over(win))


def trend_series(report: DataFrame) -> DataFrame:
    """Chart series, oldest first: ``avg_weight`` for every report week, ``weight_change`` for all but the baseline."""
    win = Window.partitionBy("user_id").orderBy("week_start")
    ranked = report.select("user_id", "week_start", "avg_weight", "weight_change", F.row_number().over(win).alias("_rn"))
    avg = ranked.select("user_id", F.lit("avg_weight").alias("series"), F.col("_rn").alias("position"),
                        "week_start", F.col("avg_weight").alias("value"))
    change = ranked.where(F.col("_rn") > 1).select(
        "user_id", F.lit("weight_change").alias("series"), (F.col("_rn") - 1).cast("int").alias("position"),
        "week_start", F.col("weight_change").alias("value"))
    return avg.unionByName(change)


def format_report(report: DataFrame) -> DataFrame:
    """The weekly report as display text: ``72.68 kg``, ``+0.70 kg``, ``-1.20 %``, ``+778 kcal / day``."""
    return report.select(
        "user_id",
        F.date_format("week_start", "yyyy-MM-dd").alias("week"),
        fixed_text(F.col("avg_weight"), 2, " kg").alias("avg_text"),
        signed_text(F.col("weight_change"), 2, " kg").alias("change_text"),
        signed_text(F.col("weight_change_prc"), 2, " %").alias("pct_text"),
        signed_text(F.col("net_calories"), 0, " kcal / day").alias("calories_text"),
        "result",
    )


def healthy_rate_weeks(entries: DataFrame, low_pct: float = 0.5, high_pct: float = 1.0) -> DataFrame:
    """Flag weeks whose change is 0.5% to 1% of body weight (either direction); oldest weeks left out."""
    t = wk.weekly_table(entries).where(F.col("prev_week").isNotNull())
    lo, hi = int(round(low_pct * 100)), int(round(high_pct * 100))
    return t.select(
        "user_id", "week_start",
        from_hundredths(F.col("prc_h")).alias("weight_change_prc"),
        F.abs(F.col("prc_h")).between(lo, hi).alias("in_band"),
    )


def weekly_gaps(entries: DataFrame) -> DataFrame:
    """Weeks whose previous week with data is more than 7 days earlier, with the number of empty weeks skipped."""
    t = wk.weekly_table(entries)
    days = F.datediff("week_start", "prev_week")
    return t.where(days > 7).select(
        "user_id", "week_start", "prev_week",
        (days / 7 - 1).cast("int").alias("empty_weeks"),
    ).withColumnRenamed("prev_week", "previous_week")


def goal_scorecard(entries: DataFrame, tolerance: float = MAINTAIN_TOLERANCE) -> DataFrame:
    """Per user and goal, how many weeks (oldest left out) scored positive and negative.

    One aggregate counts the three goals' positives at once; the rows are then
    unpivoted into one per goal.
    """
    t = wk.weekly_table(entries).where(F.col("prev_week").isNotNull())
    tol_h = int(round(tolerance * 100))
    c = F.col("change_h")
    agg = t.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(c < 0, 1)).alias("lose"),
        F.count(F.when(c > 0, 1)).alias("gain"),
        F.count(F.when(F.abs(c) <= tol_h, 1)).alias("maintain"),
    )
    long = agg.unpivot(["user_id", "n"], list(GOALS), "goal", "positive_weeks")
    return long.select(
        "user_id", "goal",
        F.col("positive_weeks").cast("long").alias("positive_weeks"),
        (F.col("n") - F.col("positive_weeks")).cast("long").alias("negative_weeks"),
    )


def weekly_population_stats(entries: DataFrame) -> DataFrame:
    """Service-wide figures per week: active users, mean weekly average, mean change.

    Grouping by week concentrates every user of a week on one key; the hash
    aggregate combines map-side first, so each task sends one partial row per
    week. Means are exact sums of hundredths divided once.
    """
    t = wk.weekly_table(entries)
    changing = F.col("prev_week").isNotNull()
    agg = t.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("avg_h").alias("_sum_avg"),
        F.count(F.when(changing, 1)).alias("changing_users"),
        F.sum(F.when(changing, F.col("change_h"))).alias("_sum_change"),
    )
    return agg.select(
        "week_start", "users",
        (F.col("_sum_avg") / F.col("users") / 100).alias("mean_avg_weight"),
        "changing_users",
        F.when(F.col("changing_users") > 0, F.col("_sum_change") / F.col("changing_users") / 100).alias("mean_change"),
    )


def weekly_change_quantiles(entries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of weekly change across users, per week.

    ``percentile_approx`` keeps a mergeable quantile sketch per week, so the
    partial aggregates are combined map-side and no week's values are ever
    gathered in one place. Its rank error is at most n / accuracy.
    """
    t = wk.weekly_table(entries).where(F.col("prev_week").isNotNull())
    change = from_hundredths(F.col("change_h"))
    q = F.percentile_approx(change, [0.1, 0.5, 0.9], accuracy)
    agg = t.groupBy("week_start").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("week_start", "n", F.col("_q")[0].alias("q10"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q90"))


def weekly_median_weight(entries: DataFrame) -> DataFrame:
    """Median weight per user and week (mean of the middle two for an even count), 2 places half to even."""
    from kilotrack.functions.dates import week_start
    from kilotrack.functions.numeric import to_hundredths

    agg = entries.groupBy("user_id", week_start(F.col("entry_date")).alias("week_start")).agg(
        F.percentile(to_hundredths(F.col("weight")), F.lit(0.5)).alias("_m")
    )
    return agg.select("user_id", "week_start", from_hundredths(F.rint(F.col("_m")).cast("long")).alias("median_weight"))


