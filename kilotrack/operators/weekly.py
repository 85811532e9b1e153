"""Weekly tables: averages, changes, percentages, calories, goal results and reports.

All weekly quantities are computed in integer hundredths (see
``kilotrack.functions.numeric``) and turned into two-decimal doubles only in
the final projection.

Plan shape: entries are aggregated per (key, week) with a hash aggregate,
which combines rows map-side before the shuffle; the per-key window that
finds the previous week then needs one more shuffle of the much smaller
weekly rows. A key's weekly rows are bounded by the calendar (at most 53 a
year), so no window partition grows with the data, however many readings a
hot user produces.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilotrack.functions.dates import week_start as week_start_of
from kilotrack.functions.numeric import div_half_even, from_hundredths, to_hundredths
from kilotrack.functions.scoring import DEFAULT_GOAL, GOALS, goal_result as score, net_calories_from_change
from kilotrack.operators.filters import filter_date_range

KEY = ["user_id"]


def _newest_first(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy(F.col("week_start").desc())


def weekly_hundredths(entries: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """keys + week_start, avg_h (mean in hundredths, half to even) and n_days."""
    w = to_hundredths(F.col("weight"))
    return (
        entries.groupBy(*keys, week_start_of(F.col("entry_date")).alias("week_start"))
        .agg(F.sum(w).alias("_sum_h"), F.count(w).alias("n_days"))
        .select(*keys, "week_start", div_half_even(F.col("_sum_h"), F.col("n_days")).alias("avg_h"), "n_days")
    )


def with_changes(weekly_h: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Add the previous week with data and the change figures, all in hundredths.

    Adds prev_week, prev_h, change_h, prc_h (hundredths of a percent), calories
    and rank (1 for the newest week). One window, newest first, serves both
    the offset and the rank, so Spark sorts each key once.
    """
    win = _newest_first(keys)
    prev_h = F.lead("avg_h").over(win)
    change_h = F.coalesce(F.col("avg_h") - F.col("prev_h"), F.lit(0).cast("long"))
    return (
        weekly_h.select(
            "*",
            F.lead("week_start").over(win).alias("prev_week"),
            prev_h.alias("prev_h"),
            F.row_number().over(win).alias("rank"),
        )
        .withColumn("change_h", change_h)
        .withColumn("prc_h", F.coalesce(div_half_even(F.col("change_h") * 10000, F.col("prev_h")), F.lit(0).cast("long")))
        .withColumn("net_calories", net_calories_from_change(F.col("change_h")))
    )


def weekly_table(entries: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Weekly rows with every derived figure in hundredths (internal form)."""
    return with_changes(weekly_hundredths(entries, keys), keys)


def _public(df: DataFrame, keys: Sequence[str], result: Column, extra: Sequence[Column] = ()) -> DataFrame:
    return df.select(
        *keys,
        "week_start",
        from_hundredths(F.col("avg_h")).alias("avg_weight"),
        from_hundredths(F.col("change_h")).alias("weight_change"),
        from_hundredths(F.col("prc_h")).alias("weight_change_prc"),
        F.col("net_calories").cast("long").alias("net_calories"),
        result.alias("result"),
        *extra,
    )


def check_goal(goal: str) -> str:
    if goal not in GOALS:
        raise ValueError(f"unknown goal {goal!r}; expected one of {GOALS}")
    return goal


def check_weeks_limit(weeks_limit: int | None) -> int | None:
    if weeks_limit is not None and weeks_limit <= 0:
        raise ValueError(f"weeks_limit must be at least 1, got {weeks_limit}")
    return weeks_limit


# ---------------------------------------------------------------- single steps


def weekly_average(entries: DataFrame) -> DataFrame:
    """Mean weight per user and Monday-to-Sunday week; weeks without entries give no row.

    Columns: user_id, week_start, avg_weight, n_days.
    """
    return weekly_hundredths(entries).select(
        "user_id", "week_start", from_hundredths(F.col("avg_h")).alias("avg_weight"), "n_days"
    )


def weekly_change(entries: DataFrame) -> DataFrame:
    """Each week's average minus the user's previous week with data; 0 for the first."""
    t = weekly_table(entries)
    return t.select(
        "user_id",
        "week_start",
        from_hundredths(F.col("avg_h")).alias("avg_weight"),
        from_hundredths(F.col("change_h")).alias("weight_change"),
    )


def weekly_change_pct(entries: DataFrame) -> DataFrame:
    """Each week's change as a percentage of the previous average, 2 places; 0 when undefined."""
    t = weekly_table(entries)
    return t.select(
        "user_id",
        "week_start",
        from_hundredths(F.col("change_h")).alias("weight_change"),
        from_hundredths(F.col("prc_h")).alias("weight_change_prc"),
    )


def net_calories(entries: DataFrame) -> DataFrame:
    """Estimated daily calorie surplus (+) or deficit (-) from each weekly change."""
    t = weekly_table(entries)
    return t.select(
        "user_id",
        "week_start",
        from_hundredths(F.col("change_h")).alias("weight_change"),
        F.col("net_calories").cast("long").alias("net_calories"),
    )


def goal_result(entries: DataFrame, goals: Sequence[str] = GOALS) -> DataFrame:
    """Every week's change scored against each goal: one row per user, week and goal."""
    for g in goals:
        check_goal(g)
    t = weekly_table(entries)
    goal_col = F.explode(F.array(*[F.lit(g) for g in goals])).alias("goal")
    return t.select("user_id", "week_start", "change_h", goal_col).select(
        "user_id",
        "week_start",
        "goal",
        from_hundredths(F.col("change_h")).alias("weight_change"),
        score(F.col("change_h"), F.col("goal")).alias("result"),
    )


def weekly_aggregates(entries: DataFrame, goal: str = DEFAULT_GOAL) -> DataFrame:
    """The full weekly table, oldest week included and scored (no baseline reset)."""
    check_goal(goal)
    t = weekly_table(entries)
    return _public(t, KEY, score(F.col("change_h"), F.lit(goal)))


# ------------------------------------------------------- on the weekly table


def last_n_weeks(weekly: DataFrame, weeks_limit: int | None = 4) -> DataFrame:
    """Keep each user's newest ``weeks_limit + 1`` weeks with data (all when None).

    Adds position, 1 for the newest week. The rank filter is planned as a
    per-partition group limit before the sort finishes.
    """
    check_weeks_limit(weeks_limit)
    ranked = weekly.withColumn("position", F.row_number().over(_newest_first(KEY)))
    if weeks_limit is not None:
        ranked = ranked.where(F.col("position") <= weeks_limit + 1)
    return ranked


def reset_reference_week(weekly: DataFrame) -> DataFrame:
    """Make each user's oldest row the baseline: changes 0, result null, average kept."""
    oldest = F.lead("week_start").over(_newest_first(KEY)).isNull()
    cols = []
    for c in weekly.columns:
        if c in ("weight_change", "weight_change_prc"):
            cols.append(F.when(oldest, F.lit(0.0)).otherwise(F.col(c)).alias(c))
        elif c == "net_calories":
            cols.append(F.when(oldest, F.lit(0).cast("long")).otherwise(F.col(c)).alias(c))
        elif c == "result":
            cols.append(F.when(oldest, F.lit(None).cast("string")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return weekly.select(*cols)


def latest_week(report: DataFrame) -> DataFrame:
    """The newest weekly row of each user, all columns unchanged."""
    others = [c for c in report.columns if c != "user_id"]
    return (
        report.groupBy("user_id")
        .agg(F.max_by(F.struct(*others), F.col("week_start")).alias("_w"))
        .select("user_id", *[F.col("_w")[c].alias(c) for c in others])
    )


# ------------------------------------------------------------------ reports


def mark_baseline(t: DataFrame, limit: Column) -> DataFrame:
    """Keep the newest ``limit + 1`` weeks per key (all when ``limit`` is null) and zero the baseline.

    ``t`` is the output of ``with_changes``; ``limit`` may differ per row
    (one limit per request). The oldest kept week gets ``is_baseline`` and
    zero change figures; every other week keeps its change against the
    previous week with data.
    """
    t = t.where(limit.isNull() | (F.col("rank") <= limit + 1))
    is_baseline = F.col("prev_week").isNull() | (limit.isNotNull() & (F.col("rank") == limit + 1))
    zero = F.lit(0).cast("long")
    return (
        t.withColumn("is_baseline", is_baseline)
        .withColumn("change_h", F.when(F.col("is_baseline"), zero).otherwise(F.col("change_h")))
        .withColumn("prc_h", F.when(F.col("is_baseline"), zero).otherwise(F.col("prc_h")))
        .withColumn("net_calories", F.when(F.col("is_baseline"), zero).otherwise(F.col("net_calories")))
    )


def report_table(entries: DataFrame, keys: Sequence[str] = KEY, weeks_limit: int | None = None) -> DataFrame:
    """Internal weekly report: the newest ``weeks_limit + 1`` weeks per key, baseline flagged.

    Changes are computed against the previous week with data over all weeks
    of the (already date-filtered) entries, then the oldest kept week
    becomes the baseline.
    """
    return mark_baseline(weekly_table(entries, keys), F.lit(weeks_limit).cast("int"))


def report_result(goal: Column) -> Column:
    return F.when(F.col("is_baseline"), F.lit(None).cast("string")).otherwise(score(F.col("change_h"), goal))


def weekly_report(
    entries: DataFrame,
    goal: str = DEFAULT_GOAL,
    date_from: dt.date | str | None = None,
    date_to: dt.date | str | None = None,
    weeks_limit: int | None = 4,
) -> DataFrame:
    """The last ``weeks_limit`` weeks of a date range, scored against ``goal``, after a baseline week.

    Entries are filtered before averaging, so edge weeks are partial. Per user
    the newest ``weeks_limit + 1`` weeks with data are kept, however old; the
    oldest kept week is the baseline (changes 0, result null). Users with no
    entries in range give no rows. Columns: the weekly table plus goal.
    """
    check_goal(goal)
    check_weeks_limit(weeks_limit)
    filtered = filter_date_range(entries, date_from, date_to)
    r = report_table(filtered, KEY, weeks_limit)
    return _public(r, KEY, report_result(F.lit(goal)), [F.lit(goal).alias("goal")])


def weekly_report_by_goal(entries: DataFrame, goals: Sequence[str] = GOALS, date_from: dt.date | str | None = None,
                          date_to: dt.date | str | None = None, weeks_limit: int | None = 4) -> DataFrame:
    """``weekly_report`` scored for each of ``goals``: its weeks are computed once, and each gives a row per goal."""
    for goal in goals:
        check_goal(goal)
    check_weeks_limit(weeks_limit)
    weeks = report_table(filter_date_range(entries, date_from, date_to), KEY, weeks_limit)
    scored = weeks.withColumn("goal", F.explode(F.array(*map(F.lit, goals))))
    return _public(scored, KEY, report_result(F.col("goal")), [F.col("goal")])


def recompute_weekly(stored: DataFrame, users: DataFrame, goal: str = DEFAULT_GOAL) -> DataFrame:
    """The weekly rows of the given users only, from their whole history in ``stored``.

    A new day can change its week's average and, through the previous-week
    offsets, every later week of that user, so a part of the history won't do.
    """
    check_goal(goal)
    return weekly_aggregates(stored.join(users.select("user_id").distinct(), "user_id", "left_semi"), goal)
