"""Weekly scoring: estimated calorie balance and goal results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The goals a user can pick; an unknown goal scores null.
GOALS = ("lose", "gain", "maintain")
DEFAULT_GOAL = "lose"
# Largest absolute weekly change, in kg, that still counts as maintaining weight.
MAINTAIN_TOLERANCE = 0.2


def net_calories_from_change(change_h: Column) -> Column:
    """Daily kcal surplus or deficit for a weekly change given in hundredths of a kg.

    ``change_kg * 500 / 0.45`` equals ``change_h * 100 / 9``; the numerator is
    even, so the quotient is never a tie and rounding is unambiguous.
    """
    return F.rint(change_h.cast("double") * 100 / 9).cast("long")


def goal_result(change_h: Column, goal: Column | str, tolerance: float = MAINTAIN_TOLERANCE) -> Column:
    """``positive`` or ``negative`` for a change (hundredths) under a goal; null for an unknown goal."""
    g = F.lit(goal) if isinstance(goal, str) else goal
    tol_h = F.lit(int(round(tolerance * 100)))
    ok = (
        F.when(g == "lose", change_h < 0)
        .when(g == "gain", change_h > 0)
        .when(g == "maintain", F.abs(change_h) <= tol_h)
    )
    return F.when(ok, F.lit("positive")).when(~ok, F.lit("negative"))
