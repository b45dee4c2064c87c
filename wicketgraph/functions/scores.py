"""Scalar scores of a matchup and of a player, as column arithmetic.

The order of floating-point operations is part of each definition:
``(runs / balls) * 100`` and ``runs * 100 / balls`` differ in the last bit for
many integer pairs, so the forms below are kept exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs per ball lost for each dismissal in the dominance score.
DISMISSAL_PENALTY = 8.0
# Divisor of the degree-centrality score.
CENTRALITY_SCALE = 1000.0


def runs_per_ball(runs: Column, balls: Column) -> Column:
    return runs.cast("double") / balls.cast("double")


def dominance_score(runs: Column, balls: Column, dismissals: Column,
                    penalty: float = DISMISSAL_PENALTY) -> Column:
    """``runs / balls - dismissals * penalty``: the penalty is per dismissal, not per ball."""
    return runs_per_ball(runs, balls) - dismissals * F.lit(float(penalty))


def strike_rate(runs: Column, balls: Column) -> Column:
    """Runs per hundred balls, computed as ``(runs / balls) * 100``."""
    return runs_per_ball(runs, balls) * F.lit(100.0)


def degree_centrality(out_degree: Column, in_degree: Column,
                      scale: float = CENTRALITY_SCALE) -> Column:
    """``(out_degree + in_degree) / scale``; the reports call this score ``pagerank``."""
    return (out_degree + in_degree) / F.lit(float(scale))


def match_id(first_date: Column, team_names: Column) -> Column:
    """First date, a hyphen, then the team names joined by hyphens in input order.

    ``concat`` rather than ``concat_ws`` keeps the trailing hyphen when there are
    no teams.
    """
    return F.concat(first_date, F.lit("-"), F.array_join(team_names, "-"))
