"""Scalar measures shared by the analyses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Critic scores are on a 0-100 scale, user scores on 0-10.
USER_TO_CRITIC_SCALE = 10


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def signed_gap(user_score: Column | str, metascore: Column | str) -> Column:
    """User score rescaled to 0-100 minus the critic score; positive where users like it more."""
    return _col(user_score) * USER_TO_CRITIC_SCALE - _col(metascore)


def abs_gap(metascore: Column | str, user_score: Column | str) -> Column:
    """Unsigned distance between the critic score and the rescaled user score."""
    return F.abs(_col(metascore) - _col(user_score) * USER_TO_CRITIC_SCALE)


def non_mixed_share(positive: Column | str, negative: Column | str, total: Column | str) -> Column:
    """Share of reviews that are not mixed: (positive + negative) / total, NULL on a zero total."""
    return F.try_divide((_col(positive) + _col(negative)).cast("double"), _col(total))


def utc_hour_start(ts: Column | str) -> Column:
    """First instant of the UTC clock hour holding ``ts``, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))
