"""Business rules and default values for matching and flagging."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Tolerance:
    """A match condition requiring two rows' `column` values to differ by at most `max_gap`.

    `delta` names the absolute difference column, which is rounded before comparison if `places` is set.
    """

    column: str
    delta: str
    max_gap: float
    places: int | None = None


@dataclass(frozen=True)
class MatchRules:
    """Criteria for matching a competitor offer to a listing. All limits are inclusive."""

    dep_window: float = 90
    duration_tolerance: float = 45
    rating_window: float = 0.5
    rating_places: int | None = 2
    min_reviews: float = 50

    def __post_init__(self) -> None:
        for tolerance in self.tolerances:
            if not 0 <= tolerance.max_gap < float("inf"):
                raise ValueError(
                    f"the tolerance on {tolerance.column} must be finite and not negative"
                )

    @property
    def tolerances(self) -> tuple[Tolerance, ...]:
        """The departure time, duration and rating tolerances, in the order they are applied."""
        return (
            Tolerance("dep_min", "dep_delta", self.dep_window),
            Tolerance("duration", "duration_delta", self.duration_tolerance),
            Tolerance("rating", "rating_delta", self.rating_window, self.rating_places),
        )

    def widened(self, factor: float) -> MatchRules:
        """Return a copy with all three tolerances multiplied by `factor`."""
        return replace(
            self,
            dep_window=self.dep_window * factor,
            duration_tolerance=self.duration_tolerance * factor,
            rating_window=self.rating_window * factor,
        )


@dataclass(frozen=True)
class FlagRules:
    """Thresholds for flagging a gap to the peer median and assigning confidence and severity.

    A gap must exceed both `base_pct` percent and `min_gap` rupees. The allowances, in percentage
    points, widen the accepted band for high-load, low-load and top-ranked buses.
    """

    base_pct: float = 15.0
    min_gap: float = 75.0
    high_load: float = 0.80
    low_load: float = 0.30
    load_allowance: float = 10.0
    rank_allowance: float = 5.0
    top_rank_fraction: float = 0.20
    high_confidence_pool: int = 5
    medium_confidence_pool: int = 3
    critical_excess: float = 30.0
    high_excess: float = 15.0
    medium_excess: float = 5.0


@dataclass(frozen=True)
class Settings:
    """Configuration for a pipeline run. `focal` names the operator being priced."""

    focal: str = "Focal"
    match: MatchRules = MatchRules()
    flag: FlagRules = FlagRules()
    brief_size: int = 20
