"""Parameters of the two main jobs, validated before any Spark work starts."""

import math
from dataclasses import dataclass
from numbers import Integral, Real


def require_number(name: str, value: object, above: float | None = None) -> None:
    """Raise ValueError unless ``value`` is a finite number, greater than ``above`` if that is given."""
    if (
        isinstance(value, bool)
        or not isinstance(value, Real)
        or not math.isfinite(value)
    ):
        raise ValueError(f"{name} must be a finite number, not {value!r}")
    if above is not None and value <= above:
        raise ValueError(f"{name} must be greater than {above}, not {value!r}")


def require_count(name: str, value: object, minimum: int = 1) -> None:
    """Raise ValueError unless ``value`` is an integer of at least ``minimum``."""
    if isinstance(value, bool) or not isinstance(value, Integral) or value < minimum:
        raise ValueError(
            f"{name} must be a whole number of at least {minimum}, not {value!r}"
        )


@dataclass(frozen=True)
class SearchSettings:
    """Parameters of the seeded community search.

    Attributes:
        threshold: An unassigned vertex joins a community if one edge to it exceeds this fraction of its degree.
        max_steps: Maximum number of hill-climbing steps from each seed towards a community centre.
        sigma: Smoothing width; larger values make a vertex's score depend more on its neighbours' scores.
        merge_threshold: Two communities merge if one edge exceeds this fraction of their total edge weight.
    """

    threshold: float = 0.8
    max_steps: int = 1
    sigma: float = 1.0
    merge_threshold: float = 0.5

    def __post_init__(self) -> None:
        require_number("threshold", self.threshold)
        require_count("max_steps", self.max_steps)
        require_number("sigma", self.sigma, above=0)
        require_number("merge_threshold", self.merge_threshold)


@dataclass(frozen=True)
class PredictionSettings:
    """Parameters of temporal link prediction.

    Attributes:
        decay: Decay factor applied to growth in contact for each snapshot of age.
        windows: Number of time windows; the snapshot width is the log's time span divided by this value.
    """

    decay: float = 0.8
    windows: int = 5

    def __post_init__(self) -> None:
        require_number("decay", self.decay)
        require_count("windows", self.windows)
