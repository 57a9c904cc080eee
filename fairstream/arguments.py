"""Job parameter validation, run before any Spark work starts."""

from numbers import Integral


def require_int(name: str, value: object, minimum: int = 1) -> int:
    """Validate that ``value`` is an integer of at least ``minimum`` and return it."""
    if isinstance(value, bool) or not isinstance(value, Integral):
        raise TypeError(f"{name} must be an integer, got {value!r}")
    if value < minimum:
        raise ValueError(f"{name} must be at least {minimum}, got {value}")
    return int(value)


def require_fraction(name: str, value: float) -> float:
    """Validate that ``value`` is in (0, 1] and return it as a float."""
    if not 0 < value <= 1:
        raise ValueError(f"{name} must lie in (0, 1], got {value!r}")
    return float(value)
