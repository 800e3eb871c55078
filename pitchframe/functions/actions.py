"""Match event expressions. Each reads top-level columns, or the ``event`` struct if given."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _get_event_field(event: Column | None, name: str) -> Column:
    return F.col(name) if event is None else event[name]


def is_pass(event: Column | None = None) -> Column:
    """Return whether the event is a pass, even if its outcome is missing."""
    return _get_event_field(event, "action_type") == "pass"


def is_shot(event: Column | None = None) -> Column:
    """Return whether the event is a shot, even if its outcome is missing."""
    return _get_event_field(event, "action_type") == "shot"


def is_carry(event: Column | None = None) -> Column:
    """Return whether the event is a carry (a run with the ball)."""
    return _get_event_field(event, "action_type") == "carry"


def has_outcome(*outcomes: str, event: Column | None = None) -> Column:
    """Return whether the event's outcome is in ``outcomes``. A null outcome gives false."""
    outcome = _get_event_field(event, "outcome")
    return outcome.isNotNull() & outcome.isin(*outcomes)


def is_goal(event: Column | None = None) -> Column:
    """Return whether the event is a goal."""
    return has_outcome("goal", event=event)


def is_wide(event: Column | None = None) -> Column:
    """Return whether the event is a shot that went wide."""
    return has_outcome("wide", event=event)


def is_completed(event: Column | None = None) -> Column:
    """Return whether the event is a completed pass."""
    return has_outcome("completed", event=event)


def is_resolved_pass(event: Column | None = None) -> Column:
    """Return whether the event is a pass with a known outcome (completed or intercepted)."""
    return has_outcome("completed", "intercepted", event=event)


def is_turnover(event: Column | None = None) -> Column:
    """Return whether an opponent won the ball. Wide shots lose possession but do not count."""
    return has_outcome("intercepted", "blocked", event=event)


def ball_owner_after(event: Column | None = None) -> Column:
    """Return the player in possession after the event; null if the ball is loose or out of play."""
    has_receiver = is_completed(event) | is_turnover(event)
    carrier = F.when(is_carry(event), _get_event_field(event, "player_id"))
    return carrier.when(has_receiver, _get_event_field(event, "receiver_id"))
