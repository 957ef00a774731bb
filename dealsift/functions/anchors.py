"""Cluster one company's reports into deals. Reports are matched against a deal's anchor to avoid transitive chaining."""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ReportGroup(NamedTuple):
    """Reports with the same day, stage and level. ``level`` is the log-scaled amount; it and ``stage`` may be None."""

    first_id: int
    day: int
    stage: str | None
    level: int | None
    reports: int


class MatchTolerance(NamedTuple):
    """Thresholds for matching a report group to a deal.

    ``span_days`` is a deal's maximum date span, ``vague_days`` is the maximum number of days between the anchor and
    a report with no amount, and ``levels`` is the maximum difference in log-scaled amount.
    """

    span_days: int
    vague_days: int
    levels: int


@dataclass
class _Deal:
    anchor: ReportGroup
    stage: str | None
    first_day: int
    last_day: int

    def distance(self, group: ReportGroup, tolerance: MatchTolerance) -> tuple | None:
        """Return the group's distance to this deal (lower is better), or None if it cannot match."""
        if self.stage and group.stage and self.stage != group.stage:
            return None
        if (
            max(self.last_day, group.day) - min(self.first_day, group.day)
            > tolerance.span_days
        ):
            return None
        day_gap = max(self.first_day - group.day, group.day - self.last_day, 0)
        level_gap = 0 if group.level is None else abs(group.level - self.anchor.level)
        if level_gap > tolerance.levels or (
            group.level is None
            and abs(group.day - self.anchor.day) > tolerance.vague_days
        ):
            return None
        return (
            self.stage != group.stage and group.stage is not None,
            level_gap,
            day_gap,
            self.anchor.first_id,
        )


def assign_to_anchors(
    groups: Iterable[ReportGroup], tolerance: MatchTolerance
) -> Iterator[tuple[ReportGroup, ReportGroup]]:
    """Yield ``(group, anchor)`` pairs, processing the most complete groups first and breaking ties by earliest day.

    Each group joins the closest matching deal or becomes the anchor of a new one. A deal with no stage inherits
    the stage of the first joining group that has one.
    """
    deals_by_day: dict[int, list[_Deal]] = defaultdict(list)
    for group in sorted(
        groups,
        key=lambda g: (g.level is None, g.stage is None, g.day, -g.reports, g.first_id),
    ):
        days = range(
            group.day - tolerance.span_days, group.day + tolerance.span_days + 1
        )
        candidates = (deal for day in days for deal in deals_by_day.get(day, ()))
        if matches := [
            (distance, deal)
            for deal in candidates
            if (distance := deal.distance(group, tolerance))
        ]:
            _, deal = min(matches, key=lambda entry: entry[0])
            deal.stage = deal.stage or group.stage
            deal.first_day, deal.last_day = min(deal.first_day, group.day), max(
                deal.last_day, group.day
            )
        else:
            deal = _Deal(group, group.stage, group.day, group.day)
            deals_by_day[group.day].append(deal)
        yield group, deal.anchor
