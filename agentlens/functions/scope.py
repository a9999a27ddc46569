"""Dashboard scope: an inclusive time range plus optional selections.

A selection of ``None`` means "no filter".  Dashboard pickers send
placeholders instead of nothing; :meth:`Scope.of` normalises them:

* user: NULL, empty, ``Select_User``, ``--`` or ``All`` mean none;
* session: NULL, empty, ``Select_Session``, ``--`` or ``All`` mean none;
* tool and agent: NULL or exactly ``All`` mean none.

Comparison is exact (no trimming, case matters).  A range whose start lies
after its end selects nothing.  A side left as ``None`` is open; a bounded
side never matches a NULL time.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from agentlens.functions.timeutil import to_utc_micros, ts_literal

# Picker placeholders that mean "nothing selected".
USER_PLACEHOLDERS = ("", "Select_User", "--", "All")
SESSION_PLACEHOLDERS = ("", "Select_Session", "--", "All")
TOOL_AGENT_PLACEHOLDERS = ("All",)


def _norm(value: str | None, placeholders: tuple[str, ...]) -> str | None:
    return None if value is None or value in placeholders else value


def norm_column(col: Column, placeholders: tuple[str, ...]) -> Column:
    """Column form of the placeholder rule, for batches of requests."""
    return F.when(col.isNull() | col.isin(*placeholders), F.lit(None).cast("string")).otherwise(col)


@dataclass(frozen=True)
class Scope:
    start: datetime | str | None = None
    end: datetime | str | None = None
    user: str | None = None
    session: str | None = None
    tool: str | None = None
    agent: str | None = None

    @classmethod
    def of(cls, start=None, end=None, user=None, session=None, tool=None, agent=None) -> "Scope":
        return cls(
            start=start,
            end=end,
            user=_norm(user, USER_PLACEHOLDERS),
            session=_norm(session, SESSION_PLACEHOLDERS),
            tool=_norm(tool, TOOL_AGENT_PLACEHOLDERS),
            agent=_norm(agent, TOOL_AGENT_PLACEHOLDERS),
        )

    @property
    def empty_range(self) -> bool:
        lo, hi = to_utc_micros(self.start), to_utc_micros(self.end)
        return lo is not None and hi is not None and lo > hi

    def time(self, col: Column | str) -> Column:
        """Inclusive range test on ``col``."""
        c = F.col(col) if isinstance(col, str) else col
        if self.empty_range:
            return F.lit(False)
        cond = F.lit(True)
        if self.start is not None:
            cond = cond & (c >= ts_literal(self.start))
        if self.end is not None:
            cond = cond & (c <= ts_literal(self.end))
        return cond

    def ids(self, user: str | None = None, session: str | None = None,
            tool: str | None = None, agent: str | None = None) -> Column:
        """Equality tests for the selections, on the named columns."""
        cond = F.lit(True)
        for value, col in ((self.user, user), (self.session, session), (self.tool, tool), (self.agent, agent)):
            if value is not None and col is not None:
                cond = cond & (F.col(col) == F.lit(value))
        return cond

    def where(self, time_col: str | None, user: str | None = None, session: str | None = None,
              tool: str | None = None, agent: str | None = None) -> Column:
        cond = self.ids(user=user, session=session, tool=tool, agent=agent)
        if time_col is not None:
            cond = self.time(time_col) & cond
        return cond

    def only_time(self) -> "Scope":
        return Scope(start=self.start, end=self.end)


ALL = Scope()
