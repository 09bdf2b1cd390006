"""Result types returned by a load run."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from enum import Enum
from typing import NamedTuple

from landfall.errors import SchemaDriftError


class Outcome(Enum):
    WRITTEN = "written"
    IDLE = "idle"
    SKIPPED = "skipped"


class ItemCounts(NamedTuple):
    """Row counts for one item. ``rows_read`` is the sum of loaded, quarantined and skipped rows.

    Skipped rows are blank lines, duplicates, changes superseded within their batch, and rows of an
    item overwritten by a later item. ``item`` is None for a source that is loaded as a whole.
    """

    item: str | None
    rows_read: int = 0
    rows_loaded: int = 0
    rows_quarantined: int = 0
    rows_skipped: int = 0
    rows_bad_date: int = 0


@dataclass(frozen=True)
class LoadResult:
    """The result of a load run. A run is idle if nothing was pending, and skipped if its save mode prevents a write.

    ``refusal`` is the error that stopped a feed configured to load until schema drift. ``resumed_after``
    is the checkpoint that an incremental run started from. ``hidden`` lists the names in the landing
    folder that are ignored because they start with ``_`` or ``.``, excluding known marker files.
    """

    outcome: Outcome
    load_id: str | None = None
    counts: tuple[ItemCounts, ...] = ()
    refusal: SchemaDriftError | None = None
    resumed_after: str | None = None
    hidden: tuple[str, ...] = ()

    @property
    def items(self) -> list[str]:
        return [counts.item for counts in self.counts if counts.item is not None]

    @property
    def rows_loaded(self) -> int:
        return sum(counts.rows_loaded for counts in self.counts)

    @property
    def summary(self) -> str:
        rows_quarantined = sum(counts.rows_quarantined for counts in self.counts)
        return f"{self.outcome.value}, {len(self.items)} items, {self.rows_loaded} rows, {rows_quarantined} quarantined"


def new_load_id() -> str:
    return uuid.uuid4().hex
