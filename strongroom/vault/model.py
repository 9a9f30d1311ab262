"""The base class and shared types for hubs, links and satellites, and the model that groups them."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import TYPE_CHECKING, NamedTuple

from pyspark.sql import Column, DataFrame

from strongroom.operators.constraints import LengthLimit

if TYPE_CHECKING:
    from strongroom.vault.hubs import Hub

# Source tables by name. Each row has the load_ts of its run; one batch may contain many runs.
Sources = Mapping[str, DataFrame]

LOAD_TIMESTAMP = "load_timestamp"
RECORD_SOURCE = "record_source"
HASHDIFF = "hashdiff"

MAX_RECORD_SOURCE_LENGTH = 100


class ForeignKey(NamedTuple):
    """A table's reference to a hub. ``role`` is the prefix of its column names."""

    role: str
    hub: "Hub"

    @property
    def hash_column(self) -> str:
        """The name of the stored column that contains the hub's hash key."""
        return f"{self.role}_hash_key"

    @property
    def identity_column(self) -> str:
        """The name of the ``VaultTable.identities`` column that contains the hash input."""
        return f"{self.role}_identity"


class SourceLengthLimit(NamedTuple):
    """A vault column's length limit, applied to the source column that populates it."""

    source: str
    limit: LengthLimit


class ScreeningResult(NamedTuple):
    """A batch's valid rows for a table, and the conflicting versions rejected in their favor."""

    rows: DataFrame
    outranked: DataFrame | None = None


class VaultTable(ABC):
    """A table definition: how its rows are derived from the sources, and its constraints."""

    @property
    @abstractmethod
    def name(self) -> str:
        """The table's name in the vault layer."""

    @property
    @abstractmethod
    def hash_column(self) -> str:
        """The name of the table's hash key column or, for a satellite, that of its hub."""

    @property
    @abstractmethod
    def columns(self) -> tuple[str, ...]:
        """The stored columns, in order."""

    @property
    @abstractmethod
    def source_limits(self) -> tuple[SourceLengthLimit, ...]:
        """The length limits that a source row must satisfy to be loaded into this table."""

    @property
    @abstractmethod
    def mentions_per_row(self) -> Mapping[str, int]:
        """The maximum number of candidate rows that one input row can produce, by source."""

    @property
    def stored_limits(self) -> tuple[LengthLimit, ...]:
        """The length limits on the stored columns."""
        return ()

    @property
    def required_columns(self) -> tuple[str, ...]:
        """The stored columns that must not be null."""
        return self.columns

    @property
    def primary_key(self) -> tuple[str, ...]:
        """The columns that together uniquely identify a stored row."""
        return (self.hash_column,)

    @property
    def unique_columns(self) -> tuple[str, ...]:
        """Additional columns that each have a unique constraint."""
        return ()

    @property
    def novelty_key(self) -> tuple[str, ...]:
        """The columns used to deduplicate incoming rows against stored rows."""
        return (self.hash_column,)

    @property
    def foreign_keys(self) -> tuple[ForeignKey, ...]:
        """The table's references to hubs."""
        return ()

    @property
    def key_feeds(self) -> Mapping[str, tuple[str, ...]]:
        """The columns read from each source if the table stores only keys; otherwise empty."""
        return {}

    @abstractmethod
    def identities(self, sources: Sources) -> DataFrame:
        """Return ``load_ts`` and the unhashed keys of every source occurrence, ignoring length limits."""

    @abstractmethod
    def screened_rows(self, sources: Sources, per_run: bool = False) -> ScreeningResult:
        """Return the batch's valid rows, each with the load timestamp of its first run.

        With ``per_run``, rows are deduplicated within each run rather than across runs.
        The rows contain unhashed values, which are much smaller than their ``stored_values``.
        """

    @abstractmethod
    def unscreened_rows(self, sources: Sources, per_run: bool = False) -> DataFrame:
        """Return the batch's rows without validation, so they may violate the table's constraints."""

    @abstractmethod
    def stored_values(self) -> dict[str, Column]:
        """How each stored column but the record source follows from screened or unscreened rows."""


@dataclass(frozen=True)
class VaultModel:
    """The table definitions of a vault, and the record source that identifies their rows' origin."""

    record_source: str
    tables: tuple[VaultTable, ...]

    def __post_init__(self) -> None:
        if not self.record_source or len(self.record_source) > MAX_RECORD_SOURCE_LENGTH:
            raise ValueError(
                f"a record source has 1 to {MAX_RECORD_SOURCE_LENGTH} characters"
            )
        if len(set(self.names)) < len(self.names):
            raise ValueError(f"table names repeat: {self.names}")

    @property
    def names(self) -> list[str]:
        """The names of the tables."""
        return [table.name for table in self.tables]

    def table(self, name: str) -> VaultTable:
        """Look up a table definition by name."""
        return dict(zip(self.names, self.tables))[name]

    def only(self, *names: str) -> "VaultModel":
        """Return a model with only the named tables, which can be loaded on its own schedule."""
        return replace(self, tables=tuple(self.table(name) for name in names))

    def with_hubs_of(self, table: VaultTable) -> "VaultModel":
        """Return a model with only the given table and the hubs that it references."""
        return self.only(
            *dict.fromkeys(fk.hub.name for fk in table.foreign_keys), table.name
        )
