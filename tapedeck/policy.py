"""Configuration options for ingestion."""

from dataclasses import dataclass
from enum import StrEnum

PROVENANCE_COLUMNS = ("line_number", "separator")


class Memory(StrEnum):
    """The source used to check whether a staged file has already been processed."""

    GOLD = "gold"
    """Gold has rows from the file. A loaded file with none is rediscovered and skipped each time, failing every run."""
    BRONZE = "bronze"
    """Bronze has rows from the file."""
    LEDGER = "ledger"
    """The ledger records the file as loaded."""
    RESULTS = "results"
    """An earlier run validated the file, even if it was rejected. Files from an aborted pool are revalidated."""


class Gate(StrEnum):
    """The schema validation mode: the requirements a file's columns must meet for it to be loaded."""

    STANDARD = "standard"
    """Require the expected names and exact types, in any order. Fields are still loaded by position."""
    WIDENED = "widened"
    """Require the expected names in order. Numbers need only match in scale, and empty columns match any type."""
    SAME_HEADER = "same-header"
    """Require the expected names in order, ignoring types."""
    EVOLVING = "evolving"
    """Require unique names that include the feed's columns. Fields are loaded by name, and extra columns are added."""


class OnError(StrEnum):
    """How to handle a malformed record when loading into bronze."""

    SKIP_RECORD = "skip-record"
    SKIP_FILE = "skip-file"
    STOP_POOL = "stop-pool"


@dataclass(frozen=True)
class LoadPolicy:
    """Settings for an ingestion run.

    Attributes:
        separators: Candidates for detecting each file's separator, instead of using the feed's default.
        provenance: Extra lineage columns to store with each bronze row: ``line_number``, ``separator`` or both.
        force: Load a new file even if the ledger records it as loaded. Needed to reload a file whose rows were purged.
    """

    remember: tuple[Memory, ...] = (Memory.GOLD,)
    gate: Gate = Gate.STANDARD
    on_error: OnError = OnError.SKIP_FILE
    separators: tuple[str, ...] = ()
    provenance: tuple[str, ...] = ()
    force: bool = False

    def __post_init__(self) -> None:
        if unknown_columns := set(self.provenance) - set(PROVENANCE_COLUMNS):
            raise ValueError(f"No such provenance: {sorted(unknown_columns)}")


STANDARD = LoadPolicy()
INCREMENTAL = LoadPolicy(remember=(Memory.LEDGER, Memory.RESULTS))
