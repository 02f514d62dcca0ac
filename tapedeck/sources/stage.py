"""The staging area interface that ingestion jobs use to list and read files."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from tapedeck.storage.scratch import MaterializedData

LISTING_SCHEMA = "relative_path string, size_bytes bigint, last_modified timestamp"
LINES_SCHEMA = "relative_path string, line_number bigint, line_text string"


class UnreadableFileError(OSError):
    """A staged file is corrupt, truncated or missing."""


@dataclass(frozen=True)
class Reading:
    """The result of reading a set of staged files.

    Attributes:
        lines: Rows with the columns of ``LINES_SCHEMA``. May be incomplete for unreadable files.
        unreadable: The path and ``error`` of each file that could not be fully read, or None if there were no errors.
    """

    lines: DataFrame
    unreadable: DataFrame | None = None

    def whole(self) -> DataFrame:
        """Return the lines if every file was read successfully.

        Raises:
            UnreadableFileError: For the first unreadable file in path order.
        """
        if self.unreadable is not None:
            raise UnreadableFileError(
                self.unreadable.orderBy("relative_path").first().error
            )
        return self.lines


class Stage(Protocol):
    """A source of staged files, backed by a landing folder or by archived tables."""

    def listing(self) -> DataFrame:
        """Return one ``LISTING_SCHEMA`` row per file."""

    def read(self, files: MaterializedData, headers_only: bool = False) -> Reading:
        """Read the lines, or only the headers, of the given files. May return extra lines when that is cheaper."""
