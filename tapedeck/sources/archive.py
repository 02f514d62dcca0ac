"""Read and restore staged files archived as two tables: a file listing and the files' lines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tapedeck.operators.joins import broadcast_limit
from tapedeck.operators.records import PATH
from tapedeck.sources.landing import LandingFolder
from tapedeck.sources.stage import Reading
from tapedeck.sources.text_files import LINES_PER_BLOCK, pack_blocks, write_files
from tapedeck.storage.scratch import MaterializedData, create_scratch_folder, store


@dataclass(frozen=True)
class ArchivedStage:
    """A stage backed by a listing table and a lines table. Lines from unlisted paths are ignored."""

    files: DataFrame
    lines: DataFrame

    def listing(self) -> DataFrame:
        return self.files

    def read(self, files: MaterializedData, headers_only: bool = False) -> Reading:
        # Filtering out other files' lines avoids parsing them, but is not worth a shuffle.
        if files.byte_count > broadcast_limit(self.lines.sparkSession):
            return Reading(self.lines)
        return Reading(
            self.lines.join(broadcast(files.rows.select(PATH)), PATH, "left_semi")
        )

    def only(self, files: DataFrame) -> "ArchivedStage":
        """Return a copy of this stage restricted to ``files``."""
        selected_files = store(files)
        return ArchivedStage(selected_files.rows, self.read(selected_files).lines)

    def restore(self, root: str | None = None) -> LandingFolder:
        """Write the listed files under ``root``, or to scratch space, gzipped if their paths end in ``.gz``.

        Existing files are not overwritten.
        """
        spark = self.files.sparkSession
        landing = LandingFolder(spark, root or create_scratch_folder(spark, "landing"))
        lines_with_block = self.lines.selectExpr(
            "*", f"line_number DIV {LINES_PER_BLOCK} AS block"
        )
        blocks = pack_blocks(
            lines_with_block,
            [PATH, "block"],
            ["line_number"],
            col(PATH).endswith(".gz"),
        )
        write_files(
            self.files.select(PATH).join(blocks.hint("merge"), PATH, "left"),
            landing.root,
        )
        return landing
