"""Tests for listing, line numbering and compaction of landing files on disk."""

import gzip

import pytest

from tapedeck import LandingFolder
from tapedeck.plans import repack
from tapedeck.session import create_small_df, using_setting
from tapedeck.sources.archive import ArchivedStage
from tapedeck.sources.folders import Folder
from tapedeck.sources.stage import LINES_SCHEMA, LISTING_SCHEMA, UnreadableFileError
from tapedeck.storage.scratch import store
from tests.builders import (
    HEADER,
    LandingFileWriter,
    make_timestamp,
    make_large_archive,
    make_loans,
    monthly_file_path,
    collect_sorted,
)


@pytest.fixture
def sender(spark, tmp_path):
    return LandingFileWriter(spark, tmp_path / "landing [1] 50%+")


def test_lists_and_reads_paths_with_special_characters(sender):
    paths = [
        "a b/c+d 100%.csv.gz",
        "é/[x]{y}*?.csv",
        "k=v/%2B.txt",
        "top",
        "_a/.b/c/d/_e",
        ".f",
        "sent 10:30.gz",
    ]
    for path in paths:
        sender.send(path, [], header=path)
    sender.send_bytes("empty.gz", b"")
    listing = store(sender.landing.listing())
    assert collect_sorted(listing.rows, "relative_path") == sorted([*paths, "empty.gz"])
    assert collect_sorted(sender.landing.read(listing).whole()) == [
        (path, 1, path, 0) for path in sorted(paths)
    ]


def test_listing_follows_symlinks_and_requires_only_root_to_exist(tmp_path):
    (tmp_path / "north").mkdir()
    (tmp_path / "north/a.csv").write_text("abc")
    (tmp_path / "linked").symlink_to(tmp_path / "north")
    (tmp_path / "dangling").symlink_to(tmp_path / "gone")
    folder = Folder(f"file:{tmp_path}")
    sizes = {path: info.size for path, info in folder.entries("", True)}
    assert sizes == {"north": None, "north/a.csv": 3, "linked": None, "linked/a.csv": 3}
    assert sorted(path for path, _ in folder.entries("", False)) == ["linked", "north"]
    assert list(folder.entries("gone", True)) == []
    with pytest.raises(FileNotFoundError):
        list(Folder(f"file:{tmp_path}/gone").entries("", False))


def test_listing_excludes_only_paths_matching_upload_pattern(spark, sender):
    for path in ("a.csv", "a.csv.part"):
        sender.send(path, [])
    assert collect_sorted(
        LandingFolder(spark, str(sender.folder), r"\.part$").listing(), "relative_path"
    ) == ["a.csv"]


def test_reads_only_selected_files_and_reports_errors_per_file(sender):
    # Synthetic test data: one file is not gzip and one is truncated.
    sender.send_bytes("corrupt.gz", b"not an archive")
    sender.send_bytes("cut.gz", gzip.compress(b"line\n" * 999)[:-9])
    sender.send("wanted", [], header="wanted")
    listing = store(sender.landing.listing())
    selected_files = store(listing.rows.filter("relative_path = 'wanted'"))
    assert collect_sorted(sender.landing.read(selected_files).whole(), "line_text") == [
        "wanted"
    ]

    read_result = sender.landing.read(listing)
    assert collect_sorted(read_result.unreadable, "relative_path") == [
        "corrupt.gz",
        "cut.gz",
    ]
    with pytest.raises(UnreadableFileError, match="corrupt.gz"):
        read_result.whole()


def test_headers_only_read_skips_records(sender):
    sender.send("late.gz", ["", "first", *map(str, range(9000))], header="\n" * 3000)
    sender.send_bytes("blank", b"\n\n")
    headers_df = sender.landing.read(
        store(sender.landing.listing()), headers_only=True
    ).whole()
    assert collect_sorted(headers_df) == [("late.gz", 3003, "first", 0)]


def test_lines_are_numbered_across_file_splits(spark, sender):
    texts = [
        "" if n % 7 == 1 or 2000 < n < 7000 else str(n) * (2000 if n == 99 else 1)
        for n in range(1, 9001)
    ]
    for path in ("plain.csv", "packed.csv.gz"):
        sender.send(path, texts[1:], header=texts[0])
    with using_setting(spark, "spark.sql.files.maxPartitionBytes", 2000):
        lines_df = sender.landing.lines()
    non_empty_lines = [
        (line_number, text) for line_number, text in enumerate(texts, 1) if text
    ]
    assert collect_sorted(
        lines_df.filter("line_text <> ''"),
        "line_number",
        "line_text",
        "file_row_number",
    ) == sorted(
        [(*line, row_number) for row_number, line in enumerate(non_empty_lines)] * 2
    )


def test_handles_line_endings_and_byte_order_mark(sender):
    sender.send_bytes("dos.csv", b"\xef\xbb\xbfa\r\n\r\nb\rc\r\nlast")
    assert collect_sorted(sender.landing.lines(), "line_number", "line_text") == [
        (1, "a"),
        (2, ""),
        (3, "b\rc"),
        (4, "last"),
    ]


def test_withdrawn_file_is_retained_but_not_listed(sender):
    sender.send("north/a.csv", [])
    sender.landing.withdraw("north/a.csv")
    assert sender.landing.listing().count() == 0
    assert len(list((sender.folder / "north").iterdir())) == 1


def make_archive_from_lines(spark, path, lines):
    return ArchivedStage(
        create_small_df(spark, [(path, 0, make_timestamp(1))], LISTING_SCHEMA),
        create_small_df(spark, [(path, *line) for line in lines], LINES_SCHEMA),
    )


def test_restored_file_is_valid_gzip(spark, sender):
    make_archive_from_lines(
        spark, "p/f.gz", [(90_000, "last"), (1, "é"), (2, "")]
    ).restore(str(sender.folder))
    assert (
        gzip.decompress((sender.folder / "p/f.gz").read_bytes()).decode()
        == "é\n\nlast\n"
    )


@pytest.mark.parametrize("path", ["_p/10:30.gz", ".f"])
def test_restored_lines_round_trip(spark, path):
    lines = [(1, "\ufeffmarked"), (2, "tail\r"), (3, "\r"), (4, "")]
    assert (
        collect_sorted(
            make_archive_from_lines(spark, path, lines).restore().lines(),
            "line_number",
            "line_text",
        )
        == lines
    )


@pytest.mark.parametrize(
    ("path", "text", "error"),
    [("../out", "a", "inside the folder"), ("f", "a\nb", "line feed")],
)
def test_restore_rejects_path_traversal_and_embedded_newlines(
    spark, sender, path, text, error
):
    with pytest.raises(Exception, match=error):
        make_archive_from_lines(spark, path, [(1, text)]).restore(str(sender.folder))


def test_restore_limits_arrow_batch_size_and_resets_config(spark, large_batches):
    original_limit = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    assert make_large_archive(spark).restore().listing().count() == 40
    assert large_batches.value == 0
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == original_limit
    )


def test_compaction_splits_only_months_exceeding_max_file_size(
    spark, sender, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(repack, "LINES_PER_BLOCK", 100)
    for pool in range(40):
        sender.send(
            monthly_file_path(1, f"pool{pool}"), make_loans(100, first=100 * pool)
        )
    sender.send(monthly_file_path(2), [*make_loans(3, 2), "malformed"])
    sender.send("undated.csv", make_loans(2))
    sender.send(monthly_file_path(3), make_loans(5), header=HEADER.upper())
    output_dir = tmp_path / "repacked"
    records_df = repack.compact_files(
        sender.landing, warehouse.contract(), str(output_dir), max_file_bytes=12_000
    )

    assert collect_sorted(records_df.groupBy("file_month").count()) == [
        (None, 2),
        ("2025-01", 4000),
        ("2025-02", 3),
    ]
    assert len(list(output_dir.glob("*LOAN_MONTHLY_202501.csv.gz"))) > 1
    assert len(list(output_dir.glob("*LOAN_MONTHLY_202502.csv.gz"))) == 1
    assert set(collect_sorted(records_df, "output_file")) == {
        f"file:{path}" for path in output_dir.iterdir()
    }
    headers_df = LandingFolder(spark, str(output_dir)).lines().filter("line_number = 1")
    assert {
        text.replace('"', "") for text in collect_sorted(headers_df, "line_text")
    } == {HEADER}


def test_compaction_does_not_overwrite_existing_files(sender, warehouse):
    sender.send(monthly_file_path(1), make_loans(1))
    with pytest.raises(FileExistsError):
        repack.compact_files(sender.landing, warehouse.contract(), str(sender.folder))
