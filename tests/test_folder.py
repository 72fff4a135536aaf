"""Folders of CSV files, written here with made-up clients."""

import pytest

from flatbed.plans.folder import normalize_csv_folder
from flatbed.plans.ingest import ingest_csv_files
from flatbed.sources.exports import HeaderMismatch, folder_lines

HEADER = "Client Key, Names ,Mail,Address,Account Created At,Transactions,Account Created At,Updated At"
SWAPPED = HEADER.replace(" Names ,Mail", "Mail,Names")
LINES = ["7,Ann,ann@x,\"{'street': 'High Road'}\",,\"[{'amount': '$1'}, {'amount': '$2'}]\",,", "", "8,Bo,,,,\"[{'amount': '$3'}]\",,",
         "8,Bo,,,,\"[{'amount': '$3'}]\",,", "9,Cut,,,,\"[{'amount':"]


def write(folder, files):
    folder.mkdir()
    for name, lines in files.items():
        (folder / name).write_text("".join(x + "\n" for x in lines))
    return str(folder)


def test_large_files_are_numbered_across_splits(spark, tmp_path):
    lines = [f"line {i}" for i in range(5000)]
    path = write(tmp_path / "in", {"a.csv": lines, "b.csv": lines[:3]})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        assert spark.read.text(path).rdd.getNumPartitions() > 8
        got = {(r.file_id, r.line_no, r.line) for r in folder_lines(spark, path).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {("a.csv", i, x) for i, x in enumerate(lines)} | {("b.csv", i, x) for i, x in enumerate(lines[:3])}


@pytest.mark.parametrize("refused", ["a.csv", "m.csv", "z.csv"])
def test_a_refused_file_changes_no_other(spark, tmp_path, refused):
    files = {"b.csv": [HEADER, *LINES], "c.csv": [HEADER], "empty.csv": [], "n.csv": [HEADER.replace("Mail", '"Mail"'), LINES[0]]}
    path = write(tmp_path / "in", files | {refused: [SWAPPED, *LINES]})
    out = [str(tmp_path / x) for x in ("bronze", "address", "transaction")]
    got = {tuple(r) for r in normalize_csv_folder(spark, path, *out).collect()}
    assert got == {("b.csv", "loaded", 5, 4), ("c.csv", "loaded", 0, 0), ("n.csv", "loaded", 1, 2), (refused, "refused", 0, 0)}
    bronze = spark.read.parquet(out[0])
    assert bronze.count() == spark.read.parquet(out[1]).count() == 6 and spark.read.parquet(out[2]).count() == 6
    assert {r.names for r in bronze.collect()} == {"Ann", "Bo", "Cut", None}
    with pytest.raises(HeaderMismatch, match=refused):
        ingest_csv_files(spark, path)
