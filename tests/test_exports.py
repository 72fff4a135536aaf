"""Export lines read as CSV, header checks and quarantine on lines built here."""

import random

import pytest
from pyspark.sql import functions as F

from flatbed.functions.csvtext import cell_count, ends_in_open_quote, split_cells
from flatbed.plans.ingest import export_records, ingest_multiline_export, ingest_raw_export
from flatbed.sources import exports as X

HEADER = '"Client Key"," Names ",Mail,Address,Account Created At,Transactions,Account Created At,Updated At'


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "file_id bigint, line_no bigint, line string")


def test_cells_and_quotes(spark):
    df = spark.createDataFrame([('1,"a ""b"", c",,x',), ('1,"open',), ('',)], "line string")
    got = df.select(split_cells(F.col("line")).alias("c"), cell_count(F.col("line")).alias("n"),
                    ends_in_open_quote(F.col("line")).alias("o")).collect()
    assert got[0]["c"] == ["1", 'a "b", c', "", "x"] and got[0]["n"] == 4 and not got[0]["o"]
    assert got[1]["o"]
    assert got[2]["n"] == 1


def test_safe_names_follow_position_suffix():
    assert X.safe_column_names(["a", "B", "b", "c"]) == ["a", "B1", "b2", "c"]


def test_ingest_reads_cells_exactly(spark):
    # Made-up export file with a padded name, a doubled quote, an empty cell and a cut-off line.
    rows = [(1, 0, HEADER),
            (1, 1, '7,"  Ann ""A"" ",ann@x,"{\'address\': {}}",2020-01-02 03:04:05,[],2020-01-02 03:04:05,'
                   '2024-05-06 07:08:09'),
            (1, 2, '8,Bo,,"{}",,"[{\'amount\': \'$1\''),
            (0, 0, "client key,mail,names"),
            (0, 1, "9,c@x,Cy")]
    with pytest.raises(X.HeaderMismatch) as stopped:
        export_records(lines_df(spark, rows))
    assert stopped.value.file_ids == [0]
    rows = rows[:-2]
    recs = export_records(lines_df(spark, rows)).orderBy("file_id", "line_no").collect()
    assert len(recs) == 2
    a, b = recs
    assert a.client_key == 7 and a.names == '  Ann "A" ' and a.transactions == "[]"
    assert a.updated_at.replace(tzinfo=None).isoformat() == "2024-05-06T07:08:09"
    assert b.mail is None and b.account_created_at is None
    assert b.transactions == "[{'amount': '$1'" and b.account_created_at6 is None and b.updated_at is None
    bronze = ingest_raw_export(lines_df(spark, rows))
    assert bronze.columns[-1] == "runtime_id" and "account_created_at6" in bronze.columns
    ids = [r.runtime_id for r in bronze.collect()]
    assert len(set(ids)) == len(ids) and all(i.split("_")[0].isdigit() for i in ids)


def test_header_check_and_quarantine(spark):
    rows = [(1, 0, HEADER), (1, 1, "1,2,3,4,5,6,7,8"), (1, 2, '1,2,3,"open'), (1, 3, "1,2"),
            (2, 1, "1,2,3,4,5,6,7,8")]
    df = lines_df(spark, rows)
    checks = {r.file_id: (r.header_cells, r.header_ok) for r in X.header_check(df).collect()}
    assert checks == {1: (8, True), 2: (0, False)}
    bad = {(r.file_id, r.line_no): r.reason for r in X.malformed_lines(df).collect()}
    assert bad == {(1, 2): "open_quote", (1, 3): "cell_count"}


def test_records_over_several_lines(spark, tmp_path):
    # A made-up file with line feeds in quoted cells, read in splits far smaller than some records.
    pick = random.Random(5)
    cells = [pick.choice(["x", "", 'say ""hi""\n', "a,\nb", "\n\n", "[{'amount':\n'$1'}]", "y\r\nz" * 40]) for _ in range(3000)]
    records = [f'{i},"{c}",m{i}@x,,,"{c}",,' for i, c in enumerate(cells)]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "big.csv").write_bytes(("\n".join([HEADER, *records]) + "\n").encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        rows = ingest_multiline_export(spark, str(tmp_path / "in"), str(tmp_path / "bronze")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    first, want = 1, set()
    for i, (c, r) in enumerate(zip(cells, records)):
        text = c.replace('""', '"') or None
        want.add((first, i, text, f"m{i}@x", text))
        first += r.count("\n") + 1
    assert {(r.first_line, r.client_key, r.names, r.mail, r.transactions) for r in rows} == want and len(rows) == 3000


def test_a_missing_closing_quote_is_named(spark):
    rows = [(1, 0, HEADER), (1, 1, "1,ok"), (1, 2, '2,"open')] + [(1, i, "3,x") for i in range(3, 20)]
    with pytest.raises(X.EndlessRecord, match="line 2 of 1"):
        X.join_record_lines(lines_df(spark, rows), max_lines=10)
    assert X.join_record_lines(lines_df(spark, rows)).count() == 3
    assert X.join_record_lines(lines_df(spark, [])).count() == 0
