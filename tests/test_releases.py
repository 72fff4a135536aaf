"""Tables released together, with loads that stop midway. All rows are made up."""

import pytest
from pyspark.sql import functions as F

from flatbed.plans.release import output_tables, release_output_tables, release_report
from flatbed.sources.releases import read_release, release_tables, releases

BRONZE = "runtime_id string, names string, mail string, address string, account_created_at timestamp, transactions string"


def bronze(spark, n):
    rows = [(f"1_{i}", "Ann", None, "{'street': 'High Road'}", None, "[{'amount': '$1'}, {'amount': '$2'}]" if i else None) for i in range(n)]
    return spark.createDataFrame(rows, BRONZE)


def test_a_stopped_load_changes_nothing(spark, tmp_path):
    root = str(tmp_path / "out")
    assert releases(spark, root) == [] and release_report(spark, root).collect() == []
    with pytest.raises(LookupError):
        read_release(spark, root)
    assert release_output_tables(spark, bronze(spark, 2), root) == 1
    reading = read_release(spark, root)
    assert release_output_tables(spark, bronze(spark, 5), root) == 2

    tables = output_tables(bronze(spark, 9))
    tables["address"] = tables["address"].withColumn("city", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        release_tables(spark, root, tables)
    assert spark.read.parquet(f"{root}/tables/3/client").count() == 9  # written, but never released
    with pytest.raises(LookupError):
        read_release(spark, root, 3)

    assert {n: df.count() for n, df in reading.items()} == {"client": 2, "address": 2, "transaction": 2}
    want = {(1, "client", 2, False), (1, "address", 2, False), (1, "transaction", 2, False),
            (2, "client", 5, True), (2, "address", 5, True), (2, "transaction", 8, True)}
    assert {tuple(r) for r in release_report(spark, root).collect()} == want
    assert release_output_tables(spark, bronze(spark, 0), root) == 4
    assert {n: df.count() for n, df in read_release(spark, root).items()} == {"client": 0, "address": 0, "transaction": 0}
