"""Reports over the bronze change history and its flattened transactions.

Every report is a declarative plan: scans keep only the columns they need, aggregations are
partial (map-side) so hot clients and the clearing party are reduced before any shuffle, and
per-client work on the newest version runs on the parsed list inside the row (higher-order
functions), which needs no second shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatbed.functions import literal as L
from flatbed.functions.amounts import amount_value, trim_space
from flatbed.functions.temporal import parse_loose_timestamp
from flatbed.operators.versions import latest_versions
from flatbed.plans.flatten import (address_columns, address_record, flatten_transactions, spread,
                                   transaction_date_text, transaction_elements)
from flatbed.session import default_cores
from flatbed.sources.parquet import read_table

BRONZE_COLUMNS = ["client_key", "names", "mail", "address", "account_created_at", "transactions",
                  "updated_at", "runtime_id"]

_MICROS_PER_DAY = 86_400_000_000


def bronze(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The bronze table, pruned to ``columns`` and spread over the cores when it is small."""
    return spread(read_table(spark, tables_dir, "client_bronze", columns), default_cores(spark))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def lower_trimmed(c: Column) -> Column:
    """Text without edge white space in simple lower case: one character for each, whatever stands around it."""
    return F.lower(F.translate(trim_space(c), "İΣ", "iσ"))


def type_group(c: Column) -> Column:
    """Transaction type as grouped in reports: edge white space removed, lower-cased."""
    return lower_trimmed(c)


# ---------------------------------------------------------------- newest versions

def latest_client_snapshot(bronze_df: DataFrame) -> DataFrame:
    """Newest version per client_key (greatest updated_at, then runtime_id) with version_count."""
    return latest_versions(bronze_df, "client_key", ["updated_at", "runtime_id"], count_name="version_count")


def list_count(arr: Column) -> Column:
    """Elements of a parsed list; 0 for a list that is NULL (missing or malformed)."""
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr)).cast("bigint")


def client_transaction_summary(bronze_df: DataFrame) -> DataFrame:
    """Per client, over the transaction list of its newest version: count, total, first and last date.

    The newest-version aggregation leaves the rows hash-partitioned by client_key; the list is
    exploded (keeping clients with no element) and summarised by client_key again, which
    reuses that partitioning, so the second aggregation adds no shuffle.
    """
    snap = latest_client_snapshot(bronze_df.select("client_key", "updated_at", "runtime_id", "transactions"))
    el = transaction_elements(snap, ["client_key"], outer=True)
    e = F.col("element")
    return (el.groupBy("client_key")
              .agg(F.count("position").alias("transaction_count"),
                   F.sum(amount_value(e["amount"])).alias("total_amount"),
                   F.min(parse_loose_timestamp(transaction_date_text(e))).alias("first_date"),
                   F.max(parse_loose_timestamp(transaction_date_text(e))).alias("last_date")))


def top_active_clients(summary: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` clients with most transactions, ties to the smaller client_key, ranked 1..k.

    The limit is planned as a per-partition top-k followed by one merge of at most k rows per
    partition, so the ranking window only ever sees ``k`` rows.
    """
    top = summary.select("client_key", "transaction_count").orderBy(
        F.col("transaction_count").desc(), F.col("client_key").asc()).limit(k)
    from pyspark.sql import Window
    w = Window.orderBy(F.col("transaction_count").desc(), F.col("client_key").asc())
    return top.select(F.row_number().over(w).alias("rank"), "client_key", "transaction_count")


def clients_by_country(bronze_df: DataFrame) -> DataFrame:
    """Distinct clients per address country (exact text, NULL its own group) of the newest version."""
    snap = latest_client_snapshot(bronze_df.select("client_key", "updated_at", "runtime_id", "address"))
    return (snap.select("client_key", address_columns(F.col("address"))["country"].alias("country"))
                .groupBy("country").agg(F.count_distinct("client_key").alias("client_count")))


def client_profile(bronze_df: DataFrame) -> DataFrame:
    """Newest version of each client with its address fields, one flat row per client_key."""
    snap = latest_client_snapshot(bronze_df.select("client_key", "names", "mail", "account_created_at",
                                                   "address", "updated_at", "runtime_id"))
    addr = address_columns(F.col("address"))
    return snap.select("client_key", "names", "mail", "account_created_at",
                       *[addr[c].alias(c) for c in ("street", "city", "post_code", "country")], "updated_at")


# ---------------------------------------------------------------- transaction aggregates

def parse_amounts(bronze_df: DataFrame) -> DataFrame:
    """Every transaction element with its amount text and exact decimal value."""
    el = transaction_elements(bronze_df, ["runtime_id"])
    amount = F.col("element")["amount"]
    return el.select("runtime_id", "position", amount.alias("amount"), amount_value(amount).alias("amount_value"))


def daily_transaction_volume(bronze_df: DataFrame) -> DataFrame:
    """Transactions and total amount per UTC calendar day and normalised type.

    Rows without a date fall into a NULL-day group, dropped after aggregating (a filter before
    it would parse each date twice).
    """
    tx = flatten_transactions(bronze_df.select("runtime_id", "transactions"), with_amount_value=True)
    return (tx.groupBy(utc_date(F.col("transaction_date")).alias("day"), type_group(F.col("transaction_type")).alias("type"))
              .agg(F.count(F.lit(1)).alias("transaction_count"), F.sum("amount_value").alias("total_amount"),
                   F.count("transaction_date").alias("_dated"))
              .where(F.col("_dated") > 0).drop("_dated"))


def counterparty_flows(bronze_df: DataFrame) -> DataFrame:
    """Transactions and total amount per ordered (client_from, client_to) pair."""
    tx = flatten_transactions(bronze_df.select("runtime_id", "transactions"), with_amount_value=True)
    # Pairs with a missing party are dropped after aggregating, on aggregate outputs.
    return (tx.groupBy("client_from", "client_to")
              .agg(F.count(F.lit(1)).alias("transaction_count"), F.sum("amount_value").alias("total_amount"),
                   F.count("client_from").alias("_f"), F.count("client_to").alias("_t"))
              .where((F.col("_f") > 0) & (F.col("_t") > 0)).drop("_f", "_t"))


def distinct_transactions(bronze_df: DataFrame) -> DataFrame:
    """Transactions repeated across versions of a client collapsed into one row with a count."""
    tx = flatten_transactions(bronze_df.select("client_key", "transactions"), keep=["client_key"])
    keys = ["client_key", "client_from", "client_to", "amount", "transaction_date", "transaction_type"]
    return tx.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))


# ---------------------------------------------------------------- history and quality

def monthly_client_changes(bronze_df: DataFrame) -> DataFrame:
    """Versions and distinct changed clients per UTC month of updated_at."""
    month = F.trunc(utc_date(F.col("updated_at")), "month")
    return (bronze_df.groupBy(month.alias("month"))
                     .agg(F.count(F.lit(1)).alias("versions"), F.count_distinct("client_key").alias("changed_clients")))


def mail_conflicts(bronze_df: DataFrame) -> DataFrame:
    """Mails (trimmed, lower-cased) used by two or more client keys.

    (mail, client) pairs are made distinct first, so a hot client's many versions collapse
    on the map side before the shuffle.
    """
    pairs = (bronze_df.where(F.col("mail").isNotNull())
                      .select(lower_trimmed(F.col("mail")).alias("mail_norm"), "client_key").distinct())
    return (pairs.groupBy("mail_norm")
                 .agg(F.count(F.lit(1)).alias("client_count"), F.min("client_key").alias("min_client_key"))
                 .where(F.col("client_count") >= 2))


def parse_failure_report(bronze_df: DataFrame) -> DataFrame:
    """NULL, empty, unparseable and good cells of the address and transactions columns."""
    def counts(col: str, parsed: Column) -> list[Column]:
        c = F.col(col)
        bad = c.isNotNull() & (c != "") & parsed.isNull()
        return [F.sum(F.when(cond, 1).otherwise(0)).cast("bigint").alias(f"{col}_{n}") for n, cond in
                (("null", c.isNull()), ("empty", c == ""), ("bad", bad),
                 ("good", c.isNotNull() & (c != "") & parsed.isNotNull()))]
    agg = bronze_df.agg(*counts("address", address_record(F.col("address"))),
                        *counts("transactions", L.parse_literal_list(F.col("transactions"))))
    rows = [F.struct(F.lit(col).alias("column_name"),
                     *[F.col(f"{col}_{n}").alias(f"{n}_cells") for n in ("null", "empty", "bad", "good")])
            for col in ("address", "transactions")]
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# ---------------------------------------------------------------- jobs over a folder of tables

def run_latest_client_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest version of each client in the bronze history."""
    return latest_client_snapshot(read_table(spark, tables_dir, "client_bronze", BRONZE_COLUMNS))


def run_client_transaction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction count, total and date range of each client's newest version."""
    return client_transaction_summary(read_table(spark, tables_dir, "client_bronze",
                                                 ["client_key", "updated_at", "runtime_id", "transactions"]))


def run_top_active_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 clients with most transactions in their newest version."""
    return top_active_clients(run_client_transaction_summary(spark, tables_dir))


def run_clients_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients per address country of their newest version."""
    return clients_by_country(read_table(spark, tables_dir, "client_bronze",
                                         ["client_key", "updated_at", "runtime_id", "address"]))


def run_client_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest client version joined with its address fields."""
    return client_profile(read_table(spark, tables_dir, "client_bronze",
                                     ["client_key", "names", "mail", "account_created_at", "address",
                                      "updated_at", "runtime_id"]))


def run_parse_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction element's amount as an exact decimal."""
    return parse_amounts(bronze(spark, tables_dir, ["runtime_id", "transactions"]))


def run_daily_transaction_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions per UTC day and type."""
    return daily_transaction_volume(bronze(spark, tables_dir, ["runtime_id", "transactions"]))


def run_counterparty_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions per ordered pair of parties."""
    return counterparty_flows(bronze(spark, tables_dir, ["runtime_id", "transactions"]))


def run_distinct_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions repeated across client versions, collapsed."""
    return distinct_transactions(bronze(spark, tables_dir, ["client_key", "transactions"]))


def run_monthly_client_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client versions and changed clients per month."""
    return monthly_client_changes(read_table(spark, tables_dir, "client_bronze", ["client_key", "updated_at"]))


def run_mail_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mail addresses shared by several clients."""
    return mail_conflicts(read_table(spark, tables_dir, "client_bronze", ["client_key", "mail"]))


def run_parse_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL, empty, bad and good nested cells per column."""
    return parse_failure_report(bronze(spark, tables_dir, ["address", "transactions"]))


# ---------------------------------------------------------------- expected-result SQL (DuckDB) for tests

LATEST_CLIENT_SNAPSHOT_SQL = """
SELECT client_key, names, mail, address, account_created_at, transactions, updated_at, runtime_id, version_count
FROM (SELECT *,
             row_number() OVER (PARTITION BY client_key ORDER BY updated_at DESC, runtime_id DESC) AS rn,
             count(*) OVER (PARTITION BY client_key) AS version_count
      FROM client_bronze)
WHERE rn = 1
"""

MONTHLY_CLIENT_CHANGES_SQL = """
SELECT CAST(date_trunc('month', CAST(updated_at AT TIME ZONE 'UTC' AS TIMESTAMP)) AS DATE) AS month,
       count(*) AS versions, count(DISTINCT client_key) AS changed_clients
FROM client_bronze
GROUP BY 1
"""

MAIL_CONFLICTS_SQL = """
SELECT mail_norm, count(*) AS client_count, min(client_key) AS min_client_key
FROM (SELECT DISTINCT lower(regexp_replace(mail, '^\\s+|\\s+$', '', 'g')) AS mail_norm, client_key
      FROM client_bronze WHERE mail IS NOT NULL)
GROUP BY mail_norm
HAVING count(*) >= 2
"""


def element_quality_report(bronze_df: DataFrame) -> DataFrame:
    """Per field of the transaction elements: values missing, present but unreadable, and good.

    amount: missing when the key is absent or None, bad when it is not an amount by the
    amount rules. transaction_date: missing when no date key matches or its value is None,
    bad when it is not a date-time by the date rules (a bare date counts as bad). parties: the
    nested ``tt`` record missing or None, bad when a record lacks 'from' or 'to'. Counting is
    one aggregation over the exploded elements, so every field is judged in one pass.
    """
    from flatbed.plans.flatten import transaction_elements
    e = F.col("element")
    amount = e["amount"]
    date = transaction_date_text(e)
    tt = L.parse_json_record(e["tt"])
    checks = {
        "amount": (amount.isNull(), amount_value(amount).isNull()),
        "transaction_date": (date.isNull(), parse_loose_timestamp(date).isNull()),
        "parties": (tt.isNull(), tt["from"].isNull() | tt["to"].isNull()),
    }
    el = transaction_elements(bronze_df, ["runtime_id"])
    aggs = []
    for name, (missing, bad) in checks.items():
        aggs += [F.sum(F.when(missing, 1).otherwise(0)).cast("bigint").alias(f"{name}|missing"),
                 F.sum(F.when(~missing & bad, 1).otherwise(0)).cast("bigint").alias(f"{name}|bad"),
                 F.sum(F.when(~missing & ~bad, 1).otherwise(0)).cast("bigint").alias(f"{name}|good")]
    rows = [F.struct(F.lit(n).alias("field"), *[F.coalesce(F.col(f"`{n}|{k}`"), F.lit(0)).alias(f"{k}_values")
                                                for k in ("missing", "bad", "good")])
            for n in checks]
    return el.agg(*aggs).select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def run_element_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, unreadable and good values of each transaction element field."""
    return element_quality_report(bronze(spark, tables_dir, ["runtime_id", "transactions"]))


def client_version_history(bronze_df: DataFrame) -> DataFrame:
    """Each client version with the interval it was current: from its updated_at to the next one's.

    Versions of a client are ordered by (updated_at, runtime_id); ``valid_to`` is the next
    version's updated_at, NULL for the newest, which is flagged ``is_current``.
    """
    from flatbed.operators.versions import with_successor
    hist = with_successor(bronze_df.select("client_key", "runtime_id", "updated_at"), "client_key",
                          ["updated_at", "runtime_id"], ["updated_at"])
    return hist.select("client_key", "runtime_id", F.col("updated_at").alias("valid_from"),
                       F.col("next_updated_at").alias("valid_to"),
                       F.col("next_updated_at").isNull().alias("is_current"))


def run_client_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity interval of every client version in the bronze history."""
    return client_version_history(read_table(spark, tables_dir, "client_bronze",
                                             ["client_key", "runtime_id", "updated_at"]))

CLIENT_VERSION_HISTORY_SQL = """
SELECT client_key, runtime_id, updated_at AS valid_from,
       lead(updated_at) OVER w AS valid_to,
       lead(updated_at) OVER w IS NULL AS is_current
FROM client_bronze
WINDOW w AS (PARTITION BY client_key ORDER BY updated_at, runtime_id)
"""
