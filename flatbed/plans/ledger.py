"""Statements over time: account balances, and addresses as they were known at each transaction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatbed.functions.amounts import AMOUNT_TYPE, amount_value
from flatbed.operators.running import with_running
from flatbed.plans.flatten import address_columns
from flatbed.plans.reports import bronze, distinct_transactions

TRANSACTION_KEYS = ["client_key", "client_from", "client_to", "amount", "transaction_date", "transaction_type"]


def party_ledger(transactions: DataFrame) -> DataFrame:
    """Each party's account statement: its debits and credits, with the balance after each.

    ``transactions`` has one row for every transaction to count. Those without both parties, a date or
    a readable amount are left out. Entries of one party at the same instant share the balance
    after all of them. A busy party's statement is spread over many tasks.
    """
    value = amount_value(F.col("amount"))

    def entry(party: str, other: str, amount: Column) -> Column:
        return F.struct(F.col(party).alias("party"), "transaction_date", F.col(other).alias("other_party"),
                        "transaction_type", amount.cast(AMOUNT_TYPE).alias("entry_amount"))
    entries = (transactions.select(F.inline(F.array(entry("client_from", "client_to", -value), entry("client_to", "client_from", value))))
               .where(F.col("party").isNotNull() & F.col("other_party").isNotNull() & F.col("transaction_date").isNotNull()
                      & F.col("entry_amount").isNotNull()))
    return with_running(entries, "party", ["transaction_date"], sums={"balance": "entry_amount"}, many_keys=True)


def transaction_address_as_of(transactions: DataFrame, versions: DataFrame) -> DataFrame:
    """Each dated transaction with its client's address as known when it took place.

    The valid version is the client's newest one (``updated_at``, then ``runtime_id``) that is not later than the
    transaction; an address that does not parse stays NULL rather than coming from an older version.
    Versions and transactions are put in one time line, along which the newest version so far
    is carried, so no client's rows are joined with each other or gathered in one task.
    """
    address = address_columns(F.col("address"))
    version = F.struct("updated_at", "runtime_id", *[c.alias(n) for n, c in address.items()])
    payload = F.struct(*TRANSACTION_KEYS[1:])
    dated = transactions.where(F.col("transaction_date").isNotNull())
    line = dated.select("client_key", F.col("transaction_date").alias("at"), payload.alias("transaction")).unionByName(
        versions.select("client_key", F.col("updated_at").alias("at"), version.alias("version")), allowMissingColumns=True)
    known = with_running(line, "client_key", ["at"], greatest={"valid": "version"}, many_keys=True).where(F.col("transaction").isNotNull())
    return known.select("client_key", "transaction.*", F.col("valid.updated_at").alias("version_updated_at"),
                        *[f"valid.{n}" for n in address])


def run_party_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every party's account statement over the distinct transactions of the bronze history."""
    return party_ledger(distinct_transactions(bronze(spark, tables_dir, ["client_key", "transactions"])))


def run_transaction_address_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct transactions with the client's address at the time."""
    versions = bronze(spark, tables_dir, ["client_key", "updated_at", "runtime_id", "address", "transactions"])
    return transaction_address_as_of(distinct_transactions(versions), versions)
