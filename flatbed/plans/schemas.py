"""Output contracts of the client, address and transaction tables and their serving rules."""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from flatbed.operators.contracts import TableRules


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


S, TS = StringType(), TimestampType()

CLIENT_SCHEMA = _schema(("runtime_id", S), ("names", S), ("mail", S), ("account_created_at", TS))
ADDRESS_SCHEMA = _schema(("runtime_id", S), ("street", S), ("city", S), ("post_code", S), ("country", S))
TRANSACTION_SCHEMA = _schema(("runtime_id", S), ("client_from", S), ("client_to", S), ("amount", S),
                             ("transaction_date", TS), ("transaction_type", S))
ADDRESS_FIELDS = _schema(("street", S), ("city", S), ("post_code", S), ("country", S))

CLIENT_FIELDS = [f.name for f in CLIENT_SCHEMA.fields]

# Serving-table rules: NOT NULL, UNIQUE, VARCHAR lengths and the link to the client table.
CLIENT_RULES = TableRules(
    name="client", schema=CLIENT_SCHEMA,
    not_null=("runtime_id", "names", "mail", "account_created_at"),
    unique=("runtime_id", "mail"),
    max_length={"runtime_id": 50, "names": 255, "mail": 255},
)
ADDRESS_RULES = TableRules(
    name="address", schema=ADDRESS_SCHEMA,
    not_null=("runtime_id",),
    unique=("runtime_id",),
    max_length={"runtime_id": 50, "street": 255, "city": 100, "country": 100},
    link="runtime_id",
)
TRANSACTION_RULES = TableRules(
    name="transaction", schema=TRANSACTION_SCHEMA,
    not_null=("runtime_id", "amount", "transaction_date"),
    max_length={"runtime_id": 50, "client_from": 50, "client_to": 50, "amount": 10, "transaction_type": 50},
    link="runtime_id",
)

# Database column types for the serving tables (created by a full reload).
CLIENT_DDL = "runtime_id VARCHAR(50), names VARCHAR(255), mail VARCHAR(255)"
ADDRESS_DDL = "runtime_id VARCHAR(50), street VARCHAR(255), city VARCHAR(100), country VARCHAR(100)"
TRANSACTION_DDL = ("runtime_id VARCHAR(50), client_from VARCHAR(50), client_to VARCHAR(50), "
                   "amount VARCHAR(10), transaction_type VARCHAR(50)")
