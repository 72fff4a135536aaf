"""Table contracts: schema checks and the rules a serving database enforces, found with Spark.

The checks return offending rows (or counts) as DataFrames, so a load can be refused before
anything is written instead of failing halfway through a database write.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flatbed.operators.skew import skew_join


class SchemaMismatch(ValueError):
    """Raised by :func:`require_schema`; ``differences`` lists every difference, sorted by column."""

    def __init__(self, differences: list[str]):
        self.differences = differences
        super().__init__("schema does not match the contract: " + "; ".join(differences))


def schema_differences(actual: StructType, expected: StructType) -> list[str]:
    """Missing, extra and retyped columns, sorted by name; empty when the schemas agree.

    Names are case-sensitive; order, nullability and metadata are ignored.
    """
    have, want = ({(f.name, f.dataType.simpleString()) for f in schema.fields} for schema in (actual, expected))
    surplus, lacking = dict(have - want), dict(want - have)

    def describe(name: str) -> str:
        if name in surplus and name in lacking:
            return f"retyped {name}: {surplus[name]} instead of {lacking[name]}"
        return f"missing {name} {lacking[name]}" if name in lacking else f"extra {name} {surplus[name]}"
    return [describe(name) for name in sorted(surplus | lacking)]


def require_schema(df: DataFrame, expected: StructType) -> DataFrame:
    """Pass ``df`` on, columns in contract order, only if its (name, type) set equals ``expected``."""
    diffs = schema_differences(df.schema, expected)
    if diffs:
        raise SchemaMismatch(diffs)
    return df.select(*[f.name for f in expected.fields])


def null_violations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows holding NULL in any of ``cols``, unchanged."""
    cond = None
    for c in cols:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return df.where(cond)


def unique_violations(df: DataFrame, cols: Sequence[str], count_name: str = "row_count") -> DataFrame:
    """Key values held by more than one row, with their row count; keys with a NULL never collide."""
    keyed = df.where(~null_violations_condition(cols))
    return keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def null_violations_condition(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def length_violations(df: DataFrame, limits: Mapping[str, int], key: str = "runtime_id") -> DataFrame:
    """One row per (row, column) whose value has more characters than the column's limit.

    Characters are Unicode code points; NULL is never too long.
    """
    checks = F.array(*[
        F.when(F.char_length(F.col(c)) > n, F.struct(F.lit(c).alias("column_name"),
                                                     F.char_length(F.col(c)).cast("int").alias("length")))
        for c, n in limits.items()
    ])
    return (df.select(key, F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("v"))
              .select(key, "v.column_name", "v.length"))


def orphan_rows(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str | None = None) -> DataFrame:
    """Child rows whose non-NULL link value has no parent row, repeats kept.

    The parent side is reduced to its distinct keys before the anti join.
    """
    parent_col = parent_col or child_col
    keys = parent.select(F.col(parent_col).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    linked = child.where(F.col(child_col).isNotNull())
    return skew_join(linked, keys, child_col, "left_anti", right_on="_parent_key")


def cascade_delete(parent: DataFrame, children: Mapping[str, DataFrame], on: str,
                   condition: Column) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Remove parents meeting ``condition`` and every child row linked to them by ``on``."""
    removed = parent.where(condition).select(on).distinct()
    kept_parent = parent.where(~F.coalesce(condition, F.lit(False)))
    kept_children = {name: df.join(removed, on, "left_anti") for name, df in children.items()}
    return kept_parent, kept_children


@dataclass(frozen=True)
class TableRules:
    """The rules a serving table enforces on load."""

    name: str
    schema: StructType
    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    link: str | None = None  # column that must hold a parent key


def rule_flags(df: DataFrame, rules: TableRules, parent_keys: DataFrame | None = None,
               key: str = "runtime_id") -> DataFrame:
    """``df`` plus ``broken``: ``array<struct<rule, column_name>>`` of every rule each row breaks.

    Uniqueness and links need a shuffle each (a count per value, an outer join with the
    distinct parent keys); the other rules are row-local.
    """
    out = df
    flags: list[Column] = []
    for c in rules.not_null:
        flags.append(F.when(F.col(c).isNull(), _flag("not_null", c)))
    for c, n in rules.max_length.items():
        flags.append(F.when(F.char_length(F.col(c)) > n, _flag("max_length", c)))
    for c in rules.unique:
        cnt = f"_dup_{c}"
        counts = (df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias(cnt))
                    .where(F.col(cnt) > 1))
        out = skew_join(out, counts, c, "left")
        flags.append(F.when(F.col(cnt).isNotNull(), _flag("unique", c)))
    if rules.link is not None and parent_keys is not None:
        keys = parent_keys.select(F.col(key).alias("_linked")).distinct()
        out = out.join(keys, out[rules.link] == keys["_linked"], "left")
        flags.append(F.when(F.col("_linked").isNull(), _flag("client_link", rules.link)))
    broken = F.filter(F.array(*flags), lambda x: x.isNotNull()) if flags else F.array()
    drop = [c for c in out.columns if c.startswith("_dup_") or c == "_linked"]
    return out.withColumn("broken", broken).drop(*drop)


def _flag(rule: str, column: str) -> Column:
    return F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"))


class RuleViolation(RuntimeError):
    """A load was refused; ``broken`` names each broken (rule, column)."""

    def __init__(self, table: str, broken: Iterable[tuple[str, str]]):
        self.broken = sorted(broken)
        super().__init__(f"load into {table} refused, broken rules: "
                         + ", ".join(f"{r}({c})" for r, c in self.broken))
