"""Schema-level checks: column rules, foreign keys and unique keys.

Column rules are one projection per table (each row yields a small array of
broken rules, then explodes), so a table is read once. Foreign keys are one
anti-join per key against the parent's distinct ids. Unique keys are one
aggregation per key. All three return plain DataFrames that union across
tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import text
from marketlens.sources import schemas
from marketlens.sources.schemas import TableSpec

# More than 8 integer digits does not fit the money type decimal(10,2).
MONEY_LIMIT = 100_000_000


def row_key(spec: TableSpec) -> Column:
    """The row's id as text, or its two link columns joined with ','."""
    if spec.key == ("id",):
        return F.col("id").cast("string")
    return F.concat_ws(",", *[F.col(c).cast("string") for c in spec.key])


def broken_rules(spec: TableSpec) -> Column:
    """Array of (column_name, rule) structs the current row breaks."""
    checks = []
    for c in spec.not_null:
        checks.append(F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"),
                                                          F.lit("not_null").alias("rule"))))
    for c, domain in spec.domains.items():
        checks.append(F.when(F.col(c).isNotNull() & ~F.col(c).isin(*domain),
                             F.struct(F.lit(c).alias("column_name"), F.lit("domain").alias("rule"))))
    for c, n in spec.max_length.items():
        checks.append(F.when(F.char_length(F.col(c)) > n,
                             F.struct(F.lit(c).alias("column_name"), F.lit("length").alias("rule"))))
    for c in spec.money:
        checks.append(F.when(F.abs(F.col(c)) >= MONEY_LIMIT,
                             F.struct(F.lit(c).alias("column_name"), F.lit("range").alias("rule"))))
    if not checks:
        return F.array().cast("array<struct<column_name:string,rule:string>>")
    return F.array_compact(F.array(*checks))


def column_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """(table_name, row_key, column_name, rule) per broken rule, copies reported once."""
    return (
        df.select(row_key(spec).alias("row_key"), F.explode(broken_rules(spec)).alias("v"))
        .select(F.lit(spec.name).alias("table_name"), "row_key",
                F.col("v.column_name").alias("column_name"), F.col("v.rule").alias("rule"))
        .distinct()
    )


def check_column_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for spec in schemas.MARKETPLACE:
        if spec.name in tables:
            part = column_violations(tables[spec.name], spec)
            out = part if out is None else out.unionByName(part)
    return out


def with_reasons(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The table with a ``reasons`` array of 'column:rule' texts (empty when clean)."""
    return df.withColumn(
        "reasons",
        F.transform(broken_rules(spec), lambda v: F.concat(v["column_name"], F.lit(":"), v["rule"])),
    )


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-null reference matches no parent id."""
    out = None
    for child, column, parent in schemas.FOREIGN_KEYS:
        if child not in tables or parent not in tables:
            continue
        spec = schemas.ALL[child]
        ids = tables[parent].select(F.col("id").alias("_pid")).distinct()
        refs = tables[child].filter(F.col(column).isNotNull()).select(
            row_key(spec).alias("row_key"), F.col(column).alias("missing_id")
        )
        part = refs.join(ids, F.col("missing_id") == F.col("_pid"), "left_anti").select(
            F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
            "row_key", "missing_id",
        ).distinct()
        out = part if out is None else out.unionByName(part)
    return out


def _unique_keys():
    for spec in schemas.MARKETPLACE:
        if "id" in spec.columns:
            yield spec.name, "id", ("id",)
    yield from schemas.UNIQUE_KEYS


def check_unique_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by two or more rows.

    Text parts are compared ignoring case, Latin accents and trailing
    spaces; a key with a null part never collides. The reported value is the
    lower-cased spelling of the first row seen in scan order.
    """
    out = None
    for table, key_name, cols in _unique_keys():
        if table not in tables:
            continue
        df = tables[table]
        types = dict(df.dtypes)
        parts = [text.fold_key(c) if types[c] == "string" else F.col(c).cast("string") for c in cols]
        shown = [F.lower(F.col(c)) if types[c] == "string" else F.col(c).cast("string") for c in cols]
        present = F.col(cols[0]).isNotNull()
        for c in cols[1:]:
            present = present & F.col(c).isNotNull()
        keyed = df.filter(present).select(
            F.concat_ws("\u0001", *parts).alias("_k"),
            F.concat_ws(",", *shown).alias("_shown"),
            F.monotonically_increasing_id().alias("_seen"),
        )
        part = keyed.groupBy("_k").agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.min_by("_shown", "_seen").alias("key_value"),
        ).filter(F.col("occurrences") > 1).select(
            F.lit(table).alias("table_name"), F.lit(key_name).alias("key_name"),
            "key_value", F.col("occurrences").cast("bigint"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def audit_summary(columns: DataFrame, foreign: DataFrame, unique: DataFrame) -> DataFrame:
    """Violations per (check, table_name, rule) from the three detail reports."""
    c = columns.groupBy("table_name", F.concat("column_name", F.lit(":"), "rule").alias("rule")) \
        .agg(F.count(F.lit(1)).alias("violations")).withColumn("check", F.lit("column"))
    f = foreign.groupBy(F.col("child_table").alias("table_name"), F.col("child_column").alias("rule")) \
        .agg(F.count(F.lit(1)).alias("violations")).withColumn("check", F.lit("foreign_key"))
    u = unique.groupBy("table_name", F.col("key_name").alias("rule")) \
        .agg(F.count(F.lit(1)).alias("violations")).withColumn("check", F.lit("unique"))
    return c.unionByName(f).unionByName(u).select(
        "check", "table_name", "rule", F.col("violations").cast("bigint")
    )
