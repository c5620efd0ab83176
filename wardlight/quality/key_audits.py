"""Audits of primary key, foreign key and not-null constraints, which the storage layer does not enforce.

Violations are reported and never abort an audit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.quoting import literals
from wardlight.schema import STAR_TABLES, Table
from wardlight.sources.tables import Source, open_tables


def audit_null_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the nulls in every star schema column and check that required columns have none."""
    tables = open_tables(spark, source)

    def audit_table(table: Table) -> DataFrame:
        non_null_counts = (f"count({column}) AS {column}" for column in table.columns)
        counts_df = tables[table.name].selectExpr(
            "count(*) AS row_count", *non_null_counts
        )
        is_required = f"column_name IN ({literals(table.required_columns)})"
        return counts_df.unpivot("row_count", None, "column_name", "filled").selectExpr(
            f"'{table.name}' AS table_name",
            "column_name",
            "row_count",
            "row_count - filled AS null_count",
            f"{is_required} AS required",
            f"filled = row_count OR NOT {is_required} AS passed",
        )

    return reduce(DataFrame.union, map(audit_table, STAR_TABLES))


def audit_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return the duplicate primary key values in each table."""
    tables = open_tables(spark, source)
    key_dfs = (
        tables[table.name].selectExpr(f"'{table.name}'", f"'{table.key}'", table.key)
        for table in STAR_TABLES
    )
    columns = ["table_name", "key_column", "key_value"]
    counts_df = (
        reduce(DataFrame.union, key_dfs)
        .toDF(*columns)
        .groupBy(*columns)
        .agg(F.expr("count(*) AS occurrences"))
    )
    return counts_df.filter("occurrences > 1")


def audit_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows with null or orphaned foreign keys for each declared relationship.

    Parent and child keys are unioned and grouped instead of joined, so even skewed keys are aggregated map-side.
    A null parent key is added per relationship, so nulls are not orphans and empty tables still get output rows.
    """
    tables = open_tables(spark, source)
    label_columns = ["child_table", "child_column", "parent_table"]
    relationships = [
        (table.name, column, parent.name)
        for table in STAR_TABLES
        for column, parent in table.foreign_keys.items()
    ]
    parents = {
        parent.name: parent
        for table in STAR_TABLES
        for parent in table.foreign_keys.values()
    }

    def select_child_keys(table: Table) -> DataFrame:
        stack_args = [
            f"{index}, {column}"
            for index, (child, column, _) in enumerate(relationships)
            if child == table.name
        ]
        return tables[table.name].selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (link, value)"
        )

    def select_parent_keys(table: Table) -> DataFrame:
        relationship_ids = [
            index
            for index, (*_, parent) in enumerate(relationships)
            if parent == table.name
        ]
        return tables[table.name].selectExpr(
            f"explode(array({literals(relationship_ids)})) AS link",
            f"{table.key} AS value",
        )

    child_keys_df = reduce(
        DataFrame.union,
        (select_child_keys(table) for table in STAR_TABLES if table.foreign_keys),
    )
    parent_keys_df = reduce(DataFrame.union, map(select_parent_keys, parents.values()))
    null_keys_df = spark.range(len(relationships), numPartitions=1).selectExpr(
        "int(id) AS link", "string(NULL) AS value"
    )
    key_counts_df = (
        child_keys_df.selectExpr("*", "false AS known")
        .union(parent_keys_df.union(null_keys_df).selectExpr("*", "true"))
        .groupBy("link", "value")
        .agg(F.expr("count_if(NOT known) AS uses"), F.expr("max(known) AS known"))
    )
    totals_df = key_counts_df.groupBy("link").agg(
        F.expr("sum(uses) AS child_rows"),
        F.expr("sum(IF(value IS NULL, uses, 0)) AS null_rows"),
        F.expr("sum(IF(known, 0, uses)) AS orphan_rows"),
        F.expr("count_if(NOT known) AS orphan_keys"),
    )
    label_exprs = (
        f"array({literals(labels)})[link] AS {name}"
        for name, labels in zip(label_columns, zip(*relationships))
    )
    return totals_df.selectExpr(*label_exprs, "* EXCEPT (link)")
