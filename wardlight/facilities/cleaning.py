"""Cleaning rules and data quality metrics for facility records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.quoting import literals
from wardlight.functions.states import STATE_CODES, state_code
from wardlight.functions.text import (
    collapsed,
    is_blank,
    is_miscased,
    stripped,
    title_cased,
)
from wardlight.operators.groups import fill_nulls_from_group, latest_per_key
from wardlight.schema import DIM_FACILITY
from wardlight.session import materialize
from wardlight.sources.tables import Source, open_tables

FACILITY_COLUMNS = DIM_FACILITY.columns


def clean(records: DataFrame) -> DataFrame:
    """Standardize the six facility columns and drop records with a blank id. Other columns pass through.

    Blank values become empty strings, except a blank region, which becomes null so that it can be filled.
    """
    passthrough_columns = [
        column for column in records.columns if column not in FACILITY_COLUMNS
    ]
    normalized = records.filter(f"NOT {is_blank('facility_id')}").selectExpr(
        *passthrough_columns,
        *(
            f"{_normalize_whitespace(column)} AS {column}"
            for column in FACILITY_COLUMNS
        ),
    )
    rules = {
        "facility_type": title_cased("facility_type"),
        "state": state_code("state"),
        "region": "nullif(region, '')",
    }
    return normalized.selectExpr(
        *passthrough_columns,
        *(f"{rules.get(column, column)} AS {column}" for column in FACILITY_COLUMNS),
    )


def conform(
    cleaned: DataFrame, order_by: str, siblings: Sequence[str] = ("city",)
) -> DataFrame:
    """Keep the latest record per facility, and fill null regions with the first non-null region in their group.

    Groups are defined by the ``siblings`` columns and include superseded records.
    """
    latest = latest_per_key(cleaned, "facility_id", order_by)
    return fill_nulls_from_group(
        latest, "region", siblings, cleaned, f"min_by(region, {order_by})"
    )


def conform_by_max_region(cleaned: DataFrame, order_by: str) -> DataFrame:
    """Keep the latest record per facility, and fill null regions with the city's maximum after deduplication."""
    latest = materialize(latest_per_key(cleaned, "facility_id", order_by))
    return fill_nulls_from_group(latest, "region", ["city"], latest, "max(region)")


def facility_silver_records(spark: SparkSession, source: Source) -> DataFrame:
    """Clean all raw facility records that have an id, retaining duplicates for review."""
    return clean(open_tables(spark, source)["facilities_raw"])


def facility_extract_defects(spark: SparkSession, source: Source) -> DataFrame:
    """Count the records in the raw extract by defect type.

    Records without an id count only as ``blank_id``. A region is unfillable if no record in the same city has one.
    """
    checks = {
        "untidy_name": f"facility_name != {_normalize_whitespace('facility_name')}",
        "state_not_code": f"(state IN ({literals(STATE_CODES.values())})) IS NOT TRUE",
        "type_case": is_miscased("facility_type"),
        "blank_region": is_blank("region"),
    }
    records = open_tables(spark, source)["facilities_raw"]
    id_counts = records.groupBy(
        F.expr(f"{_normalize_whitespace('facility_id')} AS id")
    ).agg(F.expr("count(*) AS size"))
    city_counts = (
        records.filter(f"NOT {is_blank('facility_id')}")
        .groupBy(F.expr(_normalize_whitespace("city")))
        .agg(
            F.expr("count(*) AS size"),
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in checks.items()
            ),
        )
    )
    id_defects = _aggregate_defects(
        id_counts,
        blank_id="IF(id = '', size, 0)",
        superseded="IF(id = '', 0, size - 1)",
    )
    attribute_defects = _aggregate_defects(
        city_counts,
        **{name: name for name in checks},
        unfillable_region="IF(blank_region = size, size, 0)",
    )
    return id_defects.union(attribute_defects)


def _normalize_whitespace(column: str) -> str:
    """Build SQL to normalize whitespace. Ids and states are only trimmed, as their inner whitespace is significant."""
    return stripped(column) if column in ("facility_id", "state") else collapsed(column)


def _aggregate_defects(group_counts: DataFrame, **defect_exprs: str) -> DataFrame:
    totals = group_counts.selectExpr(
        *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in defect_exprs.items())
    )
    return totals.unpivot([], list(defect_exprs), "defect", "records")
