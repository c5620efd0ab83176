"""Provider readmissions adjusted for diagnosis case mix."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.quoting import literal, literals
from wardlight.operators.joins import is_small, lookup_join
from wardlight.operators.ordering import with_position
from wardlight.plans.measures import total
from wardlight.reports.definitions import OUTCOMES
from wardlight.session import checkpoint, materialize
from wardlight.sources.tables import Source, open_tables

# Large enough for all of ICD-10, which has about 70,000 codes.
MAX_RATE_VECTOR_SIZE = 100_000

_DIAGNOSIS = "primary_icd10_code"
_RATE = "sum(observed) / sum(encounters * factor) AS rate"


def case_mix_adjusted_readmits(
    spark: SparkSession,
    source: Source,
    *,
    iterations: int = 10,
    prior_readmits: float = 10.0,
) -> DataFrame:
    """Return each provider's observed and expected readmissions and their smoothed ratio, ``factor``.

    Readmission probability is modelled as a per-diagnosis rate times a per-provider factor. The two are
    fitted alternately, starting from factors of 1. ``prior_readmits`` is added to each factor's numerator and
    denominator, which shrinks low-volume providers toward 1. A factor above 1 means more readmissions than
    the case mix explains.
    """
    if iterations < 1 or prior_readmits <= 0:
        raise ValueError("iterations and prior_readmits must be positive")
    tables = open_tables(spark, source)
    counts = replace(OUTCOMES, known=("provider", "diagnosis")).query(
        tables,
        ["provider_id", _DIAGNOSIS],
        {"encounters": "encounters", "observed": total("readmitted_30d")},
        ["readmitted_30d IS NOT NULL"],
    )
    prior = literal(float(prior_readmits))
    factor_expr = f"(observed + {prior}) / (expected + {prior}) AS factor"
    diagnoses = tables["dim_diagnosis"].selectExpr(f"icd10_code AS {_DIAGNOSIS}")
    if is_small(diagnoses) and (size := diagnoses.count()) <= MAX_RATE_VECTOR_SIZE:
        providers = _fit_with_rate_vector(
            counts,
            with_position(diagnoses, [_DIAGNOSIS]),
            size,
            factor_expr,
            iterations,
        )
    else:
        providers = _fit_with_joins(counts, factor_expr, iterations)
    return providers.selectExpr(
        "provider_id", "encounters", "observed", "expected", factor_expr
    )


def _fit_with_rate_vector(
    counts: DataFrame,
    positions: DataFrame,
    size: int,
    factor_expr: str,
    iterations: int,
) -> DataFrame:
    """Fit on one row per provider, holding at most ``size`` diagnoses, with the rates inlined as an array literal.

    Each iteration is a single pass with no join, and shuffles only per-diagnosis sums.
    """
    providers = checkpoint(
        lookup_join(counts, positions, _DIAGNOSIS)
        .groupBy("provider_id")
        .agg(
            *_sum_columns("encounters", "observed"),
            F.expr("collect_list(struct(position, encounters, observed)) AS cells"),
        )
    )
    fitted = providers.selectExpr("*", "double(observed) AS expected")
    for _ in range(iterations):
        weighted = fitted.selectExpr(factor_expr, "cells").selectExpr(
            "factor", "inline(cells)"
        )
        rates = dict(weighted.groupBy("position").agg(F.expr(_RATE)).collect())
        rate_array = f"array({literals(rates.get(position, 0.0) for position in range(size or 1))})"
        expected_expr = f"aggregate(cells, 0D, (so_far, cell) -> so_far + cell.encounters * {rate_array}[cell.position])"
        fitted = providers.selectExpr("*", f"{expected_expr} AS expected")
    return fitted


def _fit_with_joins(counts: DataFrame, factor_expr: str, iterations: int) -> DataFrame:
    """Fit the same model for any number of diagnoses by alternately joining rates and factors to the counts."""
    counts = materialize(counts)
    weighted = counts.selectExpr("*", "1D AS factor")
    for _ in range(iterations):
        with_rates = lookup_join(
            counts,
            weighted.groupBy(_DIAGNOSIS).agg(F.expr(_RATE)),
            _DIAGNOSIS,
            spread_by="provider_id",
        )
        with_expected = with_rates.selectExpr("*", "encounters * rate AS expected")
        fitted = materialize(
            with_expected.groupBy("provider_id").agg(
                *_sum_columns("encounters", "observed", "expected")
            )
        )
        weighted = lookup_join(
            counts, fitted.selectExpr("provider_id", factor_expr), "provider_id"
        )
    return fitted


def _sum_columns(*columns: str) -> list[Column]:
    return [F.expr(f"sum({column}) AS {column}") for column in columns]
