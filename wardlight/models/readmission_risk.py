"""Predict 30-day readmission risk from features available at discharge."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.draws import DeterministicRandom
from wardlight.functions.quoting import literal
from wardlight.operators.filters import as_date
from wardlight.operators.joins import lookup_join
from wardlight.plans.roles import ROLES
from wardlight.session import materialize
from wardlight.sources.tables import Source, open_tables

FOLDS = 5

# Smoothing pseudo-counts, in encounters, that shrink each group's rate toward its parent's rate.
CATEGORY_PRIOR = 50
DIAGNOSIS_PRIOR = 80
PROVIDER_PRIOR = 100

_GROUPS = ("clinical_category", "primary_icd10_code", "provider_id")
_CLINICAL_COLUMNS = (
    "patient_age",
    "length_of_stay_days",
    "encounter_type",
    "mortality_flag",
    "complication_flag",
)
_AGE = "IF(patient_age BETWEEN 0 AND 120, patient_age, 50)"
_CLINICAL_FEATURES = (
    f"{_AGE} / 10",
    f"greatest({_AGE} - 50, 0) / 10",
    "log1p(least(greatest(coalesce(length_of_stay_days, 2), 0), 14))",
    "encounter_type <=> 'Emergency'",
    "encounter_type <=> 'Outpatient'",
    "mortality_flag <=> 1",
    "complication_flag <=> 1",
)


def readmission_risk_model(
    spark: SparkSession, source: Source, *, score_from: str = "2025-01-01"
) -> DataFrame:
    """Train on encounters admitted before ``score_from`` and predict ``risk`` for those admitted on or after it.

    The model is a logistic regression on age, length of stay, encounter type, in-stay outcomes, and historical
    readmission rates by clinical category, diagnosis and provider. This target encoding keeps the model small
    regardless of the number of providers, and unseen values fall back to the parent rate. Labels of scored
    encounters are passed through but never used for training.
    """
    tables = open_tables(spark, source)
    columns = [
        "encounter_id",
        "readmitted_30d",
        "primary_icd10_code",
        "provider_id",
        *_CLINICAL_COLUMNS,
    ]
    fold = f"IF(admit_date < DATE '{as_date(score_from)}', int({DeterministicRandom(0, 'encounter_id').below('fold', FOLDS)}), NULL)"
    deduplicated = (
        tables.fact.filter("admit_date IS NOT NULL")
        .selectExpr(*columns, f"{fold} AS fold")
        .distinct()
    )
    categories = (
        ROLES["diagnosis"]
        .rows(tables)
        .select("primary_icd10_code", "clinical_category")
    )
    encounters = materialize(
        lookup_join(
            deduplicated,
            categories,
            "primary_icd10_code",
            "left",
            keys_from=tables.fact,
        )
    )
    training_set = encounters.filter("fold IS NOT NULL AND readmitted_30d IS NOT NULL")
    scoring_set = encounters.filter("fold IS NULL")

    num_rows, num_readmits = training_set.selectExpr(
        "count(*)", "count_if(readmitted_30d = 1)"
    ).first()
    base_rate = (num_readmits + 0.5) / (num_rows + 1)
    if num_readmits in (0, num_rows):
        return scoring_set.selectExpr(
            "encounter_id", "readmitted_30d", f"{literal(base_rate)} AS risk"
        )

    history = materialize(_history(training_set))
    log_odds = _fit_logistic_regression(
        _with_features(training_set, history, base_rate)
    )
    return _with_features(scoring_set, history, base_rate).selectExpr(
        "encounter_id", "readmitted_30d", f"1 / (1 + exp(-({log_odds}))) AS risk"
    )


def _fit_logistic_regression(examples: DataFrame) -> str:
    """Fit the model and return its log-odds as a SQL expression over ``features``. IRLS needs only a few passes."""
    df = examples.select(
        array_to_vector("features").alias("features"), F.expr("readmitted_30d AS label")
    ).persist()
    try:
        model = GeneralizedLinearRegression(family="binomial", regParam=1e-4).fit(df)
    finally:
        df.unpersist()
    # Task results are summed in nondeterministic order. Round the weights so that scores are exactly reproducible.
    intercept, *weights = (
        literal(round(float(weight), 5))
        for weight in (model.intercept, *model.coefficients)
    )
    return " + ".join(
        [
            intercept,
            *(f"{weight} * features[{index}]" for index, weight in enumerate(weights)),
        ]
    )


def _history(training_set: DataFrame) -> DataFrame:
    """Count encounters and readmissions per group value, as arrays of out-of-fold counts followed by the total.

    Training rows use out-of-fold rates to prevent target leakage.
    """

    def count_out_of_fold(condition: str) -> str:
        return f"array({', '.join(f'count_if(fold != {fold} AND {condition})' for fold in range(FOLDS + 1))})"

    unpivoted = training_set.selectExpr(
        "fold",
        "readmitted_30d",
        f"posexplode(array({', '.join(_GROUPS)})) AS (grp, value)",
    )
    return unpivoted.groupBy("grp", "value").agg(
        F.expr(f"{count_out_of_fold('true')} AS size"),
        F.expr(f"{count_out_of_fold('readmitted_30d = 1')} AS readmits"),
    )


def _with_features(
    encounters: DataFrame, history: DataFrame, base_rate: float
) -> DataFrame:
    df = encounters
    for index, group in enumerate(_GROUPS):
        group_counts = (
            history.filter(f"grp = {index}")
            .drop("grp")
            .toDF(group, f"{group}_size", f"{group}_readmits")
        )
        df = lookup_join(df, group_counts, group, "left", keys_from=encounters)

    def smoothed_rate(group: str, parent_rate: str, prior: int) -> str:
        size, readmits = (
            f"coalesce({group}_{name}[coalesce(fold, {FOLDS})], 0)"
            for name in ("size", "readmits")
        )
        return f"(({readmits} + {prior} * {parent_rate}) / ({size} + {prior}))"

    def logit_diff(rate: str, parent_rate: str) -> str:
        return f"ln({rate} / (1 - {rate})) - ln({parent_rate} / (1 - {parent_rate}))"

    base = literal(base_rate)
    category = smoothed_rate("clinical_category", base, CATEGORY_PRIOR)
    diagnosis = smoothed_rate("primary_icd10_code", category, DIAGNOSIS_PRIOR)
    provider = smoothed_rate("provider_id", base, PROVIDER_PRIOR)
    features = (
        logit_diff(category, base),
        logit_diff(diagnosis, category),
        logit_diff(provider, base),
        *_CLINICAL_FEATURES,
    )
    feature_exprs = ", ".join(f"double({feature})" for feature in features)
    return df.selectExpr(
        "encounter_id", "readmitted_30d", f"array({feature_exprs}) AS features"
    )
