"""Outcome measures and datasets shared by all reports."""

from __future__ import annotations

from dataclasses import replace

from wardlight.plans.datasets import ENCOUNTERS, Dataset
from wardlight.plans.measures import count, mean, mean_dollars
from wardlight.plans.metric_view import MetricView

# A rate over fewer encounters than this is too noisy to rank by.
MIN_ENCOUNTERS = 200

READMISSION_RATE = mean("readmitted_30d").percent()
COMPLICATION_RATE = mean("complication_flag").percent()
MORTALITY_RATE = mean("mortality_flag").percent()
MEAN_LENGTH_OF_STAY = mean("length_of_stay_days")
MEAN_CHARGES = mean_dollars("total_charges")
MEAN_PAID = mean_dollars("total_paid")

OUTCOMES = MetricView(
    "outcome_metrics",
    "Volume, outcome rates from 0 to 100, stay and cost. Means and rates skip missing values.",
    ENCOUNTERS,
    dimensions={
        "month": "trunc(admit_date, 'month')",
        "admit_year": "year(admit_date)",
    },
    measures={
        "encounters": count(),
        "readmission_rate": READMISSION_RATE,
        "complication_rate": COMPLICATION_RATE,
        "mortality_rate": MORTALITY_RATE,
        "avg_los": MEAN_LENGTH_OF_STAY,
        "avg_charges": MEAN_CHARGES,
        "avg_paid": MEAN_PAID,
        "avg_unpaid_gap": mean_dollars("total_charges - total_paid"),
    },
    filters={
        "inpatient_only": "encounter_type = 'Inpatient'",
        "dated": "admit_date IS NOT NULL",
    },
)

ENCOUNTERS_BASE = Dataset(
    "encounters_base",
    "The dashboard's rows: encounters whose provider, facility and diagnosis are all known.",
    roles=("provider", "facility", "diagnosis"),
    columns=(
        "encounter_id",
        "admit_date",
        "encounter_type",
        "payer_type",
        "length_of_stay_days",
        "total_charges",
        "total_paid",
        "readmitted_30d",
        "mortality_flag",
        "complication_flag",
        "100D * readmitted_30d AS readmit_pct",
        "100D * mortality_flag AS mortality_pct",
        "100D * complication_flag AS complication_pct",
        "provider_name",
        "specialty",
        "facility_name",
        "region",
        "facility_type",
        "clinical_category",
    ),
)

# Restrict the outcome measures to the rows of ENCOUNTERS_BASE to keep all widgets consistent.
DASHBOARD = replace(OUTCOMES, name="dashboard_metrics", known=ENCOUNTERS_BASE.roles)

SCORECARD_MEASURES = {
    "encounters": "encounters",
    "readmit_pct": "readmission_rate",
    "complication_pct": "complication_rate",
    "avg_los": "avg_los",
}
