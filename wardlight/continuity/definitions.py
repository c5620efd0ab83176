"""Canonical definition of PCP continuity, shared by reports, views, SQL functions and streams.

A *standard visit* is an encounter whose visit type has ``is_standard`` set to true. It is *matched* if the
attending provider is the patient's assigned PCP. Visits by patients without a PCP never match, but
still count in the denominator.
"""

from __future__ import annotations

from dataclasses import replace

from wardlight.plans.datasets import Dataset
from wardlight.plans.measures import count, proportion
from wardlight.plans.metric_view import MetricView

DEFAULT_START = "2023-01-01"
DEFAULT_END = "2025-12-31"

IS_PCP_MATCH = "provider_id = assigned_pcp_id AS is_pcp_match"
CONTINUITY_RATIO = proportion("is_pcp_match")
CONTINUITY_PCT = CONTINUITY_RATIO.percent().rounded(1)

ENCOUNTERS_ENRICHED = Dataset(
    "encounters_enriched",
    "Encounters whose patient, visit type, facility and provider are known, and whether the PCP attended.",
    roles=("patient", "visit_type", "facility", "provider"),
    columns=(
        "encounter_id",
        "admit_date",
        "facility_id",
        "facility_name",
        "region",
        "visit_type_id",
        "visit_type_name",
        "is_standard",
        "patient_id",
        "home_facility_id",
        "assigned_pcp_id",
        "provider_id AS attending_provider_id",
        "provider_name AS attending_provider_name",
        IS_PCP_MATCH,
    ),
)

STANDARD_VISITS = Dataset(
    "standard_visits",
    "All standard visits, whoever the patient.",
    roles=("standard_visit_type",),
    columns=("patient_id", "provider_id", "facility_id", "admit_date"),
)

PATIENT_VISITS = Dataset(
    "standard_patient_visits",
    "The standard visits of known patients, and whether the PCP attended.",
    roles=(*STANDARD_VISITS.roles, "patient"),
    columns=(*STANDARD_VISITS.columns, "assigned_pcp_id", IS_PCP_MATCH),
)

PCP_CONTINUITY = MetricView(
    "pcp_continuity_metrics",
    "Governed PCP continuity of standard visits whose patient, facility and provider are known.",
    PATIENT_VISITS,
    known=("facility", "provider"),
    dimensions={
        "facility_name": "facility_name",
        "facility_id": "facility_id",
        "region": "region",
        "encounter_month": "trunc(admit_date, 'month')",
    },
    measures={
        "standard_visits": count(),
        "matched_visits": count("is_pcp_match"),
        "continuity_ratio": CONTINUITY_RATIO,
    },
)

# Same measures, but a matching facility or provider row is only required if the query selects its attributes.
VISIT_CONTINUITY = replace(PCP_CONTINUITY, name="visit_continuity_metrics", known=())
