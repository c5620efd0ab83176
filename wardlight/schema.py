"""Table schema definitions: columns, types, comments and keys.

These definitions drive reads, joins, audits and publishing. Key constraints are informational, not
enforced: a foreign key may be null or orphaned, and the fact table may contain duplicate rows.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

ENCOUNTER_TYPES = ("Inpatient", "Outpatient", "Emergency")
PAYER_TYPES = ("Commercial", "Medicare", "Medicaid", "Self-Pay")
NO_PROCEDURE = "NONE"
KNEE_REPLACEMENT = "27447"


@dataclass(frozen=True)
class Field:
    """A column. ``parent`` is the table a foreign key references; ``labels_row`` marks a near-unique label."""

    name: str
    type: str
    comment: str
    parent: str | None = None
    required: bool = False
    labels_row: bool = False


@dataclass(frozen=True)
class Table:
    """A table definition. The first column is the primary key, and the bucketing column if ``buckets`` is set."""

    name: str
    comment: str
    fields: tuple[Field, ...]
    buckets: int = 0
    compression: str | None = None

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required_columns(self) -> list[str]:
        return [
            field.name
            for field in self.fields
            if field.required or field.name == self.key
        ]

    @property
    def foreign_keys(self) -> dict[str, Table]:
        return {
            field.name: TABLES[field.parent] for field in self.fields if field.parent
        }

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


FACT_ENCOUNTERS = Table(
    "fact_encounters",
    "The center of the star: inpatient stays, outpatient visits and emergency visits, with cost and outcome.",
    (
        Field("encounter_id", "string", "Identifies the encounter."),
        Field("patient_id", "string", "Who was seen.", parent="dim_patient"),
        Field(
            "provider_id",
            "string",
            "Who attended; not always the patient's own PCP.",
            parent="dim_provider",
        ),
        Field(
            "facility_id",
            "string",
            "Where the encounter took place.",
            parent="dim_facility",
        ),
        Field(
            "primary_icd10_code",
            "string",
            "The main diagnosis.",
            parent="dim_diagnosis",
        ),
        Field(
            "primary_procedure_code",
            "string",
            "The main procedure, or NONE.",
            parent="dim_procedure",
        ),
        Field("encounter_type", "string", f"One of {', '.join(ENCOUNTER_TYPES)}."),
        Field("payer_type", "string", f"One of {', '.join(PAYER_TYPES)}."),
        Field(
            "visit_type_id",
            "string",
            "Decides if the visit counts towards continuity.",
            parent="dim_visit_type",
        ),
        Field("admit_date", "date", "First day of the encounter."),
        Field(
            "discharge_date",
            "date",
            "Last day of the encounter; null while the stay is open.",
        ),
        Field(
            "length_of_stay_days",
            "int",
            "Days from admit_date to discharge_date; 0 for outpatients.",
        ),
        Field("patient_age", "int", "Age in years on admission."),
        Field("patient_sex", "string", "Sex as recorded at the encounter."),
        Field("total_charges", "double", "Dollars billed, in whole cents."),
        Field("total_paid", "double", "Dollars received, in whole cents."),
        Field(
            "readmitted_30d",
            "int",
            "Flag (0 or 1): back in hospital within 30 days of discharge.",
        ),
        Field("mortality_flag", "int", "Flag (0 or 1): died during the encounter."),
        Field("complication_flag", "int", "Flag (0 or 1): had a complication."),
        Field(
            "complication_type",
            "string",
            "Which complication; null when there was none.",
        ),
    ),
    # Every merge rewrites the whole table, so the higher compression ratio is worth the cost.
    compression="zstd",
)

DIM_PATIENT = Table(
    "dim_patient",
    "Registered patients, each with a primary care provider (PCP) and a home facility.",
    (
        Field("patient_id", "string", "Identifies the patient."),
        Field(
            "assigned_pcp_id",
            "string",
            "The PCP that continuity is measured against.",
            parent="dim_provider",
        ),
        Field(
            "home_facility_id",
            "string",
            "Where the patient is registered.",
            parent="dim_facility",
        ),
        Field("patient_sex", "string", "Sex as registered."),
    ),
)

DIM_PROVIDER = Table(
    "dim_provider",
    "Clinicians who attend encounters or hold a panel of patients.",
    (
        Field("provider_id", "string", "Identifies the provider."),
        Field(
            "npi", "string", "National Provider Identifier: ten digits, kept as text."
        ),
        Field(
            "provider_name",
            "string",
            "Name shown in reports; different providers may share one.",
            labels_row=True,
        ),
        Field("specialty", "string", "Field of practice."),
        Field(
            "primary_facility_id",
            "string",
            "Where the provider mainly practises.",
            parent="dim_facility",
        ),
        Field(
            "is_pcp",
            "boolean",
            "Whether patients may be assigned to this provider for primary care.",
        ),
    ),
)

DIM_FACILITY = Table(
    "dim_facility",
    "The sites of the care network and where they lie.",
    (
        Field("facility_id", "string", "Identifies the facility."),
        Field(
            "facility_name",
            "string",
            "Name shown in reports; different facilities may share one.",
            labels_row=True,
        ),
        Field("facility_type", "string", "Kind of site, in title case."),
        Field("city", "string", "City of the site."),
        Field("state", "string", "US postal code of the state."),
        Field("region", "string", "Reporting region of the network.", required=True),
    ),
)

DIM_DIAGNOSIS = Table(
    "dim_diagnosis",
    "Diagnoses by ICD-10 code.",
    (
        Field("icd10_code", "string", "Identifies the diagnosis."),
        Field("icd10_description", "string", "The diagnosis in words."),
        Field(
            "clinical_category", "string", "Group of related diagnoses used in reports."
        ),
    ),
)

DIM_PROCEDURE = Table(
    "dim_procedure",
    "Procedures by code, including the row NONE for encounters without one.",
    (
        Field("procedure_code", "string", "Identifies the procedure."),
        Field("procedure_description", "string", "The procedure in words."),
        Field(
            "procedure_category",
            "string",
            "Group of related procedures used in reports.",
        ),
    ),
)

DIM_VISIT_TYPE = Table(
    "dim_visit_type",
    "Kinds of visit, and which of them count towards PCP continuity.",
    (
        Field("visit_type_id", "string", "Identifies the visit type."),
        Field("visit_type_name", "string", "The visit type in words."),
        Field(
            "is_standard",
            "boolean",
            "True if such visits count towards PCP continuity.",
        ),
    ),
)

ENCOUNTER_FEED = Table(
    "encounter_feed",
    "New and corrected encounters. Each change carries the whole encounter and may be delivered repeatedly.",
    (
        Field(
            "change_id",
            "bigint",
            "Identifies the change; of two changes the higher is newer.",
        ),
        Field("changed_at", "timestamp_ntz", "When the source made the change."),
        Field("received_at", "timestamp_ntz", "When the change first arrived."),
        *FACT_ENCOUNTERS.fields,
    ),
)

FACILITIES_RAW = Table(
    "facilities_raw",
    "A full extract of the site directory, split into cells but not cleaned.",
    (
        Field("record_no", "bigint", "Position in the extract."),
        *(
            replace(field, comment="The cell as typed.", required=False)
            for field in DIM_FACILITY.fields
        ),
    ),
)

FACILITY_CSV_LINES = Table(
    "facility_csv_lines",
    "Archive of the site directory's nightly CSV files, line by line.",
    (
        Field(
            "line_id", "bigint", "Position in the order of arrival, across all files."
        ),
        Field("file_name", "string", "The file that held the line."),
        Field("line_no", "bigint", "Position in the file; line 1 is the header."),
        Field("landed_at", "timestamp_ntz", "When the file arrived."),
        Field("line_text", "string", "The line, without its end."),
    ),
)

PCP_REASSIGNMENTS = Table(
    "pcp_reassignments",
    "Changes of patients' PCPs. They may be back-dated, corrected, late or delivered repeatedly.",
    (
        Field(
            "reassignment_id",
            "bigint",
            "Identifies the entry; of two entries the higher was made later.",
        ),
        Field("received_at", "timestamp_ntz", "When the entry first arrived."),
        Field("patient_id", "string", "Whose PCP changes.", parent="dim_patient"),
        Field(
            "new_pcp_id",
            "string",
            "The new PCP; null leaves the patient without one.",
            parent="dim_provider",
        ),
        Field("effective_date", "date", "The first day with the new PCP."),
    ),
)

STAR_TABLES = (
    FACT_ENCOUNTERS,
    DIM_PATIENT,
    DIM_PROVIDER,
    DIM_FACILITY,
    DIM_DIAGNOSIS,
    DIM_PROCEDURE,
    DIM_VISIT_TYPE,
)
TABLES = {
    table.name: table
    for table in (
        *STAR_TABLES,
        ENCOUNTER_FEED,
        FACILITIES_RAW,
        FACILITY_CSV_LINES,
        PCP_REASSIGNMENTS,
    )
}
