"""Column lists of the raw inputs and of every stage's output."""

from __future__ import annotations

PROVIDER_KEYS = ["npi", "group_practice_pac_id", "line_1_street_address", "city", "state", "zip_code"]

SECONDARY_SPECIALTIES = [f"secondary_specialty_{i}" for i in range(1, 5)]
HOSPITAL_CCN = [f"hospital_affiliation_ccn_{i}" for i in range(1, 6)]
HOSPITAL_LBN = [f"hospital_affiliation_lbn_{i}" for i in range(1, 6)]

# The 35 columns of the raw clinician directory, in file order.
PROVIDER_COLUMNS = (
    [
        "npi",
        "professional_enrollment_id",
        "last_name",
        "first_name",
        "middle_name",
        "suffix",
        "gender",
        "credential",
        "medical_school_name",
        "graduation_year",
        "primary_specialty",
    ]
    + SECONDARY_SPECIALTIES
    + [
        "all_secondary_specialties",
        "organization_legal_name",
        "group_practice_pac_id",
        "number_of_group_practice_members",
        "line_1_street_address",
        "line_2_street_address",
        "city",
        "state",
        "zip_code",
        "phone_number",
    ]
    + [c for i in range(1, 6) for c in (f"hospital_affiliation_ccn_{i}", f"hospital_affiliation_lbn_{i}")]
)

# Columns reduced by the provider collapse, in output order after the keys.
PROVIDER_ATTRIBUTES = (
    [
        "last_name",
        "first_name",
        "middle_name",
        "suffix",
        "gender",
        "credential",
        "medical_school_name",
        "graduation_year",
        "primary_specialty",
    ]
    + SECONDARY_SPECIALTIES
    + [
        "all_secondary_specialties",
        "organization_legal_name",
        "number_of_group_practice_members",
        "line_2_street_address",
        "phone_number",
    ]
    + HOSPITAL_CCN
    + HOSPITAL_LBN
)

COLLAPSED_COLUMNS = PROVIDER_KEYS + PROVIDER_ATTRIBUTES

# The raw utilization file: one row per clinician, code and place of service.
UTILIZATION_COLUMNS = [
    "national_provider_identifier",
    "place_of_service",
    "hcpcs_code",
    "hcpcs_description",
    "hcpcs_drug_indicator",
    "number_of_services",
    "number_of_medicare_beneficiaries",
]
UTILIZATION_KEY = ["national_provider_identifier", "hcpcs_code", "place_of_service"]

ROLLUP_KEYS = ["npi", "hcpcs_code"]
ROLLUP_ATTRIBUTES = ["hcpcs_description", "hcpcs_drug_indicator"]
ROLLUP_MEASURES = ["number_of_services", "number_of_medicare_beneficiaries"]
ROLLUP_COLUMNS = ROLLUP_KEYS + ROLLUP_ATTRIBUTES + ROLLUP_MEASURES

MERGED_COLUMNS = COLLAPSED_COLUMNS + ["hcpcs_code"] + ROLLUP_ATTRIBUTES + ROLLUP_MEASURES
EVENT_COLUMNS = MERGED_COLUMNS + ["serial_no"]

# Defaults for merged rows whose utilization side is missing or NULL.
MERGE_DEFAULTS = {
    "hcpcs_code": "none",
    "hcpcs_description": "none",
    "hcpcs_drug_indicator": "none",
    "number_of_services": 0.0,
    "number_of_medicare_beneficiaries": 0.0,
}

QUALITY_COLUMNS = [
    "npi",
    "last_name",
    "first_name",
    "final_mips_score",
    "quality_category_score",
    "promoting_interoperability_score",
    "facility_based_scoring",
]

UPDATE_COLUMNS = [
    "update_id",
    "national_provider_identifier",
    "hcpcs_code",
    "place_of_service",
    "change_type",
    "number_of_services",
    "number_of_medicare_beneficiaries",
    "reported_at",
    "received_at",
]

# The 31 grouping columns of the summary, in output order.
SUMMARY_KEYS = (
    ["npi", "group_practice_pac_id", "hcpcs_code", "medical_school_name", "graduation_year", "primary_specialty"]
    + SECONDARY_SPECIALTIES
    + ["all_secondary_specialties"]
    + HOSPITAL_CCN
    + HOSPITAL_LBN
    + [
        "private_practice_name",
        "number_of_group_practice_members",
        "line_1_street_address",
        "line_2_street_address",
        "city",
        "state",
        "zip_code",
        "phone_number",
        "hcpcs_description",
        "hcpcs_drug_indicator",
    ]
)
SUMMARY_COLUMNS = SUMMARY_KEYS + ["number_procedures"]

# Utilization column names as they appear in the raw file and after rename.
RAW_RENAMES = {"national_provider_identifier": "npi"}
PRACTICE_RENAME = {"organization_legal_name": "private_practice_name"}

SUMMARY_TABLE = "denorm_schema.summary"
DRUG_FLAG = "Y"

# Schema of the correction feed, as a stream source needs it declared.
UPDATES_SCHEMA = (
    "update_id bigint, national_provider_identifier string, hcpcs_code string, place_of_service string, "
    "change_type string, number_of_services string, number_of_medicare_beneficiaries string, "
    "reported_at timestamp, received_at timestamp"
)
