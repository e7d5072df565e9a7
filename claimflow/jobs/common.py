"""Shared SQL fragments for the DuckDB statements beside the jobs."""

# Lenient number of text: trimmed plain decimal (optional exponent), else NULL.
def sql_double(expr: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match(trim({expr}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST(trim({expr}) AS DOUBLE) END)"
    )


# Lenient integer of text: the integer part of [sign]digits[.fraction], else NULL.
def sql_bigint(expr: str, type_: str = "BIGINT") -> str:
    return f"TRY_CAST(regexp_extract(trim({expr}), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS {type_})"


COLLAPSED_SQL = """
SELECT npi, group_practice_pac_id, line_1_street_address, city, state, zip_code,
  max(last_name) AS last_name, max(first_name) AS first_name, max(middle_name) AS middle_name,
  max(suffix) AS suffix, max(gender) AS gender, max(credential) AS credential,
  max(medical_school_name) AS medical_school_name, max(graduation_year) AS graduation_year,
  max(primary_specialty) AS primary_specialty,
  max(secondary_specialty_1) AS secondary_specialty_1, max(secondary_specialty_2) AS secondary_specialty_2,
  max(secondary_specialty_3) AS secondary_specialty_3, max(secondary_specialty_4) AS secondary_specialty_4,
  max(all_secondary_specialties) AS all_secondary_specialties,
  max(organization_legal_name) AS organization_legal_name,
  max(number_of_group_practice_members) AS number_of_group_practice_members,
  max(line_2_street_address) AS line_2_street_address, max(phone_number) AS phone_number,
  max(hospital_affiliation_ccn_1) AS hospital_affiliation_ccn_1, max(hospital_affiliation_ccn_2) AS hospital_affiliation_ccn_2,
  max(hospital_affiliation_ccn_3) AS hospital_affiliation_ccn_3, max(hospital_affiliation_ccn_4) AS hospital_affiliation_ccn_4,
  max(hospital_affiliation_ccn_5) AS hospital_affiliation_ccn_5,
  max(hospital_affiliation_lbn_1) AS hospital_affiliation_lbn_1, max(hospital_affiliation_lbn_2) AS hospital_affiliation_lbn_2,
  max(hospital_affiliation_lbn_3) AS hospital_affiliation_lbn_3, max(hospital_affiliation_lbn_4) AS hospital_affiliation_lbn_4,
  max(hospital_affiliation_lbn_5) AS hospital_affiliation_lbn_5
FROM provider_enrollments
GROUP BY ALL
"""

def rollup_sql(lines: str = "utilization_lines") -> str:
    """Utilization summed over places of service, from the relation ``lines``."""
    return f"""
SELECT national_provider_identifier AS npi, hcpcs_code,
  max(hcpcs_description) AS hcpcs_description, max(hcpcs_drug_indicator) AS hcpcs_drug_indicator,
  sum({sql_double('number_of_services')}) AS number_of_services,
  sum({sql_double('number_of_medicare_beneficiaries')}) AS number_of_medicare_beneficiaries
FROM {lines}
GROUP BY ALL
"""


def merged_sql(lines: str = "utilization_lines") -> str:
    """Collapsed directory left-joined to the roll-up of ``lines``, defaults filled."""
    return f"""
SELECT p.*,
  coalesce(u.hcpcs_code, 'none') AS hcpcs_code,
  coalesce(u.hcpcs_description, 'none') AS hcpcs_description,
  coalesce(u.hcpcs_drug_indicator, 'none') AS hcpcs_drug_indicator,
  coalesce(u.number_of_services, 0.0) AS number_of_services,
  coalesce(u.number_of_medicare_beneficiaries, 0.0) AS number_of_medicare_beneficiaries
FROM ({COLLAPSED_SQL}) p LEFT JOIN ({rollup_sql(lines)}) u ON p.npi = u.npi
"""


ROLLUP_SQL = rollup_sql()
MERGED_SQL = merged_sql()

# Utilization lines after the correction feed: latest restatement per line wins.
APPLIED_LINES_SQL = """
(WITH w AS (
  SELECT *, upper(trim(change_type)) AS op FROM utilization_updates
  WHERE upper(trim(change_type)) IN ('UPSERT', 'DELETE')
  QUALIFY row_number() OVER (PARTITION BY national_provider_identifier, hcpcs_code, place_of_service
                             ORDER BY reported_at DESC, update_id DESC) = 1),
l AS (SELECT DISTINCT ON (national_provider_identifier, hcpcs_code, place_of_service) * FROM utilization_lines)
SELECT coalesce(l.national_provider_identifier, w.national_provider_identifier) AS national_provider_identifier,
  coalesce(l.place_of_service, w.place_of_service) AS place_of_service,
  coalesce(l.hcpcs_code, w.hcpcs_code) AS hcpcs_code,
  l.hcpcs_description, l.hcpcs_drug_indicator,
  CASE WHEN w.op = 'UPSERT' THEN w.number_of_services ELSE l.number_of_services END AS number_of_services,
  CASE WHEN w.op = 'UPSERT' THEN w.number_of_medicare_beneficiaries ELSE l.number_of_medicare_beneficiaries END
    AS number_of_medicare_beneficiaries
FROM l FULL JOIN w ON l.national_provider_identifier = w.national_provider_identifier
  AND l.hcpcs_code = w.hcpcs_code AND l.place_of_service = w.place_of_service
WHERE w.op IS NULL OR w.op = 'UPSERT')
"""


def summary_sql(numeric_codes: bool = True, lines: str = "utilization_lines", with_score: bool = False) -> str:
    """The summary: merged rows weighted by ceil(services), grouped by 31 columns and the score, if wanted."""
    scores = f"LEFT JOIN (SELECT npi, max({sql_double('final_mips_score')}) AS score FROM quality_scores GROUP BY npi) q USING (npi)"

    def code(c: str) -> str:
        return sql_bigint(c) if numeric_codes else c

    ccn = ", ".join(f"{code(f'hospital_affiliation_ccn_{i}')} AS hospital_affiliation_ccn_{i}" for i in range(1, 6))
    lbn = ", ".join(f"hospital_affiliation_lbn_{i}" for i in range(1, 6))
    return f"""
SELECT {sql_bigint('npi')} AS npi, {sql_bigint('group_practice_pac_id')} AS group_practice_pac_id,
  {code('hcpcs_code')} AS hcpcs_code, medical_school_name,
  {sql_bigint('graduation_year', 'INTEGER')} AS graduation_year, primary_specialty,
  secondary_specialty_1, secondary_specialty_2, secondary_specialty_3, secondary_specialty_4,
  all_secondary_specialties, {'score AS final_mips_score, ' if with_score else ''}{ccn}, {lbn}, organization_legal_name AS private_practice_name,
  {sql_bigint('number_of_group_practice_members', 'INTEGER')} AS number_of_group_practice_members,
  line_1_street_address, line_2_street_address, city, state, substr(zip_code, 1, 5) AS zip_code,
  phone_number, hcpcs_description, hcpcs_drug_indicator,
  CAST(sum(CAST(ceil(number_of_services) AS BIGINT)) AS BIGINT) AS number_procedures
FROM ({merged_sql(lines)}) m {scores if with_score else ''}
WHERE number_of_services > 0 AND NOT isnan(number_of_services) AND NOT isinf(number_of_services)
GROUP BY ALL
"""
