"""Lookup tables that can be normalised out of the summary, and per-entity facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.lenient import lenient_bigint, lenient_double, lenient_int
from claimflow.functions.text import percent_of, stripped
from claimflow.operators.ranking import rank_in_large_groups
from claimflow.operators.reshape import weighted_count
from claimflow.plans.schema import DRUG_FLAG, HOSPITAL_CCN, HOSPITAL_LBN

ADDRESS = ["line_1_street_address", "city", "state", "zip_code"]


def address_tuple() -> F.Column:
    """A non-NULL struct of the address columns, so NULL parts still count as a value."""
    return F.struct(*[F.col(c) for c in ADDRESS])


def procedure_dimension(utilization: DataFrame, flag: str = DRUG_FLAG) -> DataFrame:
    """One row per code: description, drug flag, clinicians, lines and services."""
    per_code = utilization.groupBy("hcpcs_code").agg(
        F.max("hcpcs_description").alias("hcpcs_description"),
        F.max("hcpcs_drug_indicator").alias("hcpcs_drug_indicator"),
        F.count_distinct("national_provider_identifier").cast("bigint").alias("clinicians"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum(lenient_double("number_of_services")).alias("services"),
    )
    return per_code.select(
        "hcpcs_code",
        "hcpcs_description",
        "hcpcs_drug_indicator",
        F.coalesce(F.col("hcpcs_drug_indicator") == F.lit(flag), F.lit(False)).alias("is_drug"),
        "clinicians",
        "lines",
        "services",
    )


def clinician_dimension(providers: DataFrame) -> DataFrame:
    """One row per clinician: personal attributes, practices, addresses and states."""
    attrs = ["last_name", "first_name", "gender", "credential", "medical_school_name", "primary_specialty"]
    return providers.groupBy("npi").agg(
        *[F.max(c).alias(c) for c in attrs],
        F.max(lenient_int("graduation_year")).alias("graduation_year"),
        F.count_distinct("group_practice_pac_id").cast("bigint").alias("practices"),
        F.count_distinct(address_tuple()).cast("bigint").alias("addresses"),
        F.count_distinct("state").cast("bigint").alias("states"),
    )


def practice_dimension(collapsed: DataFrame) -> DataFrame:
    """One row per practice: name, declared size, clinicians, addresses, states, main state."""
    rows = collapsed.where(F.col("group_practice_pac_id").isNotNull())
    facts = rows.groupBy("group_practice_pac_id").agg(
        F.max("organization_legal_name").alias("practice_name"),
        F.max(lenient_bigint("number_of_group_practice_members")).alias("declared_members"),
        F.count_distinct("npi").cast("bigint").alias("clinicians"),
        F.count(F.lit(1)).cast("bigint").alias("addresses"),
        F.count_distinct("state").cast("bigint").alias("states"),
    )
    per_state = rows.groupBy("group_practice_pac_id", "state").agg(F.count(F.lit(1)).alias("_n"))
    # Most rows first, ties to the smaller state text.
    main = per_state.groupBy("group_practice_pac_id").agg(
        F.min(F.struct((-F.col("_n")).alias("n"), F.col("state").alias("s"))).getField("s").alias("main_state")
    )
    return facts.join(main, ["group_practice_pac_id"], "left")


def multi_location_clinicians(collapsed: DataFrame) -> DataFrame:
    """Clinicians with more than one collapsed directory row."""
    per = collapsed.groupBy("npi").agg(
        F.count(F.lit(1)).cast("bigint").alias("locations"),
        F.count_distinct("group_practice_pac_id").cast("bigint").alias("practices"),
        F.count_distinct("state").cast("bigint").alias("states"),
    )
    return per.where(F.col("locations") > 1)


def place_of_service_mix(utilization: DataFrame) -> DataFrame:
    """Office and facility services per code and the office share."""
    v = lenient_double("number_of_services")
    place = F.col("place_of_service")
    per = utilization.groupBy("hcpcs_code").agg(
        F.coalesce(F.sum(F.when(place == "O", v)), F.lit(0.0)).alias("office_services"),
        F.coalesce(F.sum(F.when(place == "F", v)), F.lit(0.0)).alias("facility_services"),
    )
    both = F.col("office_services") + F.col("facility_services")
    return per.withColumn("office_pct", F.when(both != 0, percent_of("office_services", both)))


def clinician_workload_rank(clinicians: DataFrame, rollup: DataFrame) -> DataFrame:
    """Clinicians ranked by total services within their primary specialty."""
    totals = rollup.groupBy("npi").agg(F.coalesce(F.sum("number_of_services"), F.lit(0.0)).alias("total_services"))
    labelled = clinicians.where(F.col("primary_specialty").isNotNull()).select("npi", "primary_specialty")
    joined = labelled.join(totals, ["npi"], "inner")
    ranked = rank_in_large_groups(
        joined, "primary_specialty", [F.col("total_services").desc(), F.col("npi").asc()], "rank_in_specialty"
    )
    return ranked.select("npi", "primary_specialty", "total_services", "rank_in_specialty")


def address_overcount_by_code(collapsed: DataFrame, rollup: DataFrame) -> DataFrame:
    """Events per code as stored (once per clinician address) versus once per clinician.

    The stored count repeats a clinician's services at each of its
    addresses, so it equals the clinician's count times its number of
    collapsed rows; no merged or expanded rows are built.
    """
    locations = collapsed.groupBy("npi").agg(F.count(F.lit(1)).alias("_locations"))
    enrolled = rollup.join(locations, ["npi"], "inner").withColumn("_w", weighted_count(F.col("number_of_services")))
    per = enrolled.groupBy("hcpcs_code").agg(
        F.sum(F.col("_w") * F.col("_locations")).cast("bigint").alias("per_address"),
        F.sum("_w").cast("bigint").alias("once"),
    )
    return per.where(F.col("once") != 0).withColumn("overcount", F.col("per_address") - F.col("once"))


def hospital_affiliations(providers: DataFrame) -> DataFrame:
    """Distinct (clinician, hospital id, hospital name) over the five affiliation slots."""
    slots = F.array(
        *[
            F.struct(F.col(ccn).alias("hospital_ccn"), F.col(lbn).alias("hospital_name"))
            for ccn, lbn in zip(HOSPITAL_CCN, HOSPITAL_LBN)
        ]
    )
    rows = providers.select("npi", F.inline(slots))
    return rows.where(F.col("hospital_ccn").isNotNull() | F.col("hospital_name").isNotNull()).distinct()


def secondary_specialty_rows(providers: DataFrame) -> DataFrame:
    """Distinct (clinician, secondary specialty) from the comma-separated list."""
    pieces = providers.where(F.col("all_secondary_specialties").isNotNull()).select(
        "npi", F.explode(F.split("all_secondary_specialties", ",")).alias("_piece")
    )
    trimmed = pieces.select("npi", stripped("_piece").alias("specialty"))
    return trimmed.where(F.col("specialty") != "").distinct()


def practice_size_check(providers: DataFrame) -> DataFrame:
    """Declared member count of each practice against the clinicians listed for it."""
    return (
        providers.where(F.col("group_practice_pac_id").isNotNull())
        .groupBy("group_practice_pac_id")
        .agg(
            F.max("organization_legal_name").alias("practice_name"),
            F.max(lenient_bigint("number_of_group_practice_members")).alias("declared_members"),
            F.count_distinct("npi").cast("bigint").alias("listed_clinicians"),
            F.count_distinct(address_tuple()).cast("bigint").alias("locations"),
        )
    )


def orphan_utilization(utilization: DataFrame, providers: DataFrame) -> DataFrame:
    """Billing clinicians absent from the directory, with what the merge drops."""
    orphans = utilization.join(
        providers.select(F.col("npi").alias("national_provider_identifier")), ["national_provider_identifier"], "left_anti"
    )
    return orphans.groupBy(F.col("national_provider_identifier").alias("npi")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum(lenient_double("number_of_services")).alias("services"),
        F.count_distinct("hcpcs_code").cast("bigint").alias("codes"),
    )
