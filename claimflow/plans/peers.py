"""Comparing clinicians with colleagues of their specialty."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.text import percent_of
from claimflow.operators.ranking import value_positions


def peer_comparison(rollup: DataFrame, clinicians: DataFrame) -> DataFrame:
    """How often each clinician performs a code, against all of the same specialty who perform it.

    ``rollup`` has one row per clinician and code, ``clinicians`` one per clinician with
    its specialty.  A very common specialty and code is spread over many tasks:
    medians and positions come from counts per distinct number of services.
    """
    rows = rollup.where("number_of_services is not null").select("npi", "hcpcs_code", F.col("number_of_services").alias("services"))
    rows = rows.join(clinicians.select("npi", "primary_specialty"), "npi")
    peers = ["primary_specialty", "hcpcs_code"]
    known = value_positions(rows, peers, "services").select(*[F.col(c).alias(f"_{c}") for c in [*peers, "services"]], "below", F.col("total").alias("peers"), "median")
    placed = rows.join(known, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*peers, "services"]])
    return placed.select(
        *["npi", "hcpcs_code", "primary_specialty", "services", "peers"],
        F.col("median").alias("peer_median"),
        F.try_divide("services", "median").alias("ratio"),
        percent_of("below", "peers").alias("below_pct"),
    )
