"""The two pipeline stages.

Stage 1 merges partial duplicates of the clinician directory, rolls
utilization up over places of service, joins the two by clinician and
expands each merged row into one event per service.  Stage 2 attaches the
quality score, counts events per clinician, practice, address and code, and
publishes the summary.

Partitioning: the directory collapse and the utilization roll-up aggregate
partially on the map side before they shuffle, so repeated rows and very
frequent keys shrink before any data moves; the merge join then shuffles
only the aggregated rows by clinician (or broadcasts one side when the
planner's size estimate allows).  The summary can be computed from the
merged rows by weighting each with ``ceil(services)``, which gives the same
counts without materialising one row per service.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.lenient import lenient_bigint, lenient_double, lenient_int
from claimflow.functions.text import quote, zip5
from claimflow.operators.columns import fill_defaults, rename_columns, standardize_columns
from claimflow.operators.joins import BROADCAST_ROW_LIMIT, fits_broadcast, lookup_join
from claimflow.operators.reshape import (
    ROWS_PER_TASK,
    collapse_by_key,
    dedupe_by_key,
    expand_by_count,
    expanded_rows,
    expansion_tasks,
    positive_count,
    rollup_measures,
    weighted_count,
    write_expanded,
)
from claimflow.plans import schema as S


def as_text(df: DataFrame) -> DataFrame:
    """Every column as a nullable string, as the jobs read their source files."""
    return df.select([F.col(quote(c)).cast("string").alias(c) for c in df.columns])


def prepare_providers(raw: DataFrame) -> DataFrame:
    """Standardised names, all text, the directory columns the pipeline uses."""
    df = standardize_columns(raw)
    return as_text(df.select(*[quote(c) for c in S.PROVIDER_COLUMNS]))


def prepare_utilization(raw: DataFrame) -> DataFrame:
    """Standardised names, all text, ``national_provider_identifier`` renamed ``npi``."""
    df = standardize_columns(raw).select(*[quote(c) for c in S.UTILIZATION_COLUMNS])
    return rename_columns(as_text(df), S.RAW_RENAMES)


def collapse_providers(providers: DataFrame) -> DataFrame:
    """One directory row per clinician, practice and address (each column's max)."""
    return collapse_by_key(providers, S.PROVIDER_KEYS, S.PROVIDER_ATTRIBUTES).select(*S.COLLAPSED_COLUMNS)


def rollup_utilization(utilization: DataFrame) -> DataFrame:
    """One utilization row per clinician and code, summed over places of service."""
    return rollup_measures(utilization, S.ROLLUP_KEYS, S.ROLLUP_MEASURES, S.ROLLUP_ATTRIBUTES)


def merge_providers_utilization(collapsed: DataFrame, rollup: DataFrame) -> DataFrame:
    """Left join by clinician, then defaults for rows without utilization.

    A clinician with k addresses and m codes gives k*m rows; utilization of
    clinicians missing from the directory is dropped, and a NULL clinician
    never matches.
    """
    merged = collapsed.join(rollup, ["npi"], "left")
    return fill_defaults(merged.select(*S.MERGED_COLUMNS), S.MERGE_DEFAULTS)


def merged_rows(providers: DataFrame, utilization: DataFrame) -> DataFrame:
    """Stage 1 up to the merge: collapse, roll-up, join and defaults.

    Both aggregations combine partially before their shuffles, so repeated
    rows and a clinician with a very large number of rows are reduced on the
    map side; the join then only sees one row per clinician address and one
    per clinician code.
    """
    return merge_providers_utilization(
        collapse_providers(prepare_providers(providers)), rollup_utilization(prepare_utilization(utilization))
    )


def seed_events(providers: DataFrame, utilization: DataFrame, near: Sequence[str] = ()) -> DataFrame:
    """Stage 1: one event per service performed (``serial_no`` 0..ceil(n)-1).

    Events with equal values of ``near`` are made by as few tasks as their number allows.
    """
    return _expanded(merged_rows(providers, utilization), near).select(*S.EVENT_COLUMNS)


def write_events(providers: DataFrame, utilization: DataFrame, folder: str, replace: bool = False) -> None:
    """Store the events of ``seed_events`` as Parquet files in ``folder``.

    Merged rows come from a join, which leaves them in enough tasks.  Only if a
    row has more events than a task should make are the events dealt to others.
    """
    rollup = rollup_utilization(prepare_utilization(utilization))
    merged = merge_providers_utilization(collapse_providers(prepare_providers(providers)), rollup)
    services = F.col("number_of_services")
    largest = rollup.agg(F.max(weighted_count(services))).first()[0] or 0
    store_expanded(merged, folder, replace, expanded_rows(merged, services) if largest > ROWS_PER_TASK else None)


def store_expanded(merged: DataFrame, folder: str, replace: bool = False, total: int | None = None) -> None:
    """Store the events of merged rows. If their number, ``total``, is given, they are dealt evenly over the tasks."""
    partitions = None if total is None else expansion_tasks(merged, total)
    write_expanded(merged.select(*S.MERGED_COLUMNS), "number_of_services", folder, partitions=partitions, replace=replace)


def _expanded(merged: DataFrame, near: Sequence[str] = ()) -> DataFrame:
    """The events are added up first, because their number sets that of the tasks."""
    tasks = expansion_tasks(merged, expanded_rows(merged, F.col("number_of_services")))
    return expand_by_count(merged, "number_of_services", partitions=tasks, near=near)


def scored_events(providers: DataFrame, utilization: DataFrame, quality: DataFrame) -> DataFrame:
    """The events with their clinician's quality score, as ``enrich_with_quality`` attaches it.

    All events of a merged row have the same score, so it is attached before
    the row is expanded: the join moves merged rows, however many events they have.
    """
    events = _expanded(enrich_with_quality(merged_rows(providers, utilization), quality))
    return events.select(*[S.PRACTICE_RENAME.get(c, c) for c in S.EVENT_COLUMNS], "final_mips_score")


def quality_per_clinician(quality: DataFrame) -> DataFrame:
    """One quality row per clinician (npi and score), as stage 2 attaches it.

    Repeated rows of a clinician are mostly exact copies; when scores
    conflict the highest numeric score wins, so the choice is deterministic.
    """
    q = standardize_columns(quality).select("npi", "final_mips_score")
    return dedupe_by_key(q, ["npi"], prefer=[lenient_double("final_mips_score")])


def enrich_with_quality(events: DataFrame, quality: DataFrame) -> DataFrame:
    """Attach ``final_mips_score`` to every event by clinician; the event count is kept.

    The quality side is reduced to one row per clinician first, so the left
    join can neither drop nor repeat events.  It grows with clinicians, not
    with events, and is broadcast when a count shows it is small enough;
    the events are then never shuffled for the join.
    """
    scored = rename_columns(events, S.PRACTICE_RENAME)
    return lookup_join(scored, quality_per_clinician(quality), ["npi"], "left", broadcast_limit=BROADCAST_ROW_LIMIT)


def summary_projection(df: DataFrame, numeric_codes: bool = True) -> list:
    """The 31 grouping expressions of the summary, with lenient casts and ZIP cut.

    ``numeric_codes=False`` keeps the procedure and hospital codes as text,
    so codes with letters keep their identity (the dashboard form).
    """
    code = lenient_bigint if numeric_codes else (lambda c: F.col(c))
    practice = "private_practice_name" if "private_practice_name" in df.columns else "organization_legal_name"
    exprs = {
        "npi": lenient_bigint("npi"),
        "group_practice_pac_id": lenient_bigint("group_practice_pac_id"),
        "hcpcs_code": code("hcpcs_code"),
        "graduation_year": lenient_int("graduation_year"),
        "private_practice_name": F.col(practice),
        "number_of_group_practice_members": lenient_int("number_of_group_practice_members"),
        "zip_code": zip5("zip_code"),
    }
    for c in S.HOSPITAL_CCN:
        exprs[c] = code(c)
    return [exprs.get(c, F.col(c)).alias(c) for c in S.SUMMARY_KEYS]


def procedure_summary(
    events: DataFrame, numeric_codes: bool = True, with_score: bool = False, count_rows: str | None = None, quality: DataFrame | None = None
) -> DataFrame:
    """Count events per summary group (non-NULL ``number_of_services``).

    ``with_score`` keeps the clinician's quality score, as a number, as one
    more column to group by; it is NULL where no score can be read.
    ``count_rows`` names one more column, which counts all rows of the group.

    Events that are equal in all of these columns are counted first.  Their text
    is then parsed once, and ``quality``, if given, is attached to the counts by
    ``enrich_with_quality``, so that no event is shuffled for the join.
    """
    practice = next(c for c in ("private_practice_name", "organization_legal_name") if c in events.columns)
    equal = [practice if c == "private_practice_name" else c for c in S.SUMMARY_KEYS]
    if with_score and quality is None:
        equal.append("final_mips_score")
    counted = events.groupBy(*equal).agg(F.count("number_of_services").alias("_events"), F.count(F.lit(1)).alias("_rows"))
    if quality is not None:
        counted = enrich_with_quality(counted, quality)
    columns, keys = summary_projection(counted, numeric_codes), list(S.SUMMARY_KEYS)
    if with_score:
        columns.append(lenient_double("final_mips_score").alias("final_mips_score"))
        keys.insert(keys.index("all_secondary_specialties") + 1, "final_mips_score")
    counts = [F.sum("_events").alias("number_procedures")]
    if count_rows:
        counts.append(F.sum("_rows").alias(count_rows))
    return counted.select(*columns, "_events", "_rows").groupBy(*keys).agg(*counts)


def procedure_rows(merged: DataFrame, numeric_codes: bool = True) -> DataFrame:
    """The summary's columns for each merged row that has events, not grouped.

    Sums of ``number_procedures``, distinct counts and maxima over these rows
    equal those over the summary, but need no grouping by its 31 columns, and
    the scans read only the columns that a measure uses.
    """
    services = F.col("number_of_services")
    return merged.where(positive_count(services)).select(
        *summary_projection(merged, numeric_codes), weighted_count(services).alias("number_procedures")
    )


def summary_from_merged(merged: DataFrame, numeric_codes: bool = True) -> DataFrame:
    """The summary computed from merged rows, each weighted by ``ceil(services)``.

    Equal to ``procedure_summary(expand(merged))`` but without one row per
    service: rows with no positive count contribute nothing and groups
    without any such row do not appear.
    """
    rows = procedure_rows(merged, numeric_codes)
    return rows.groupBy(*S.SUMMARY_KEYS).agg(F.sum("number_procedures").cast("bigint").alias("number_procedures"))


def clinician_key(npi: str) -> Column:
    """The clinician's number as text, however it is written; text that isn't a number stands for itself."""
    return F.coalesce(lenient_bigint(npi).cast("string"), F.col(npi))


def procedure_rows_by_clinician(providers: DataFrame, utilization: DataFrame, numeric_codes: bool = True) -> DataFrame:
    """``procedure_rows`` of the raw inputs, and their ``clinician`` (see ``clinician_key``).

    Directory rows meet a list of their clinician's codes, which has at most
    one entry for each code and spelling of the number.  All rows of a clinician
    are then in one task, so grouping them by ``clinician`` and any other
    columns moves none of them.
    """
    services = F.col("number_of_services")
    rollup = rollup_utilization(prepare_utilization(utilization)).where(positive_count(services))
    code = F.struct(F.col("npi").alias("_npi"), *[c for c in S.MERGED_COLUMNS if c in rollup.columns and c != "npi"])
    codes = rollup.groupBy(clinician_key("npi").alias("clinician")).agg(F.collect_list(code).alias("_codes"))
    met = collapse_providers(prepare_providers(providers)).withColumn("clinician", clinician_key("npi")).join(codes, "clinician")
    # As in the merge, the same number in another spelling doesn't match.
    own = F.filter("_codes", lambda one: one["_npi"] == F.col("npi"))
    merged = fill_defaults(met.select("clinician", *S.COLLAPSED_COLUMNS, F.inline(own)), S.MERGE_DEFAULTS)
    return merged.select("clinician", *summary_projection(merged, numeric_codes), weighted_count(services).alias("number_procedures"))


def summary_from_raw(providers: DataFrame, utilization: DataFrame, numeric_codes: bool = True) -> DataFrame:
    """Stage 2's summary straight from the raw inputs, with no event table.

    Equal to ``summary_from_merged``, but the rows are counted where the
    directory met the codes, clinician by clinician.  Only clinicians without
    a readable number can share a group, and are counted together afterwards.
    """
    count = F.sum("number_procedures").cast("bigint").alias("number_procedures")
    each = procedure_rows_by_clinician(providers, utilization, numeric_codes).groupBy("clinician", *S.SUMMARY_KEYS).agg(count)
    unnumbered = each.where(F.col("npi").isNull()).groupBy(*S.SUMMARY_KEYS).agg(count)
    return each.where(F.col("npi").isNotNull()).drop("clinician").unionByName(unnumbered)


def state_summary(providers: DataFrame, utilization: DataFrame, state: str, numeric_codes: bool = False) -> DataFrame:
    """The summary rows of one state, computed from that state's inputs only.

    The directory is filtered to the state at the scan; utilization is
    narrowed to the state's clinicians before the roll-up by a semi-join
    (broadcast when a count shows the clinician list is small enough, so the
    raw utilization rows are filtered where they are read).  The rows equal
    the full summary's rows for the state.
    """
    prov = prepare_providers(providers).where(F.col("state") == F.lit(state))
    util = prepare_utilization(utilization)
    clinicians = prov.select("npi").distinct()
    side = F.broadcast(clinicians) if fits_broadcast(clinicians) else clinicians
    util = util.join(side, ["npi"], "left_semi")
    merged = merge_providers_utilization(collapse_providers(prov), rollup_utilization(util))
    return summary_from_merged(merged, numeric_codes)
