"""Runnable claims queries: each takes a session and the folder of raw tables.

Every function here opens the tables it needs from ``data_dir`` (one
``<table>.parquet`` per claims table), builds the query with the library's
operators and returns the result DataFrame without collecting it.  Jobs that
write (landing, export, merges, streams) put their output in a fresh run
folder under the shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.plans import metrics, models, reports
from claimlens.sources.tables import ClaimsTables


def _tables(spark: SparkSession, data_dir: str) -> ClaimsTables:
    return ClaimsTables(spark, data_dir)


def _enc(t: ClaimsTables) -> DataFrame:
    return models.encounter_claims(t.encounters, t.payers, t.patients)


def _patient_cost(t: ClaimsTables, age_rule: str = "elapsed") -> DataFrame:
    return models.patient_cost(t.patients, t.encounters, age_rule)


# Cleaned models -------------------------------------------------------------

def encounter_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounter-level claims model."""
    return _enc(_tables(spark, data_dir))


def patient_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient-level cost model with age at the latest encounter."""
    return _patient_cost(_tables(spark, data_dir))


def patient_cost_calendar_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient-level cost model with the calendar-year age rule."""
    return _patient_cost(_tables(spark, data_dir), "calendar")


def patient_age_at_latest_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both age rules per patients row."""
    t = _tables(spark, data_dir)
    return models.patient_ages(t.patients, t.encounters)


def payer_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payer with its class."""
    return models.payer_classes(_tables(spark, data_dir).payers)


# Standard reports ------------------------------------------------------------

def by_encounter_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend by site of care."""
    return reports.by_encounter_class(_enc(_tables(spark, data_dir)))


def by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payer mix."""
    return reports.by_payer(_enc(_tables(spark, data_dir)))


def top_conditions_by_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 diagnoses carrying the most encounter cost."""
    t = _tables(spark, data_dir)
    return reports.top_conditions_by_cost(t.conditions, _enc(t))


def high_cost_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every patient ranked by cost."""
    return reports.high_cost_patients(_patient_cost(_tables(spark, data_dir)))


def high_cost_patients_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every patient ranked by cost, calendar-year age."""
    return reports.high_cost_patients(_patient_cost(_tables(spark, data_dir), "calendar"))


def top_procedures_by_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 procedure codes with the most charges."""
    return reports.top_procedures_by_charges(_tables(spark, data_dir).claims_transactions)


def cost_by_age_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost per patient by age band and sex."""
    return reports.cost_by_age_sex(_patient_cost(_tables(spark, data_dir)))


def cost_by_age_sex_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost per patient by age band and sex, calendar-year age."""
    return reports.cost_by_age_sex(_patient_cost(_tables(spark, data_dir), "calendar"))


def charge_lines_with_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charge lines with a procedure code, typed."""
    from pyspark.sql import functions as F

    from claimlens.functions.money import parse_money
    lines = reports.charge_lines(_tables(spark, data_dir).claims_transactions)
    return lines.select(
        F.col("ID").alias("transaction_id"), F.col("CHARGEID").alias("charge_id"),
        F.col("PATIENTID").alias("patient_id"), F.col("PROCEDURECODE").alias("procedure_code"),
        F.col("NOTES").alias("notes"), parse_money(F.col("AMOUNT")).alias("amount"))


# Headline metrics -------------------------------------------------------------

def dataset_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw row counts of patients, encounters and claim transactions."""
    t = _tables(spark, data_dir)
    return metrics.dataset_volume(t.patients, t.encounters, t.claims_transactions)


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw row count of each claims table."""
    from claimlens.sources.tables import CLAIMS_TABLES
    t = _tables(spark, data_dir)
    return metrics.load_row_counts({name: t.table(name) for name in CLAIMS_TABLES})


def coverage_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total billed, covered and whole-percent shares."""
    return metrics.coverage_split(_enc(_tables(spark, data_dir)))


def top_sites_of_care(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three costliest sites of care."""
    return metrics.top_sites_of_care(_enc(_tables(spark, data_dir)))


def cost_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost share of the costliest tenth of patients."""
    return metrics.cost_concentration(_patient_cost(_tables(spark, data_dir)))


def top_cost_decile_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The costliest tenth of patients, ranked."""
    return metrics.top_cost_decile_patients(_patient_cost(_tables(spark, data_dir)))


def charge_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charges against payments over all claim lines."""
    return metrics.charge_reconciliation(_tables(spark, data_dir).claims_transactions)


def claims_headline_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All headline findings in one row."""
    t = _tables(spark, data_dir)
    return metrics.claims_headline_findings(
        t.patients, t.encounters, t.claims_transactions, _enc(t), _patient_cost(t))


# Data-quality audits -----------------------------------------------------------

def _all_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    from claimlens.sources.tables import CLAIMS_TABLES
    t = _tables(spark, data_dir)
    return {name: t.table(name) for name in CLAIMS_TABLES}


def money_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present, blank, parsed and rejected values of every money column."""
    from claimlens.plans import audits
    return audits.money_parse_audit(_all_tables(spark, data_dir))


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed name of every source column."""
    from claimlens.plans import audits
    return audits.normalize_column_names(spark, _all_tables(spark, data_dir))


def orphan_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and dangling ids per id link."""
    from claimlens.plans import audits
    return audits.orphan_reference_audit(_all_tables(spark, data_dir))


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated ids, exact repeats and conflicting versions per keyed table."""
    from claimlens.plans import audits
    return audits.duplicate_key_audit(_all_tables(spark, data_dir))


def claim_patient_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim transactions whose patient differs from their encounter's."""
    from claimlens.plans import audits
    t = _tables(spark, data_dir)
    return audits.claim_patient_consistency(t.claims_transactions, t.encounters)


def encounters_after_death(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters dated after the patient's death date."""
    from claimlens.plans import audits
    t = _tables(spark, data_dir)
    return audits.encounters_after_death(t.encounters, t.patients)


def procedure_description_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label variants per procedure code."""
    from claimlens.plans import audits
    return audits.procedure_description_variants(_tables(spark, data_dir).claims_transactions)


# Claim-line finance ------------------------------------------------------------

def charge_settlement_by_charge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charged, paid, adjusted, transferred and balance per charge id."""
    from claimlens.plans import finance
    return finance.charge_settlement(_tables(spark, data_dir).claims_transactions)


def payment_gap_by_procedure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charged versus paid per procedure code."""
    from claimlens.plans import finance
    return finance.payment_gap_by_procedure(_tables(spark, data_dir).claims_transactions)


def encounter_charge_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed total against the sum of charge lines per encounter."""
    from claimlens.plans import finance
    t = _tables(spark, data_dir)
    return finance.encounter_charge_reconciliation(t.encounters, t.claims_transactions)


def outstanding_by_payer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open balances on charge lines by payer type."""
    from claimlens.plans import finance
    t = _tables(spark, data_dir)
    return finance.outstanding_by_payer_type(t.claims_transactions, _enc(t))


def posting_lag_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from service to posting per transaction type."""
    from claimlens.plans import finance
    return finance.posting_lag_by_type(_tables(spark, data_dir).claims_transactions)


def top_procedures_by_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 procedure codes collecting the most payments."""
    from claimlens.plans import finance
    return finance.top_procedures_by_payments(_tables(spark, data_dir).claims_transactions)


def procedure_charges_by_site_of_care(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charges per procedure code and site of care."""
    from claimlens.plans import finance
    t = _tables(spark, data_dir)
    return finance.procedure_charges_by_site_of_care(t.claims_transactions, t.encounters)


# Trends and payer classes ------------------------------------------------------

def patient_yearly_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and cost per patient and service year."""
    from claimlens.plans import trends
    return trends.patient_yearly_cost(_tables(spark, data_dir).encounters)


def first_visit_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohorts by year of first visit through later years."""
    from claimlens.plans import trends
    return trends.first_visit_cohorts(_tables(spark, data_dir).encounters)


def payer_mix_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost and coverage by service year and payer type."""
    from claimlens.plans import trends
    return trends.payer_mix_by_year(_enc(_tables(spark, data_dir)))


def spend_by_year_and_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend by service year and site of care."""
    from claimlens.plans import trends
    return trends.spend_by_year_and_class(_enc(_tables(spark, data_dir)))


def cost_by_payer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost, coverage and patients per payer type."""
    from claimlens.plans import trends
    t = _tables(spark, data_dir)
    return trends.cost_by_payer_type(models.payer_type_totals_by_patient(t.encounters, t.payers, t.patients))


def coverage_by_class_and_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage rate per site of care and payer."""
    from claimlens.plans import trends
    return trends.coverage_by_class_and_payer(_enc(_tables(spark, data_dir)))


def spend_rollup_class_payer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend with site-of-care subtotals and a grand total."""
    from claimlens.plans import trends
    return trends.spend_rollup_class_payer_type(_enc(_tables(spark, data_dir)))


def uninsured_patient_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """What uninsured encounters left each patient to pay."""
    from claimlens.plans import trends
    t = _tables(spark, data_dir)
    return trends.uninsured_patient_burden(models.payer_type_totals_by_patient(t.encounters, t.payers, t.patients))


def condition_cost_by_payer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis cost split by payer type."""
    from claimlens.plans import trends
    t = _tables(spark, data_dir)
    return trends.condition_cost_by_payer_type(t.conditions, _enc(t))


def monthly_spend_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spend with a running total."""
    from claimlens.plans import trends
    return trends.monthly_spend_running_total(_tables(spark, data_dir).encounters)


def top_patients_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten costliest patients of each year."""
    from claimlens.plans import trends
    return trends.top_patients_per_year(_tables(spark, data_dir).encounters)


def high_cost_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persistence of the costliest tenth from one year to the next."""
    from claimlens.plans import trends
    return trends.high_cost_persistence(_tables(spark, data_dir).encounters)


def spend_by_organization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend and patients per care organization."""
    from claimlens.plans import trends
    return trends.spend_by_organization(_tables(spark, data_dir).encounters)


def spend_by_encounter_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounter cost by visit reason."""
    from claimlens.plans import trends
    return trends.spend_by_encounter_reason(_tables(spark, data_dir).encounters)


# Utilization --------------------------------------------------------------------

def patient_utilization_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per site of care per patient."""
    from claimlens.plans import utilization
    return utilization.patient_utilization_profile(_tables(spark, data_dir).encounters)


def patient_condition_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnoses, records and first onset per patient."""
    from claimlens.plans import utilization
    return utilization.patient_condition_burden(_tables(spark, data_dir).conditions)


def visit_interval_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return intervals per patient."""
    from claimlens.plans import utilization
    return utilization.visit_interval_stats(_tables(spark, data_dir).encounters)


def payer_switching_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payer changes between consecutive visits per patient."""
    from claimlens.plans import utilization
    return utilization.payer_switching_patients(_tables(spark, data_dir).encounters)


def care_episodes_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes of care split by 30-day gaps."""
    from claimlens.plans import utilization
    return utilization.care_episodes(_tables(spark, data_dir).encounters)


def inpatient_readmissions_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inpatient readmissions within 30 days of discharge."""
    from claimlens.plans import utilization
    return utilization.inpatient_readmissions(_tables(spark, data_dir).encounters)


# Cost distribution ---------------------------------------------------------------

def encounter_cost_percentiles_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact encounter cost percentiles per site of care."""
    from claimlens.plans import distribution
    return distribution.encounter_cost_percentiles_by_class(_tables(spark, data_dir).encounters)


def patient_cost_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini coefficient of patient cost."""
    from claimlens.plans import distribution
    return distribution.patient_cost_gini(_patient_cost(_tables(spark, data_dir)))


def patient_cost_pareto_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative cost share by patient rank."""
    from claimlens.plans import distribution
    return distribution.patient_cost_pareto_curve(_patient_cost(_tables(spark, data_dir)))


def cost_rank_within_age_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient cost rank within age band and sex."""
    from claimlens.plans import distribution
    return distribution.cost_rank_within_age_sex(_patient_cost(_tables(spark, data_dir)))


def high_cost_cohort_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnoses of the high-cost cohort."""
    from claimlens.plans import distribution
    t = _tables(spark, data_dir)
    return distribution.high_cost_cohort_conditions(t.conditions, _patient_cost(t))


def encounter_cost_outlier_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounter cost outliers by repeated three-sigma trimming per class."""
    from claimlens.plans import distribution
    return distribution.encounter_cost_outlier_trimming(_tables(spark, data_dir).encounters)


# Approximate answers -----------------------------------------------------------

def approx_distinct_patients_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct patients per diagnosis code."""
    from claimlens.plans import approx
    return approx.approx_distinct_patients_by_condition(_tables(spark, data_dir).conditions)


def approx_distinct_patients_by_procedure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct patients per procedure code."""
    from claimlens.plans import approx
    return approx.approx_distinct_patients_by_procedure(_tables(spark, data_dir).claims_transactions)


def approx_patient_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of patient cost."""
    from claimlens.plans import approx
    return approx.approx_patient_cost_quantiles(_patient_cost(_tables(spark, data_dir)))


def approx_top_decile_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate cost share of the costliest tenth."""
    from claimlens.plans import approx
    return approx.approx_top_decile_share(_patient_cost(_tables(spark, data_dir)))


def sampled_spend_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend by site of care from a 10% sample."""
    from claimlens.plans import approx
    return approx.sampled_spend_by_class(_tables(spark, data_dir).encounters)


# Pipelines that write ------------------------------------------------------------

def claims_raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw tables as typed Parquet and audit row counts."""
    from claimlens.plans import pipeline
    from claimlens.session import run_folder
    return pipeline.claims_raw_landing(spark, data_dir, run_folder(spark, "landing"))


def claims_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six reports as CSV folders and count rows written."""
    from claimlens.plans import pipeline
    from claimlens.session import run_folder
    return pipeline.claims_report_export(spark, data_dir, run_folder(spark, "reports"))


def csv_report_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The site-of-care report written as CSV and read back as text."""
    from claimlens.plans import pipeline
    from claimlens.session import run_folder
    report = reports.by_encounter_class(_enc(_tables(spark, data_dir)))
    return pipeline.csv_report_sink(spark, report, run_folder(spark, "by_encounter_class_csv"))


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the two models as session views."""
    from claimlens.plans import pipeline
    return pipeline.register_views(spark, data_dir)


def warehouse_inferred_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six reports on type-inferred tables with calendar-year age."""
    from claimlens.plans import pipeline
    return pipeline.warehouse_inferred_reports(spark, data_dir)


def dedup_claim_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim transactions without exact repeated rows, as written."""
    from claimlens.plans import pipeline
    from claimlens.session import run_folder
    return pipeline.dedup_claim_transactions(
        spark, _tables(spark, data_dir).claims_transactions, run_folder(spark, "claims_dedup"))


def quarantine_invalid_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined encounter rows with the rule each broke."""
    from claimlens.plans import pipeline
    from claimlens.session import run_folder
    return pipeline.quarantine_invalid_encounters(
        spark, _tables(spark, data_dir), run_folder(spark, "encounter_validation"))


def encounter_upsert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters upserted by id into a keyed table."""
    from claimlens.plans import pipeline
    from claimlens.session import run_folder
    return pipeline.encounter_upsert_merge(
        spark, _tables(spark, data_dir).encounters, run_folder(spark, "encounter_merge"))


# Streams ------------------------------------------------------------------------------

def _stream_of(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    from claimlens.streaming.claims_streams import read_stream, table_glob
    return read_stream(spark, table_glob(data_dir, name), _tables(spark, data_dir).table(name).schema)


def stream_spend_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running spend by site of care over the encounters stream."""
    from claimlens.session import run_folder
    from claimlens.streaming import claims_streams as cs
    out = run_folder(spark, "stream_spend_by_class")
    cs.complete_to_table(cs.spend_by_class_stream(_stream_of(spark, data_dir, "encounters")),
                         f"{out}/table", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/table")


def stream_charge_totals_by_procedure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running charge totals per procedure, re-sent transactions counted once."""
    from claimlens.session import run_folder
    from claimlens.streaming import claims_streams as cs
    cs.use_rocksdb_state(spark)
    out = run_folder(spark, "stream_charge_totals_by_procedure")
    cs.complete_to_table(cs.charge_totals_by_procedure_stream(_stream_of(spark, data_dir, "claims_transactions")),
                         f"{out}/table", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/table")


def stream_daily_charge_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running charge totals per service day, late postings included."""
    from claimlens.session import run_folder
    from claimlens.streaming import claims_streams as cs
    cs.use_rocksdb_state(spark)
    out = run_folder(spark, "stream_daily_charge_totals")
    cs.complete_to_table(cs.daily_charge_totals_stream(_stream_of(spark, data_dir, "claims_transactions")),
                         f"{out}/table", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/table")


def stream_claims_landing_restartable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim transactions landed continuously into a typed table."""
    from claimlens.session import run_folder
    from claimlens.streaming import claims_streams as cs
    out = run_folder(spark, "stream_claims_landing")
    cs.land_transactions(_stream_of(spark, data_dir, "claims_transactions"), f"{out}/table", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/table")


def stream_encounters_with_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly encounter counts with a two-hour lateness watermark."""
    from claimlens.session import run_folder
    from claimlens.streaming import claims_streams as cs
    out = run_folder(spark, "stream_hourly_encounters")
    cs.append_to_table(cs.hourly_encounters_with_watermark(_stream_of(spark, data_dir, "encounters")),
                       f"{out}/table", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/table")


def patient_cost_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The patient cost model kept current from the encounters stream."""
    from claimlens.session import run_folder
    from claimlens.streaming.claims_streams import table_glob
    from claimlens.streaming.patient_cost_refresh import refresh_patient_cost
    t = _tables(spark, data_dir)
    out = run_folder(spark, "patient_cost_refresh")
    return refresh_patient_cost(spark, t.patients, table_glob(data_dir, "encounters"), t.encounters.schema,
                                f"{out}/model", f"{out}/checkpoint")


# Models --------------------------------------------------------------------------------

def patient_cost_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients clustered into cost and utilization segments."""
    from claimlens.plans import modeling
    t = _tables(spark, data_dir)
    return modeling.patient_cost_segments(t.patients, t.encounters)


def high_cost_next_year_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored examples of a next-year high-cost model with a held-out year."""
    from claimlens.plans import modeling
    t = _tables(spark, data_dir)
    return modeling.high_cost_next_year_model(t.encounters, t.conditions)


# Building blocks, each on its own --------------------------------------------------

def _bb():
    from claimlens.plans import building_blocks
    return building_blocks


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounter columns under analysis names."""
    return _bb().project_rename(_tables(spark, data_dir).encounters)


def patient_responsibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost minus coverage per encounter."""
    return _bb().patient_responsibility(_tables(spark, data_dir).encounters)


def age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age band of every patient."""
    return _bb().age_bands(_patient_cost(_tables(spark, data_dir)))


def filter_charge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charge lines with a non-empty procedure code."""
    return _bb().filter_charge_lines(_tables(spark, data_dir).claims_transactions)


def filter_code_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charge lines with a non-NULL procedure code."""
    return _bb().filter_code_present(_tables(spark, data_dir).claims_transactions)


def join_encounter_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters left-joined to payers."""
    t = _tables(spark, data_dir)
    return _bb().join_encounter_payer(t.encounters, t.payers)


def join_encounter_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters left-joined to patients."""
    t = _tables(spark, data_dir)
    return _bb().join_encounter_patient(t.encounters, t.patients)


def join_patient_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients left-joined to encounters."""
    t = _tables(spark, data_dir)
    return _bb().join_patient_encounters(t.patients, t.encounters)


def join_condition_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditions joined to their encounters."""
    t = _tables(spark, data_dir)
    return _bb().join_condition_encounter(t.conditions, t.encounters)


def scalar_subquery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters with the latest START and total cost attached."""
    return _bb().scalar_subquery(_tables(spark, data_dir).encounters)


def group_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters grouped by class, payer and year."""
    return _bb().group_by_keys(_tables(spark, data_dir).encounters)


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters per site of care."""
    return _bb().count_rows(_tables(spark, data_dir).encounters)


def count_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters per patient, 0 without visits."""
    t = _tables(spark, data_dir)
    return _bb().count_non_null(t.patients, t.encounters)


def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patients per diagnosis code."""
    return _bb().count_distinct(_tables(spark, data_dir).conditions)


def sum_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost per site of care."""
    return _bb().sum_cost(_tables(spark, data_dir).encounters)


def avg_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average cost per site of care."""
    return _bb().avg_cost(_tables(spark, data_dir).encounters)


def max_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest label and latest service text per transaction type."""
    return _bb().max_value(_tables(spark, data_dir).claims_transactions)


def conditional_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditional counts and sums over claim lines."""
    return _bb().conditional_aggregate(_tables(spark, data_dir).claims_transactions)


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all cost per site of care."""
    return _bb().share_of_total(_tables(spark, data_dir).encounters)


def ratio_of_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted coverage rate per payer id."""
    return _bb().ratio_of_sums(_tables(spark, data_dir).encounters)


def sort_by_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients ordered by cost."""
    return _bb().sort_by_cost(_patient_cost(_tables(spark, data_dir)))


def sort_multi_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients ordered by age band, gender and id."""
    return _bb().sort_multi_key(_patient_cost(_tables(spark, data_dir)))


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 procedure codes with the most charge lines."""
    return _bb().top_k(_tables(spark, data_dir).claims_transactions)


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank text as NULL."""
    return _bb().blank_to_null(_tables(spark, data_dir).encounters)


def parse_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounter cost text parsed to exact money."""
    return _bb().parse_money_values(_tables(spark, data_dir).encounters)


def coalesce_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient totals with no cost as 0."""
    return _bb().coalesce_zero(_patient_cost(_tables(spark, data_dir)))


def year_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service year of each encounter."""
    return _bb().year_prefix(_tables(spark, data_dir).encounters)


def elapsed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from START to STOP per encounter."""
    return _bb().elapsed_days(_tables(spark, data_dir).encounters)


def age_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elapsed-years age per patients row."""
    t = _tables(spark, data_dir)
    return _bb().age_elapsed_rule(t.patients, t.encounters)


def age_calendar_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-year age per patients row."""
    t = _tables(spark, data_dir)
    return _bb().age_calendar_rule(t.patients, t.encounters)


def round_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost per site of care at three roundings."""
    return _bb().round_measures(_tables(spark, data_dir).encounters)


def percent_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort size and whole-number percentages."""
    t = _tables(spark, data_dir)
    return _bb().percent_arithmetic(_patient_cost(t), t.claims_transactions)


def load_claims_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open the five tables by name, check their columns, report their sizes."""
    from functools import reduce

    from pyspark.sql import functions as F

    from claimlens.sources.tables import CLAIMS_TABLES, check_columns
    t = _tables(spark, data_dir)
    parts = [check_columns(t.table(n), n).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), F.lit(len(t.table(n).columns)).alias("column_count"), "row_count")
             for n in CLAIMS_TABLES]
    return reduce(DataFrame.unionByName, parts)


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land encounters twice into one folder; the second load replaces the first."""
    from claimlens.session import run_folder
    from claimlens.sources.landing import land_tables
    out = run_folder(spark, "replace_table")
    land_tables(spark, data_dir, out, ("encounters",))
    return land_tables(spark, data_dir, out, ("encounters",))


def payer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payer with its class (Uninsured, Government, Private)."""
    return models.payer_classes(_tables(spark, data_dir).payers)


# Further claims views ------------------------------------------------------------

def readmission_rate_by_payer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day readmission rate per payer type of the index stay."""
    from claimlens.plans import utilization
    t = _tables(spark, data_dir)
    return utilization.readmission_rate_by_payer_type(t.encounters, t.payers)


def condition_cost_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounter cost split evenly over the encounter's diagnoses."""
    from claimlens.plans import attribution
    t = _tables(spark, data_dir)
    return attribution.condition_cost_attribution(t.conditions, t.encounters)


def payer_switch_cost_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend in the year before and after each payer change."""
    from claimlens.plans import utilization
    return utilization.payer_switch_cost_impact(_tables(spark, data_dir).encounters)


# Contracting and collections -----------------------------------------------------

def cost_per_member_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cost per living patient with a twelve-month rolling rate."""
    from claimlens.plans import contracting
    t = _tables(spark, data_dir)
    return contracting.cost_per_member_month(t.patients, t.encounters)


def organization_case_mix_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of each care organization against its mix of visits."""
    from claimlens.plans import contracting
    return contracting.organization_case_mix_cost(_tables(spark, data_dir).encounters)


def receivables_aging_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open balances of charge lines by payer and age."""
    from claimlens.plans import contracting
    t = _tables(spark, data_dir)
    return contracting.receivables_aging_by_payer(t.claims_transactions, t.encounters, t.payers)


def total_cost_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The steps between the totals of encounter and patient reports."""
    from claimlens.plans import contracting
    t = _tables(spark, data_dir)
    return contracting.total_cost_bridge(t.encounters, t.payers, t.patients)


def warehouse_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of the six reports on type-inferred tables."""
    from claimlens.plans import pipeline
    from claimlens.session import run_folder
    return pipeline.warehouse_report_tables(spark, data_dir, run_folder(spark, "warehouse_reports"))


# Care over time and releases ---------------------------------------------------------

def deidentified_encounter_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounter costs without patient identities.

    Keys depend on the session setting ``spark.claimlens.release.secret``.  Without
    it each run draws a new secret, and keys of different runs cannot be linked.
    """
    import secrets

    from claimlens.plans import release
    t = _tables(spark, data_dir)
    secret = spark.conf.get("spark.claimlens.release.secret", None)
    return release.deidentified_encounters(t.encounters, t.payers, t.patients, secret.encode() if secret else secrets.token_bytes(32))


def patient_risk_adjusted_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's cost against the cost expected from age, sex and diagnoses."""
    from claimlens.plans import modeling
    t = _tables(spark, data_dir)
    return modeling.patient_risk_adjusted_cost(t.patients, t.encounters, t.conditions)


def care_management_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The costliest tenth of patients with spend, main site, main diagnosis and readmissions."""
    from claimlens.plans import care
    t = _tables(spark, data_dir)
    return care.care_management_worklist(t.encounters, t.conditions, _patient_cost(t))


def time_to_readmission_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of inpatients not yet readmitted by days since discharge."""
    from claimlens.plans import care
    t = _tables(spark, data_dir)
    return care.time_to_readmission_curve(t.encounters, t.patients)


def days_in_care(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days in a care facility per patient and year, overlapping stays counted once."""
    from claimlens.plans import care
    return care.days_in_care(_tables(spark, data_dir).encounters)


def diagnosis_before_charge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each charge line with the patient's latest diagnosis at the time of service."""
    from claimlens.plans import care
    t = _tables(spark, data_dir)
    return care.diagnosis_before_charge(t.claims_transactions, t.conditions)


def care_pathway_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of sites of care that at least a twentieth of all patients go through."""
    from claimlens.plans import care
    return care.care_pathway_patterns(_tables(spark, data_dir).encounters)


def duplicate_patient_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient id with the smallest id of the same person."""
    from claimlens.plans import linkage
    return linkage.duplicate_patient_records(_tables(spark, data_dir).patients)


def provider_referral_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers ranked by how patients move between them."""
    from claimlens.plans import network
    return network.provider_referral_rank(_tables(spark, data_dir).encounters)


def recurring_procedure_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Procedures that patients receive again and again, by site of care."""
    from claimlens.plans import finance
    t = _tables(spark, data_dir)
    return finance.recurring_procedure_review(t.claims_transactions, t.encounters)


def stream_payments_after_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charges with their payments within 90 days, and charges that got none, from the transactions stream."""
    from claimlens.session import run_folder
    from claimlens.streaming.claims_streams import table_glob
    from claimlens.streaming.payment_matching import match_payments
    schema = _tables(spark, data_dir).claims_transactions.schema
    return match_payments(spark, table_glob(data_dir, "claims_transactions"), schema, run_folder(spark, "payment_matching"))
