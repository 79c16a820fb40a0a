"""Declared schemas of the raw collections sources and readers for them.

Every job reads its inputs through :class:`Sources`, which resolves a table name to
``<base_dir>/<name>.parquet`` (or to a catalog table when ``base_dir`` is ``None``), folds column names to
lower case and casts declared columns to their declared types.  Projection and filters written later by the
jobs reach the Parquet scan, so only the columns a job uses are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import work_path

# Declared schemas of the raw sources (lower-case names, Spark DDL types).
SCHEMAS: dict[str, str] = {
    "loans": (
        "loan_id BIGINT, user_id STRING, loan_application_id STRING, last_loan_id BIGINT, "
        "loan_disbursed_date DATE, actual_loan_end_date DATE, loan_amount DOUBLE, tenure_months INT, "
        "actual_ideal_edi DOUBLE, phone STRING, pincode STRING, rule_version STRING, collection_paused BOOLEAN, "
        "foreclosure_status STRING, user_tags STRING, whitelisted_date DATE, primary_language STRING"
    ),
    "loan_daily": (
        "user_id STRING, loan_id BIGINT, collect_date DATE, first_edi_date DATE, loan_status STRING, "
        "actual_dpd INT, tilldate_max_dpd INT, ideal_amount DOUBLE, due_amount DOUBLE, collected_amount DOUBLE, "
        "excess_collected_amount DOUBLE, collected_amount_cumulative DOUBLE, principal_overdue DOUBLE, "
        "interest_overdue DOUBLE, unpaid_amount DOUBLE, pos DOUBLE, ios DOUBLE, "
        "repayments_transactions_split STRING, loan_active_as_on_date BOOLEAN, is_upi_autopay_primary BOOLEAN, "
        "is_allocation_experiment BOOLEAN, team_allocation STRING, risk_band STRING, is_hcb_loan_ondate INT"
    ),
    "repayments": (
        "repayment_id STRING, loan_id BIGINT, collect_at TIMESTAMP_NTZ, synced_at TIMESTAMP_NTZ, type STRING, "
        "status STRING, collected_amount_su BIGINT, ideal_amount_su BIGINT, lender_lead_flag BOOLEAN, "
        "settlement_mis_flag BOOLEAN"
    ),
    "sms_facts": (
        "user_id STRING, device_id STRING, sender_group STRING, template_id STRING, template_matched BOOLEAN, "
        "date TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, fact STRING"
    ),
    "app_events": (
        "event_id STRING, user_id STRING, phone STRING, event_name STRING, event_time TIMESTAMP_NTZ, "
        "event_properties STRING, channel STRING, campaign_name STRING"
    ),
    "ledger_entries": (
        "transaction_id STRING, book_id STRING, book_owner_id STRING, customer_id STRING, created_by_user STRING, "
        "amount DOUBLE, description STRING, created_at BIGINT, created_at_ts TIMESTAMP_NTZ, create_date DATE, "
        "deleted INT"
    ),
    "bank_statements": "statement_id STRING, user_id STRING, created_at TIMESTAMP_NTZ, data STRING",
    "bureau_reports": (
        "report_id STRING, user_id STRING, loan_application_id STRING, created_at TIMESTAMP_NTZ, report STRING"
    ),
    "mandates": (
        "mandate_id STRING, loan_id BIGINT, mode STRING, status STRING, mandate_created_at TIMESTAMP_NTZ, "
        "mandate_end_at TIMESTAMP_NTZ, mandate_amount DOUBLE, lender STRING, bank_name STRING, "
        "mandate_status_reason STRING, active_duration_log STRING"
    ),
    "mandate_history": (
        "history_id BIGINT, mandate_id STRING, status STRING, updated_at TIMESTAMP_NTZ, provider STRING, "
        "raw_response STRING"
    ),
    "notice_log": (
        "notice_row_id BIGINT, log_source STRING, payload STRING, issuance_date DATE, loan_id BIGINT, "
        "notice_type STRING"
    ),
    "leads": (
        "lead_id BIGINT, phone STRING, product STRING, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ, "
        "calling_type STRING"
    ),
    "bureau_fallback": (
        "loan_application_id STRING, user_id STRING, as_of_date DATE, bureau_score INT, accounts_total INT, "
        "accounts_active INT, total_current_balance DOUBLE, total_amount_past_due DOUBLE, enquiries_7d INT, "
        "enquiries_30d INT, enquiries_90d INT, enquiries_180d INT"
    ),
    "bureau_updates": (
        "report_id STRING, user_id STRING, loan_application_id STRING, created_at TIMESTAMP_NTZ, report STRING"
    ),
    "calling_rules": (
        "rule_id BIGINT, start_dpd INT, end_dpd INT, start_date DATE, end_date DATE, cohort_size DOUBLE, "
        "call_type STRING, risk_bucket STRING, language STRING, nps STRING"
    ),
}

# Key columns that must be present when a source is scanned.
REQUIRED_KEYS: dict[str, tuple[str, ...]] = {
    "loans": ("loan_id", "user_id"),
    "loan_daily": ("loan_id", "collect_date"),
    "repayments": ("repayment_id", "loan_id"),
    "sms_facts": ("user_id", "date"),
    "app_events": ("event_id", "event_time"),
    "ledger_entries": ("transaction_id", "book_owner_id"),
    "bank_statements": ("statement_id", "user_id"),
    "bureau_reports": ("report_id", "user_id"),
    "mandates": ("mandate_id", "loan_id"),
    "mandate_history": ("history_id", "mandate_id"),
    "notice_log": ("notice_row_id",),
    "leads": ("lead_id", "phone"),
    "bureau_fallback": ("loan_application_id",),
    "bureau_updates": ("report_id", "user_id"),
    "calling_rules": ("rule_id",),
}


def schema_of(name: str) -> StructType:
    """The declared schema of a source table."""
    return StructType.fromDDL(SCHEMAS[name])


def fold_case(df: DataFrame) -> DataFrame:
    """Lower-case every column name; two names equal up to case are the same column, which is an error."""
    lowered = [c.lower() for c in df.columns]
    seen: set[str] = set()
    for name in lowered:
        if name in seen:
            raise ValueError(f"columns differing only in case: {name}")
        seen.add(name)
    return df.toDF(*lowered)


def conform(df: DataFrame, schema: StructType, required: Iterable[str] = ()) -> DataFrame:
    """Fold names, fail on missing required keys and cast declared columns to their declared types.

    Declared columns absent from the input become typed NULLs; undeclared extra columns are kept at the end.
    """
    df = fold_case(df)
    missing = [k for k in required if k not in df.columns]
    if missing:
        raise ValueError(f"required key column(s) missing: {', '.join(missing)}")
    present = set(df.columns)
    declared = [f.name for f in schema.fields]
    cols = []
    for field in schema.fields:
        if field.name in present:
            col = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                col = col.cast(field.dataType)
            cols.append(col.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    cols.extend(F.col(c) for c in df.columns if c not in declared)
    return df.select(*cols)


def scan_table(
    spark: SparkSession,
    name: str,
    base_dir: str | None = None,
    schema: StructType | None = None,
    required: Iterable[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read a named table, fold column-name case and fail when required key columns are missing.

    With ``base_dir`` the table is read from ``<base_dir>/<name>.<fmt>``; otherwise from the catalog.
    """
    if base_dir is None:
        raw = spark.table(name)
    else:
        raw = spark.read.format(fmt).load(f"{base_dir.rstrip('/')}/{name}.{fmt}")
    schema = schema if schema is not None else (schema_of(name) if name in SCHEMAS else None)
    required = tuple(required) if required is not None else REQUIRED_KEYS.get(name, ())
    if schema is None:
        df = fold_case(raw)
        missing = [k for k in required if k not in df.columns]
        if missing:
            raise ValueError(f"required key column(s) missing: {', '.join(missing)}")
        return df
    return conform(raw, schema, required)


class Sources:
    """Lazy, cached access to the source tables of one data folder: ``Sources(spark, path).loan_daily``."""

    def __init__(self, spark: SparkSession, base_dir: str | None):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = scan_table(self.spark, name, self.base_dir)
        return self._cache[name]

    def once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """What ``build`` returned on the first use of ``name``."""
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def derived(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A table built from the sources, written once as Parquet below the shared work folder and read back by every
        later use of this object, so that jobs sharing it parse their source once."""
        def written() -> DataFrame:
            path = work_path(self.spark, "derived", name)
            build().write.parquet(path)
            return self.spark.read.parquet(path)
        return self.once(name, written)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)
