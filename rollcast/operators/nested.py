"""Nested documents flattened to rows: bank-statement transactions, bureau tradelines and payment history.

A node that is one object when single and an array otherwise is read as text and parsed with an array
schema; ``from_json`` wraps a lone top-level object into a one-item array, so both shapes give the same rows.
Nested object-or-array nodes are declared as text and parsed again the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import json_str

TXN_SCHEMA = ("struct<transactions: struct<transaction: array<struct<amount: string, currentBalance: string, "
              "mode: string, transactionTimestamp: string, type: string>>>>")

TRADELINE_SCHEMA = (
    "array<struct<Account_Number: string, Account_Status: string, Account_Type: string, Amount_Past_Due: string, "
    "Current_Balance: string, Original_Charge_Off_Amount: string, Highest_Credit_or_Original_Loan_Amount: string, "
    "Repayment_Tenure: string, Open_Date: string, Date_Closed: string, Date_Reported: string, "
    "Date_of_Last_Payment: string, CAIS_Account_History: string>>"
)

HISTORY_SCHEMA = "array<struct<Year: string, Month: string, Days_Past_Due: string>>"

# Account types that count as secured lending.
SECURED_ACCOUNT_TYPES = ("01", "02", "06", "53")


def _num(text):
    return F.when(F.trim(text) != "", text.try_cast("double"))


def _yyyymmdd(text):
    return F.try_to_date(F.trim(text), "yyyyMMdd")


def flatten_statement(statements: DataFrame, doc: str = "data") -> DataFrame:
    """One row per transaction of every account of every statement, with 1-based positions."""
    accounts = F.from_json(json_str(doc, "$.account"), f"array<{TXN_SCHEMA}>")
    acc = statements.select("statement_id", "user_id", F.posexplode(accounts).alias("account_pos", "account"))
    txns = F.col("account").getField("transactions").getField("transaction")
    tx = acc.select("statement_id", "user_id", (F.col("account_pos") + 1).alias("account_pos"),
                    F.posexplode(txns).alias("txn_pos", "t"))
    ts = F.try_to_timestamp(F.col("t.transactionTimestamp"), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    return tx.select(
        "statement_id", "user_id",
        F.col("account_pos").cast("int"),
        (F.col("txn_pos") + 1).cast("int").alias("txn_pos"),
        F.col("t.amount").try_cast("double").alias("amount"),
        F.col("t.currentBalance").try_cast("double").alias("current_balance"),
        F.col("t.mode").alias("mode"),
        F.col("t.type").alias("txn_type"),
        F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz")).alias("txn_time"),
    )


def flatten_tradelines(reports: DataFrame, doc: str = "report", keep_history: bool = False) -> DataFrame:
    """One row per credit account of each report with parsed amounts, dates and segment flags.

    The active, closed, secured and unsecured flags are not exclusive segments.
    """
    node = json_str(doc, "$.INProfileResponse.CAIS_Account.CAIS_Account_DETAILS")
    items = F.from_json(node, TRADELINE_SCHEMA)
    tl = reports.select("report_id", F.to_date("created_at").alias("report_date"),
                        F.posexplode(items).alias("tl_pos", "a"))
    closed = _yyyymmdd(F.col("a.Date_Closed"))
    cols = [
        "report_id",
        (F.col("tl_pos") + 1).cast("int").alias("tl_pos"),
        F.col("a.Account_Type").alias("account_type"),
        F.col("a.Account_Status").alias("account_status"),
        _num(F.col("a.Amount_Past_Due")).alias("amount_past_due"),
        _num(F.col("a.Current_Balance")).alias("current_balance"),
        _num(F.col("a.Highest_Credit_or_Original_Loan_Amount")).alias("original_amount"),
        _yyyymmdd(F.col("a.Open_Date")).alias("open_date"),
        closed.alias("closed_date"),
        "report_date",
        closed.isNull().alias("is_active"),
        closed.isNotNull().alias("is_closed"),
        F.coalesce(F.col("a.Account_Type").isin(list(SECURED_ACCOUNT_TYPES)), F.lit(False)).alias("is_secured"),
    ]
    if keep_history:
        cols += [_num(F.col("a.Repayment_Tenure")).alias("tenure"),
                 _num(F.col("a.Original_Charge_Off_Amount")).alias("charge_off_amount"),
                 _yyyymmdd(F.col("a.Date_of_Last_Payment")).alias("last_payment_date"),
                 F.col("a.CAIS_Account_History").alias("history")]
    return tl.select(*cols)


def flatten_payment_history(tradelines: DataFrame, flags: bool = False) -> DataFrame:
    """One row per account-month with a valid year and month (1-12): DPD and lag from the month's first day.

    ``tradelines`` must come from :func:`flatten_tradelines` with ``keep_history=True``.  Invalid months are
    skipped, never an error.  With ``flags`` the account's active, closed and secured flags are kept.
    """
    extra = ["is_active", "is_closed", "is_secured"] if flags else []
    months = tradelines.select("report_id", "tl_pos", "report_date", *extra,
                               F.explode(F.from_json(F.col("history"), HISTORY_SCHEMA)).alias("h"))
    year = F.col("h.Year").try_cast("int")
    month = F.col("h.Month").try_cast("int")
    valid = year.between(1, 9999) & month.between(1, 12)
    start = F.when(valid, F.make_date(year, month, F.lit(1)))
    out = months.select(
        "report_id", "tl_pos", start.alias("month_start"),
        F.col("h.Days_Past_Due").try_cast("int").alias("days_past_due"),
        "report_date", *extra,
    ).filter(F.col("month_start").isNotNull())
    return out.select("report_id", "tl_pos", "month_start", "days_past_due",
                      F.datediff("report_date", "month_start").alias("lag"), *extra)
