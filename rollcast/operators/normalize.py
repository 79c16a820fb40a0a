"""Row-wise normalisation: clean types, typed JSON fields, code maps, reason buckets and presence flags.

All of it is built from native expressions inside whole-stage code generation; JSON payloads are parsed
once per row with a declared schema, never once per field.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from ..functions.columns import col, local_date

def epoch_millis_to_ts(ms) -> Column:
    """Zone-less timestamp of UTC epoch milliseconds (independent of the session time zone)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MILLISECOND", col(ms), epoch)


def parse_date(text, patterns: Sequence[str] = ("dd-MMM-yy", "yyyy-MM-dd")) -> Column:
    """First pattern that parses (month names in any case); NULL when none does."""
    t = F.trim(col(text))
    return F.coalesce(*[F.try_to_date(t, p) for p in patterns])


def digits_id(text) -> Column:
    """An id from text after trimming, as bigint when only digits remain, else NULL."""
    t = F.trim(col(text))
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))


def extract_json(df: DataFrame, doc: str, fields: Mapping[str, str], prefix: str = "", keep: bool = True
                 ) -> DataFrame:
    """Typed columns from top-level JSON keys of ``doc``, parsed once per row.

    ``fields`` maps key to Spark type; every key is read as text first, so numbers written as JSON numbers or
    as numeric strings both convert.  Missing keys, JSON nulls, non-numeric text and unparsable documents
    give NULL; the row stays.  Keys are case-sensitive.
    """
    schema = StructType([StructField(k, StringType()) for k in fields])
    parsed = F.from_json(F.col(doc), schema)
    cols = [parsed.getField(k).try_cast(t).alias(f"{prefix}{k}") if t != "string"
            else parsed.getField(k).alias(f"{prefix}{k}") for k, t in fields.items()]
    if keep:
        return df.select("*", *cols)
    return df.select(*cols)


SMS_FIELDS = {
    "category": "string",
    "label": "string",
    "mode_of_transaction": "string",
    "debit_amount": "double",
    "credit_amount": "double",
    "available_balance": "double",
    "due_amount": "double",
    "overdue_amount": "double",
    "days_past_due": "int",
}
# Further fact fields that the SMS families use.
MESSAGE_FIELDS = SMS_FIELDS | {
    "available_limit": "double",
    "total_due_amount": "double",
    "min_balance": "double",
    "min_balance_breach": "string",
    "bill_overdue": "string",
    "emi_overdue": "string",
    "loan_default": "string",
    "legal_action_taken": "string",
    "late_fee": "double",
    "emi_amount": "double",
    "loan_amount": "double",
    "purpose": "string",
    "bounce_amount": "double",
    "bounce_type": "string",
    "bounce_reason": "string",
    "cheque_number": "string",
}


def split_credit_debit(df: DataFrame, amount: str = "amount") -> DataFrame:
    """Credit = positive amounts, debit = minus negative amounts, 0 on the other side."""
    a = F.col(amount)
    return df.withColumns({
        "credit_amount": F.when(a > 0, a).otherwise(F.lit(0.0)),
        "debit_amount": F.when(a < 0, -a).otherwise(F.lit(0.0)),
    })


def map_codes(code, groups: Mapping[str, Sequence[str]], default: str | None) -> Column:
    """Label of the first group listing the code (exact, case-sensitive); ``default`` otherwise."""
    expr = None
    for label, codes in groups.items():
        cond = col(code).isin(list(codes))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


# Bank-statement transaction modes and the channel each one counts as.
STATEMENT_CHANNELS = {
    "cheque": ("CHECK",),
    "cash": ("CASH",),
    "upi": ("UPI",),
    "atm": ("ATM",),
    "rtgs": ("FT", "IB"),
}

# Cancellation and failure reason rules, in priority order: the first bucket with a phrase that occurs wins.
REASON_RULES = (
    ("SETTLEMENT_CLOSURE", ("settled loan", "backfill mandate cancellation")),
    ("BULK_OPERATION", ("bulk cancellation", "threaded script", "backfill")),
    ("CUSTOMER_ACTION", ("customer_cancelled", "customer cancelled", "user cancel")),
    ("MANUAL_OPERATION", ("manual cancellation", "foreclosed")),
    ("BANK_OR_NPCI", ("bank", "reject", "npci")),
    ("AUTH_OR_REGISTRATION", ("authentication", "create_success", "registration")),
    ("TECHNICAL_ERROR", ("error", "failed", "failure", "timeout")),
)
REASON_UNKNOWN = "UNKNOWN"
REASON_BUCKETS = tuple(b for b, _ in REASON_RULES) + (REASON_UNKNOWN,)


def classify_reason(text, fallbacks: Sequence = (), rules=REASON_RULES) -> Column:
    """Reason bucket of free text: lower-cased and trimmed; empty text falls back to ``fallbacks`` in order."""
    t = F.lower(F.trim(col(text)))
    for fb in fallbacks:
        t = F.when(F.coalesce(t, F.lit("")) == "", F.lower(F.trim(col(fb)))).otherwise(t)
    t = F.coalesce(t, F.lit(""))
    expr = None
    for bucket, phrases in rules:
        cond = None
        for p in phrases:
            c = t.contains(p)
            cond = c if cond is None else cond | c
        expr = F.when(cond, F.lit(bucket)) if expr is None else expr.when(cond, F.lit(bucket))
    return expr.otherwise(F.lit(REASON_UNKNOWN))


def presence_signals(df: DataFrame, doc: str = "raw_response") -> DataFrame:
    """0/1 flags from a mandate status payload: mandate number, payment address, activation debit, refund."""
    schema = ("raw_response STRUCT<umrn: STRING, upi: STRUCT<vpa: STRING>>, "
              "activation_debit_info STRUCT<amount_su: STRING, is_refund_required: STRING>")
    p = F.from_json(F.col(doc), schema)
    umrn = p.getField("raw_response").getField("umrn")
    vpa = p.getField("raw_response").getField("upi").getField("vpa")
    amount = p.getField("activation_debit_info").getField("amount_su").try_cast("double")
    refund = p.getField("activation_debit_info").getField("is_refund_required")

    def flag(c: Column) -> Column:
        return F.coalesce(c, F.lit(False)).cast("int")

    return df.withColumns({
        "has_umrn": flag(F.length(umrn) > 0),
        "has_vpa": flag(F.length(vpa) > 0),
        "has_activation_debit": flag(amount > 0),
        "refund_required": flag(F.lower(refund) == "true"),
    })


def business_hours(ts, start: int = 9, end: int = 18) -> Column:
    """1 when the hour of ``ts`` is ``start`` to ``end`` inclusive, else 0."""
    return F.hour(col(ts)).between(start, end).cast("int")


def app_local_date(ts="event_time") -> Column:
    return local_date(ts)


def scrub_non_finite(df: DataFrame) -> DataFrame:
    """Infinity, -infinity and NaN become NULL in every float and double column, in one projection."""
    # NaN is larger than infinity in comparisons.  SQL text costs one call for each column, however long it is.
    return df.selectExpr(*[f"CASE WHEN abs(`{f.name}`) < double('infinity') THEN `{f.name}` END AS `{f.name}`"
                           if isinstance(f.dataType, (DoubleType, FloatType)) else f"`{f.name}`" for f in df.schema.fields])


def decrypt_payload(df: DataFrame, payload: str, key: str, out: str = "decrypted") -> DataFrame:
    """Decrypt AES-GCM payloads with a key derived from each row's passphrase (SHA-256 of ``key``).

    Bytes that do not decrypt give NULL instead of failing the job; the text is decoded as UTF-8.
    """
    aes_key = F.unhex(F.sha2(F.col(key), 256))
    plain = F.try_aes_decrypt(F.col(payload), aes_key, F.lit("GCM"))
    return df.withColumn(out, F.decode(plain, "UTF-8"))


def encrypt_payload(df: DataFrame, text: str, key: str, out: str = "payload") -> DataFrame:
    """The inverse of :func:`decrypt_payload`: AES-GCM with a key derived from the row's passphrase."""
    aes_key = F.unhex(F.sha2(F.col(key), 256))
    return df.withColumn(out, F.aes_encrypt(F.encode(F.col(text), "UTF-8"), aes_key, F.lit("GCM")))
