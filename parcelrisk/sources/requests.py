"""Scoring requests: JSON payloads checked against the request schema, typed, or rejected with a reason.

A payload is valid when it is a JSON object whose ``seller_state``,
``customer_state`` and ``product_category_name_english`` are non-null strings,
whose optional ``payment_type`` is a string (or absent or null), and whose
optional numeric fields are JSON numbers or strings holding a plain decimal
numeral (or absent or null). Extra fields are ignored; text is taken as written.

Parsing uses Spark's variant type (``try_parse_json``/``variant_get``), so it runs
on the JVM side for batch and streaming alike, and a bad payload never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REQUIRED_TEXT = {
    "seller_state": "seller_state",
    "customer_state": "customer_state",
    "product_category_name_english": "category",
}
OPTIONAL_TEXT = {"payment_type": "payment_type"}

# Request field -> model feature, for the numeric fields.
NUMERIC_FIELDS = {
    "approx_distance": "distance_deg",
    "total_price": "total_price",
    "avg_price": "avg_price",
    "total_freight": "total_freight",
    "avg_freight": "avg_freight",
    "item_count": "item_count",
    "payment_installments": "payment_installments",
    "payment_value": "payment_value",
    "payment_count": "payment_count",
    "approval_time_hours": "approval_time_hours",
    "purchase_month": "purchase_month",
    "purchase_dayofweek": "purchase_dayofweek",
}

# A plain decimal numeral: optional minus sign, digits, optional fraction.
NUMERAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _text_of(doc: Column, name: str) -> Column:
    return F.variant_get(doc, f"$.{name}", "string")


def _number_of(doc: Column, name: str, kind: Column) -> Column:
    as_text = _text_of(doc, name)
    return F.when(kind == "STRING", as_text.try_cast("double")).otherwise(F.try_variant_get(doc, f"$.{name}", "double"))


def parse_requests(raw: DataFrame) -> DataFrame:
    """Every request row with ``is_valid``, ``reject_reason`` and the typed request fields.

    Typed fields are named as model features (``category``, ``distance_deg``, ...)
    and are null when absent. They are meaningful only on valid rows. All results
    come out of one generator, which filters cannot be moved below, so that a filter
    on ``is_valid`` reads the outcome instead of repeating the whole validation.

    An extra field that occurs twice is ignored like any other; for that the session
    is set to accept repeated keys.
    """
    raw.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    doc = F.col("_doc")
    checks: list[tuple[Column, str]] = [
        (F.col("payload").isNull(), "payload is null"),
        (doc.isNull(), "payload is not valid JSON"),
        (~F.schema_of_variant(doc).startswith("OBJECT"), "payload is not a JSON object"),
    ]
    for name in REQUIRED_TEXT:
        checks.append((F.coalesce(F.col(f"_t_{name}") != "STRING", F.lit(True)), f"{name} is missing or not a string"))
    for name in OPTIONAL_TEXT:
        kind = F.col(f"_t_{name}")
        checks.append((kind.isNotNull() & ~kind.isin("VOID", "STRING"), f"{name} is not a string"))
    for name in NUMERIC_FIELDS:
        kind = F.col(f"_t_{name}")
        numeral = _text_of(doc, name).rlike(NUMERAL_TEXT)
        ok = kind.isNull() | kind.isin("VOID") | kind.rlike(_NUMBER_TYPES) | ((kind == "STRING") & numeral)
        checks.append((~ok, f"{name} is not a number"))

    reason = F.lit(None).cast("string")
    for failed, text in reversed(checks):
        reason = F.when(failed, F.lit(text)).otherwise(reason)

    types = {
        f"_t_{name}": F.schema_of_variant(F.variant_get(doc, f"$.{name}", "variant"))
        for name in [*REQUIRED_TEXT, *OPTIONAL_TEXT, *NUMERIC_FIELDS]
    }
    # The parser stops after the first value; only a payload that is one whole value also parses inside brackets and braces.
    payload = F.col("payload")
    whole = F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]"))).isNotNull()
    whole = whole & F.try_parse_json(F.concat(F.lit('{"r":'), payload, F.lit("}"))).isNotNull()
    parsed = raw.withColumn("_doc", F.when(whole, F.try_parse_json("payload"))).withColumns(types)
    fields = {feature: _text_of(doc, name) for name, feature in {**REQUIRED_TEXT, **OPTIONAL_TEXT}.items()}
    fields.update({feature: _number_of(doc, name, F.col(f"_t_{name}")) for name, feature in NUMERIC_FIELDS.items()})
    outcome = F.struct(reason.alias("reject_reason"), *[value.alias(name) for name, value in fields.items()])
    parsed = parsed.select(*raw.columns, F.explode(F.array(outcome)).alias("_r"))
    return parsed.select(*raw.columns, "_r.reject_reason", F.col("_r.reject_reason").isNull().alias("is_valid"), *[f"_r.{name}" for name in fields])


def validation_report(parsed: DataFrame) -> DataFrame:
    """request_id, received_at, is_valid, reject_reason."""
    return parsed.select("request_id", "received_at", "is_valid", "reject_reason")


def rejects(parsed: DataFrame) -> DataFrame:
    """Invalid rows with their payload exactly as received and the reason."""
    return parsed.where(~F.col("is_valid")).select("request_id", "received_at", "payload", "reject_reason")


def valid_requests(parsed: DataFrame) -> DataFrame:
    """Valid rows only."""
    return parsed.where(F.col("is_valid"))
