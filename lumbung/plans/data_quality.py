"""The insurer's data-quality rules over the raw extracts and the warehouse dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumbung.operators import quality
from lumbung.plans.dimensions import SPECS
from lumbung.sources.tables import SourceTables
from lumbung.sources.warehouse import Warehouse

RAW_TABLES = (
    "policyholder",
    "policyholder_update",
    "insurance_product",
    "employee",
    "marketing_program",
    "insurance_policy",
    "claim",
    "sales_activity",
    "investment",
    "investment_return",
    "service_interaction",
)

# References between raw tables: (child table, column, parent table, column).
REFERENCES = [
    ("insurance_policy", "customer_id", "policyholder", "customer_id"),
    ("sales_activity", "customer_id", "policyholder", "customer_id"),
    ("service_interaction", "customer_id", "policyholder", "customer_id"),
    ("insurance_policy", "product_id", "insurance_product", "product_id"),
    ("sales_activity", "product_id", "insurance_product", "product_id"),
    ("sales_activity", "employee_id", "employee", "employee_id"),
    ("service_interaction", "employee_id", "employee", "employee_id"),
    ("sales_activity", "program_id", "marketing_program", "program_id"),
    ("claim", "policy_id", "insurance_policy", "policy_id"),
    ("investment", "policy_id", "insurance_policy", "policy_id"),
    ("service_interaction", "policy_id", "insurance_policy", "policy_id"),
    ("investment_return", "investment_id", "investment", "investment_id"),
]

# Identifier columns limited to 20 characters in the warehouse.
ID_COLUMNS = {
    "insurance_policy": "policy_id",
    "claim": "claim_id",
    "sales_activity": "activity_id",
    "investment": "investment_id",
    "service_interaction": "service_id",
}
MAX_ID_LENGTH = 20


def raw_tables(sources: SourceTables, names: tuple[str, ...] = RAW_TABLES) -> dict[str, DataFrame]:
    return {n: sources.read(n) for n in names}


def null_profile(sources: SourceTables) -> DataFrame:
    return quality.null_profile(raw_tables(sources))


def unique_keys(sources: SourceTables) -> DataFrame:
    return quality.unique_keys(raw_tables(sources))


def foreign_keys(sources: SourceTables) -> DataFrame:
    names = tuple(sorted({t for ref in REFERENCES for t in (ref[0], ref[2])}))
    return quality.foreign_keys(raw_tables(sources, names), REFERENCES)


def _differs(a, b):
    """Two boolean conditions disagree; NULL (unknown) when either is NULL."""
    return a != b


def row_rules(sources: SourceTables) -> DataFrame:
    """Violations of the operational system's row rules."""
    c = F.col
    rules: dict[str, dict] = {
        "service_interaction": {
            "rating_only_when_closed": c("satisfaction_rating").isNotNull() & (c("status") != "Closed"),
            "rating_in_range": (c("satisfaction_rating") < 1) | (c("satisfaction_rating") > 5),
            "resolution_only_when_closed": c("resolution_time").isNotNull() & (c("status") != "Closed"),
            "resolution_after_interaction": c("resolution_time") < c("interaction_date"),
            "category_only_for_complaints": (F.length("complaint_category") > 0)
            & (c("interaction_type") != "Keluhan"),
        },
        "sales_activity": {
            "sale_only_when_completed": c("resulted_in_sale") & (c("status") != "Completed"),
        },
        "claim": {
            "decision_matches_status": _differs(
                c("decision_date").isNotNull(), c("status") != "Submitted"
            ),
            "approved_amount_matches_status": _differs(
                c("approved_amount").isNotNull(), c("status").isin("Approved", "Paid")
            ),
            "rejection_reason_matches_status": _differs(
                c("rejection_reason").isNotNull(), c("status") == "Rejected"
            ),
        },
        "marketing_program": {"end_not_before_start": c("end_date") < c("start_date")},
        "insurance_policy": {},
        "investment": {},
    }
    for table, column in ID_COLUMNS.items():
        rules[table]["id_max_20"] = F.length(column) > MAX_ID_LENGTH
    parts = [quality.rule_violations(t, sources.read(t), r) for t, r in rules.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scd2_intervals(dims: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Interval checks for ``{dimension: (rows, business key, surrogate key)}``."""
    parts = [quality.scd2_interval_checks(n, df, bk, key) for n, (df, bk, key) in dims.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_dimensions(wh: Warehouse, tables: tuple[str, ...]) -> dict[str, tuple[DataFrame, str, str]]:
    return {t: (wh.read(t), SPECS[t].business_key, SPECS[t].key) for t in tables}
