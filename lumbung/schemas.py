"""Declared schemas of the operational source tables and of the warehouse tables.

Sources are always read with these schemas, never inferred, so a drifted extract fails loudly
instead of silently changing types. Column names follow the operational system (Indonesian),
so the same extracts load unchanged and the dashboard headers stay the same.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

_TYPES = {
    "long": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
}


def _type(name: str) -> T.DataType:
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", name)
    return T.DecimalType(int(m.group(1)), int(m.group(2))) if m else _TYPES[name]


def _schema(spec: str) -> T.StructType:
    """Schema from ``"name type, name type, ..."`` (works before any Spark session exists)."""
    fields = re.findall(r"(\w+) (decimal\(\d+,\d+\)|\w+)", spec)
    return T.StructType([T.StructField(n, _type(t), True) for n, t in fields])


# Operational source tables.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "policyholder": _schema(
        "customer_id long, nama string, tanggal_lahir date, alamat string, "
        "referral_code string, tanggal_daftar date"
    ),
    "policyholder_update": _schema(
        "customer_id long, nama string, tanggal_lahir date, alamat string, "
        "referral_code string, tanggal_daftar date, extract_date date, seq long"
    ),
    "insurance_product": _schema(
        "product_id long, nama_product string, jenis_product string, manfaat string, "
        "premi_dasar decimal(12,2)"
    ),
    "product_update": _schema(
        "product_id long, nama_product string, jenis_product string, manfaat string, "
        "premi_dasar decimal(12,2), extract_date date"
    ),
    "employee": _schema(
        "employee_id long, nama string, tanggal_lahir date, alamat string, jabatan string, "
        "department string, tanggal_masuk date"
    ),
    "marketing_program": _schema(
        "program_id long, nama_program string, start_date date, end_date date, "
        "target decimal(15,2), description string, jenis_program string, budget decimal(15,2)"
    ),
    "insurance_policy": _schema(
        "policy_id string, customer_id long, product_id long, tanggal_mulai date, "
        "tanggal_berakhir date, status string, premium decimal(12,2), payment_frequency string, "
        "payment_method string, sum_assured decimal(15,2)"
    ),
    "policy_update": _schema(
        "policy_id string, customer_id long, product_id long, tanggal_mulai date, "
        "tanggal_berakhir date, status string, premium decimal(12,2), payment_frequency string, "
        "payment_method string, sum_assured decimal(15,2), extract_date date, seq long"
    ),
    "claim": _schema(
        "claim_id string, policy_id string, claim_date date, claim_type string, "
        "claim_description string, claim_amount decimal(15,2), status string, "
        "decision_date date, approved_amount decimal(15,2), rejection_reason string"
    ),
    "sales_activity": _schema(
        "activity_id string, employee_id long, customer_id long, product_id long, "
        "program_id long, activity_date date, activity_type string, activity_channel string, "
        "duration_minutes int, status string, notes string, resulted_in_sale boolean, "
        "follow_up_date date"
    ),
    "investment": _schema(
        "investment_id string, policy_id string, investment_type string, risk_level string, "
        "investment_date date, amount decimal(15,2), fund_manager string, "
        "initial_nav decimal(12,2), units_purchased decimal(15,4)"
    ),
    "investment_return": _schema(
        "return_id string, investment_id string, return_date date, previous_nav double, "
        "current_nav decimal(12,2), return_percentage decimal(5,2), "
        "return_amount decimal(15,2), ytd_return decimal(7,2)"
    ),
    "service_interaction": _schema(
        "service_id string, customer_id long, employee_id long, policy_id string, "
        "interaction_date timestamp_ntz, interaction_type string, channel string, "
        "complaint_category string, description string, duration_minutes int, status string, "
        "resolution_time timestamp_ntz, satisfaction_rating int, follow_up_required boolean"
    ),
}

_AUDIT = "valid_from date, valid_to date, is_current boolean, batch_id string, " \
         "created_at timestamp_ntz, updated_at timestamp_ntz"

# Warehouse tables: five type 2 dimensions, the calendar and five facts.
WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_time": _schema(
        "time_key int, date_actual date, day_of_week int, day_name string, day_of_month int, "
        "day_of_year int, week_of_year int, month_actual int, month_name string, "
        "quarter_actual int, year_actual int, is_weekend boolean, is_holiday boolean, "
        "holiday_name string, fiscal_year int"
    ),
    "dim_customer": _schema(
        "customer_key long, customer_id long, nama string, tanggal_lahir date, alamat string, "
        "referral_code string, tanggal_daftar date, umur int, lama_menjadi_pelanggan int, "
        + _AUDIT
    ),
    "dim_product": _schema(
        "product_key long, product_id long, nama_product string, jenis_product string, "
        "manfaat string, premi_dasar decimal(12,2), kategori_premi string, " + _AUDIT
    ),
    "dim_employee": _schema(
        "employee_key long, employee_id long, nama string, tanggal_lahir date, alamat string, "
        "jabatan string, department string, tanggal_masuk date, umur int, masa_kerja int, "
        + _AUDIT
    ),
    "dim_marketing_program": _schema(
        "program_key long, program_id long, nama_program string, start_date date, "
        "end_date date, target decimal(15,2), description string, jenis_program string, "
        "budget decimal(15,2), program_status string, durasi_program int, " + _AUDIT
    ),
    "dim_policy": _schema(
        "policy_key long, policy_id string, customer_id long, product_id long, "
        "customer_key long, product_key long, tanggal_mulai date, tanggal_berakhir date, "
        "status string, status_polis string, durasi_polis int, " + _AUDIT
    ),
    "fact_registration": _schema(
        "registration_key long, policy_id string, customer_key long, product_key long, "
        "time_key int, policy_key long, premium_amount decimal(12,2), "
        "sum_assured decimal(15,2), policy_term int, referral_flag boolean, batch_id string, "
        "created_at timestamp_ntz"
    ),
    "fact_claim": _schema(
        "claim_key long, claim_id string, policy_key long, customer_key long, "
        "time_key_submitted int, time_key_decision int, claim_type string, "
        "claim_amount decimal(15,2), approved_amount decimal(15,2), status string, "
        "processing_days int, rejection_flag boolean, paid_flag boolean, batch_id string, "
        "created_at timestamp_ntz"
    ),
    "fact_sales_activity": _schema(
        "activity_key long, activity_id string, employee_key long, customer_key long, "
        "product_key long, program_key long, time_key int, activity_type string, "
        "activity_channel string, duration_minutes int, status string, "
        "resulted_in_sale boolean, follow_up_scheduled boolean, batch_id string, "
        "snapshot_date date, created_at timestamp_ntz"
    ),
    "fact_investment": _schema(
        "investment_key long, investment_id string, policy_key long, customer_key long, "
        "time_key_investment int, investment_type string, risk_level string, "
        "fund_manager string, initial_nav decimal(12,2), units_purchased decimal(15,4), "
        "amount decimal(15,2), return_percentage decimal(5,2), days_since_investment int, "
        "investment_status string, batch_id string, created_at timestamp_ntz, "
        "updated_at timestamp_ntz"
    ),
    "fact_customer_service": _schema(
        "service_key long, service_id string, customer_key long, employee_key long, "
        "policy_key long, time_key_interaction int, time_key_resolution int, "
        "interaction_type string, channel string, complaint_category string, "
        "duration_minutes int, status string, satisfaction_rating int, "
        "follow_up_required boolean, resolution_time_hours int, batch_id string, "
        "created_at timestamp_ntz"
    ),
}

DIMENSIONS = ("dim_customer", "dim_product", "dim_employee", "dim_marketing_program", "dim_policy")
# Each fact table and its date key (yyyymmdd), by whose months the table is stored.
FACT_DATES = {
    "fact_registration": "time_key",
    "fact_claim": "time_key_submitted",
    "fact_sales_activity": "time_key",
    "fact_investment": "time_key_investment",
    "fact_customer_service": "time_key_interaction",
}
FACTS = tuple(FACT_DATES)
# Load order of one daily run: calendar, independent dimensions, the policy dimension, facts.
WAREHOUSE_TABLES = ("dim_time",) + DIMENSIONS + FACTS


def columns(table: str) -> list[str]:
    """Column names of a warehouse table in declared order."""
    return WAREHOUSE_SCHEMAS[table].fieldNames()
