"""Column expressions shared by the models. All are native Spark expressions."""

from martworks.functions.text import (
    blank_to_null, is_json_object, normalize_phone, trim_unicode, snake_case, snake_case_expr,
)
from martworks.functions.dates import (
    age_group, tenure_status, parse_local_date, month_key, previous_period, business_date,
    AGE_GROUPS, CUSTOMER_STATUSES,
)
from martworks.functions.keys import case_number_from_path, case_file_name, period_from_path

__all__ = [
    "blank_to_null", "is_json_object", "normalize_phone", "trim_unicode", "snake_case", "snake_case_expr",
    "age_group", "tenure_status", "parse_local_date", "month_key", "previous_period",
    "business_date", "AGE_GROUPS", "CUSTOMER_STATUSES",
    "case_number_from_path", "case_file_name", "period_from_path",
]
