"""Column expressions built from Spark's own functions (no Python UDFs)."""

from vitrine.functions.text import strip_text, title_case, clean_title, clean_upper
from vitrine.functions.values import (
    money,
    money_avg,
    money_sum,
    null_if_future,
    null_unless_positive,
    null_unless_non_negative,
    parse_timestamp,
    strict_cast,
    in_domain_or,
)

__all__ = [
    "strip_text", "title_case", "clean_title", "clean_upper", "money", "money_avg",
    "money_sum", "null_if_future", "null_unless_positive", "null_unless_non_negative",
    "parse_timestamp", "strict_cast", "in_domain_or",
]
