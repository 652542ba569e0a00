"""Column builders: native Spark expressions for flags, parsing, encoding and statistics."""

from visitlens.functions.columns import (
    device_code,
    encode_by_vocabulary,
    in_list,
    page_type,
    percent,
    round_half_even,
    visit_hour,
    weekday_monday0,
)
from visitlens.functions.stats import chi2_upper_tail, chi2_yates, pearson

__all__ = [
    "chi2_upper_tail",
    "chi2_yates",
    "device_code",
    "encode_by_vocabulary",
    "in_list",
    "page_type",
    "pearson",
    "percent",
    "round_half_even",
    "visit_hour",
    "weekday_monday0",
]
