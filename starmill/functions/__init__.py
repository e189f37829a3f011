"""Column-level building blocks (casts, keys, codes, labels, dates)."""

from starmill.functions.columns import (
    classify_deal,
    date_spine,
    fill_default,
    key_text,
    map_labels,
    month_start,
    normalize_code,
    normalize_email,
    normalize_label,
    parse_amount,
    row_hash,
    safe_cast,
    safe_divide,
    sla_bucket,
    strict_cast,
    surrogate_key,
    to_utc_instant,
    utc_date,
    utc_wall,
    version_id,
)

__all__ = [
    "classify_deal",
    "date_spine",
    "fill_default",
    "key_text",
    "map_labels",
    "month_start",
    "normalize_code",
    "normalize_email",
    "normalize_label",
    "parse_amount",
    "row_hash",
    "safe_cast",
    "safe_divide",
    "sla_bucket",
    "strict_cast",
    "surrogate_key",
    "to_utc_instant",
    "utc_date",
    "utc_wall",
    "version_id",
]
