"""Native column functions: parsing, id normalisation, rounding and time buckets."""

from pvlake.functions.columns import (
    clean_name,
    code_to_hex,
    day_of,
    day_start,
    digit_runs,
    epoch_ms,
    epoch_seconds,
    every_5_minutes,
    file_name,
    format_period,
    from_epoch_ms,
    hex_to_code,
    join_distinct,
    lenient_number,
    month_date,
    month_start,
    normalize_id,
    parse_ts,
    plant_of_path,
    round_half_away,
    safe_ratio,
    to_code,
    zero_if_null,
)
from pvlake.functions.labels import normalize_label, padded_key

__all__ = [
    "clean_name", "code_to_hex", "day_of", "day_start", "digit_runs", "epoch_ms",
    "epoch_seconds", "every_5_minutes", "file_name", "format_period", "from_epoch_ms",
    "hex_to_code", "join_distinct", "lenient_number", "month_date",
    "month_start", "normalize_id", "normalize_label", "padded_key", "parse_ts",
    "plant_of_path", "round_half_away", "safe_ratio", "to_code", "zero_if_null",
]
