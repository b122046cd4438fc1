"""Column expressions shared by the loaders, metrics and reports.

Every function here returns a native Spark ``Column``: they run inside
whole-stage code generation on the executors and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wall-clock format of the wide exports: year.month.day hour:minute, with or
# without zero padding ("2019.03.07 06:05" and "2019.3.7 6:05" are equal).
TIMESTAMP_PATTERN = "yyyy.M.d H:m"

# Zone-free origin used to turn TIMESTAMP_NTZ values into epoch numbers.
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Text that counts as a plain number: optional sign, digits with an optional
# decimal point, optional exponent.  Decimal commas, "n/a", "1d" and "NaN" do
# not match and therefore become NULL.
NUMERIC_TEXT = r"^\s*[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?\s*$"

# German letters spelled out when cleaning ticket-sheet headers.
TRANSLITERATIONS = [
    ("ä", "ae"), ("ö", "oe"), ("ü", "ue"), ("ß", "ss"),
    ("Ä", "Ae"), ("Ö", "Oe"), ("Ü", "Ue"),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ts(c: Column | str) -> Column:
    """Parse export time text into TIMESTAMP_NTZ; unparseable text fails the job.

    The explicit ``raise_error`` keeps the failure even when ANSI mode is off,
    where the parser would otherwise return NULL.
    """
    c = _col(c)
    parsed = F.to_timestamp_ntz(c, F.lit(TIMESTAMP_PATTERN))
    return F.when(c.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("unparseable timestamp: "), c))
                  ).otherwise(parsed).cast("timestamp_ntz")


def digit_runs(c: Column | str) -> Column:
    """Array of the decimal digit runs in the text of ``c``."""
    return F.regexp_extract_all(_col(c).cast("string"), F.lit(r"(\d+)"), 1)


def _pad(part: Column, width: int) -> Column:
    # lpad cuts longer input, so pad to at least the input's own length.
    return F.lpad(part, F.greatest(F.length(part), F.lit(width)), "0")


def normalize_id(c: Column | str) -> Column:
    """``INV aa.bb.ccc`` from the first three digit runs of a label.

    Parts are zero-padded to widths 2, 2 and 3 but never cut, so
    ``123.4.5678`` gives ``INV 123.04.5678``.  Fewer than three runs give NULL.
    """
    runs = digit_runs(c)
    a, b, d = (F.get(runs, i) for i in range(3))
    return F.when(F.size(runs) >= 3,
                  F.concat(F.lit("INV "), _pad(a, 2), F.lit("."), _pad(b, 2), F.lit("."), _pad(d, 3)))


def clean_name(c: Column | str) -> Column:
    """Header cleaning: spell out umlauts, non-word runs to ``_``, trim ``_``, lower-case.

    ``(?U)`` makes ``\\W`` Unicode-aware so letters such as é survive.
    """
    out = _col(c)
    for src, dst in TRANSLITERATIONS:
        out = F.replace(out, F.lit(src), F.lit(dst))
    out = F.regexp_replace(out, r"(?U)\W+", "_")
    out = F.regexp_replace(out, r"^_+|_+$", "")
    return F.lower(out)


def lenient_number(c: Column | str) -> Column:
    """Double from a number or plain numeric text; anything else is NULL."""
    c = _col(c).cast("string")
    return F.when(c.rlike(NUMERIC_TEXT), F.trim(c).try_cast("double"))


def to_code(c: Column | str) -> Column:
    """Round half to even and cast to a 64-bit code (error and state codes)."""
    return F.bround(_col(c), 0).cast("long")


def day_of(ts: Column | str) -> Column:
    """Calendar date of a zone-free timestamp."""
    return F.to_date(_col(ts))


def month_date(ts: Column | str) -> Column:
    """First day of the calendar month, as a DATE."""
    return F.trunc(F.to_date(_col(ts)), "month")


def month_start(ts: Column | str) -> Column:
    """First instant of the calendar month, as TIMESTAMP_NTZ (zone-free)."""
    return month_date(ts).cast("timestamp_ntz")


def day_start(ts: Column | str) -> Column:
    """First instant of the calendar day, as TIMESTAMP_NTZ (zone-free)."""
    return F.to_date(_col(ts)).cast("timestamp_ntz")


def round_half_away(x: Column | str, places: int) -> Column:
    """Round half away from zero as ``round(x * 10^n) / 10^n`` on the double.

    Scaling first rounds the binary value: 1.005 (stored just below it)
    gives 1.0 at two places, where rounding its decimal text would give 1.01.
    """
    scale = float(10 ** places)
    return F.round(_col(x) * F.lit(scale), 0) / F.lit(scale)


def safe_ratio(a: Column | str, b: Column | str) -> Column:
    """``a / b`` that is NULL when ``b`` is 0 or NULL, in any ANSI mode."""
    return F.try_divide(_col(a), _col(b))


def zero_if_null(x: Column | str) -> Column:
    """``x``, or 0 where it is NULL."""
    return F.coalesce(_col(x), F.lit(0))


def format_period(ts: Column | str) -> Column:
    """``yyyy-MM`` label of a timestamp or date."""
    return F.date_format(_col(ts), "yyyy-MM")


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 of a TIMESTAMP_NTZ, independent of the session zone."""
    return F.expr(f"timestampdiff(SECOND, {_EPOCH}, {_sql_ref(ts)})")


def epoch_ms(ts: Column | str) -> Column:
    """Milliseconds since 1970-01-01, reading the zone-free value as UTC."""
    return F.expr(f"timestampdiff(MILLISECOND, {_EPOCH}, {_sql_ref(ts)})")


def from_epoch_ms(ms: Column | str) -> Column:
    """Inverse of :func:`epoch_ms`."""
    return F.expr(f"timestampadd(MILLISECOND, {_sql_ref(ms)}, {_EPOCH})")


def _sql_ref(c: Column | str) -> str:
    if isinstance(c, str):
        return "`" + c.replace("`", "``") + "`"
    raise TypeError("pass a column name")


def hex_to_code(c: Column | str) -> Column:
    """Decimal value of a hex code such as ``0A0013`` (655379); NULL if not hex."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9A-Fa-f]+$"), F.conv(c, 16, 10).cast("long"))


def code_to_hex(c: Column | str) -> Column:
    """Six-digit upper-case hex of a decimal code."""
    h = F.upper(F.hex(_col(c)))
    return F.lpad(h, F.greatest(F.length(h), F.lit(6)), "0")


def join_distinct(c: Column | str, sep: str = " + ") -> Column:
    """Aggregate: sorted distinct non-NULL values joined by ``sep``; empty if none."""
    return F.array_join(F.array_sort(F.collect_set(_col(c))), sep)


def plant_of_path(path: Column | str) -> Column:
    """Plant code: the path segment after ``plants/``."""
    return F.regexp_extract(_col(path), r"plants/([^/]+)/", 1)


def file_name(path: Column | str) -> Column:
    """Last path segment of a workbook path."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def every_5_minutes(ts: Column | str) -> Column:
    """True when the minute of ``ts`` is on the 5-minute grid (seconds are 0)."""
    ts = _col(ts)
    return (F.minute(ts) % 5 == 0) & (F.second(ts) == 0)
