"""Fault codes: dictionary lookups, severity rules and per-code summaries.

The error dictionary is one shared workbook of fixed size, so joins against
it broadcast it.  Severity rules are constants compiled into a ``CASE``
expression, which classifies rows without any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvlake.operators.runs import runs

SLOT_HOURS = 5 / 60.0

# Validated fault rules: (severity, hex codes, description texts, action).
# A listed hex decides first; otherwise the first listed text found in the
# description (ignoring case) decides, in this order.
FAULT_RULES: list[tuple[str, list[str], list[str], str]] = [
    ("critical", ["0A0013", "0A010C", "0A0114", "0A0115"], [],
     "Stop the inverter, no remote restart; a safety-trained technician tests the DC insulation"),
    ("critical", ["0A0117"], [], "Replace the insulation monitor"),
    ("critical", ["0A0106"], [], "Inspect the power unit's control voltage supply"),
    ("warning", ["0A0102", "0A0105"], [], "Clean the air filters and inspect that heatsink's cooler"),
    ("warning", ["0A0103", "0A0104"], [], "Check ambient temperature and airflow in the enclosure"),
    ("warning", ["0A200D"], [], "Inspect the cooling system"),
    ("warning", ["0A0011"], [], "Watch; call the grid operator if it recurs"),
    ("warning", ["0A0018", "0A0019"], [], "Check the grid voltage limits and the transformer tap"),
    ("warning", ["0A011B"], [], "Inspect the strings and shading (low DC-link voltage)"),
    ("warning", [], ["Hochsetzsteller"], "Inspect the boost converter and the string balance"),
    ("warning", [], ["Asymmetrie im Zwischenkreis"], "Check the string balance of the DC link"),
    ("warning", [], ["Fehler quittiert, obwohl nicht zulässig"], "Check the operator logs for the reset"),
    ("info", ["0A000D", "0A000E", "0A0012"], [], "Watch; grid voltage or frequency events are usually external"),
    ("info", [], ["Starting/Standby", "reservierte Fehler Meldung"], "Watch how often it occurs"),
]


def _rule_case(hex_col: Column, desc_col: Column, pick: int) -> Column:
    """CASE over the rules returning the severity (pick=0) or the action (pick=3)."""
    out = None
    for rule in FAULT_RULES:
        for code in rule[1]:
            cond = hex_col == code
            out = F.when(cond, F.lit(rule[pick])) if out is None else out.when(cond, F.lit(rule[pick]))
    lowered = F.lower(desc_col)
    for rule in FAULT_RULES:
        for text in rule[2]:
            cond = lowered.contains(text.lower())
            out = out.when(cond, F.lit(rule[pick]))
    return out


def severity(hex_col: Column, desc_col: Column) -> Column:
    return _rule_case(hex_col, desc_col, 0)


def action(hex_col: Column, desc_col: Column) -> Column:
    return _rule_case(hex_col, desc_col, 3)


def classify_codes(dim_error_desc: DataFrame) -> DataFrame:
    """Each dictionary row with severity and action (NULL when no rule matches)."""
    h, d = F.col("hex"), F.col("description")
    return dim_error_desc.select("error_code", "hex", "description",
                                 severity(h, d).alias("severity"), action(h, d).alias("action"))


def one_listing_per_code(listings: DataFrame, cols: list[str]) -> DataFrame:
    """For codes listed more than once, the listing with the least (hex, description)."""
    best = F.min(F.struct("hex", "description", *[c for c in cols if c not in ("hex", "description")]))
    return (listings.where(F.col("error_code").isNotNull())
            .groupBy("error_code").agg(best.alias("_b"))
            .select("error_code", *[F.col("_b." + c).alias(c) for c in cols]))


def classify_faults(fault_events: DataFrame, dim_error_desc: DataFrame) -> DataFrame:
    """Every fault row with hex, description and severity of its code's listing."""
    listing = one_listing_per_code(classify_codes(dim_error_desc), ["hex", "description", "severity"])
    return (fault_events.join(F.broadcast(listing), "error_code", "left")
            .select("plant", "ts", "inverter_id", "error_code", "hex", "description", "severity"))


def describe_faults(fault_events: DataFrame, dim_error_desc: DataFrame) -> DataFrame:
    """Each fault row paired with every dictionary row of its code; unknown codes kept."""
    desc = dim_error_desc.select("error_code", "component", "hex", "description")
    return (fault_events.join(F.broadcast(desc), "error_code", "left")
            .select("plant", "ts", "inverter_id", "error_code", "op_state", "component", "hex", "description"))


def codes_for_hex(dim_error_desc: DataFrame, hex_code: str) -> DataFrame:
    return dim_error_desc.where(F.col("hex") == hex_code)


def faults_for_hex(fault_events: DataFrame, dim_error_desc: DataFrame, hex_code: str) -> DataFrame:
    """Fault rows whose code the dictionary lists under ``hex_code`` (each row once)."""
    codes = codes_for_hex(dim_error_desc, hex_code).select("error_code")
    return fault_events.join(F.broadcast(codes), "error_code", "left_semi").select(
        "plant", "ts", "inverter_id", "error_code", "op_state")


def incidents(fault_events: DataFrame) -> DataFrame:
    """Runs of consecutive 5-minute slots with the same code on one inverter."""
    slots = fault_events.select("plant", "inverter_id", "error_code", "ts").distinct()
    r = runs(slots, ["plant", "inverter_id", "error_code"])
    return r.select("plant", "inverter_id", "error_code", "start_ts", "end_ts",
                    F.col("n_slots").cast("int").alias("n_slots"),
                    (F.col("n_slots") * SLOT_HOURS).alias("hours"))
