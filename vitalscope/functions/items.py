"""Item codes of the model variables and the column expressions that map them.

The lookup is tiny and fixed, so it is expressed as a literal map inside the
plan (no join, no broadcast).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bedside chart items per model variable (chartevents, data_type 'vital').
VITAL_ITEMS: dict[int, str] = {
    220045: "HR",
    220210: "RR",
    224690: "RR",
    220277: "SpO2",
    220179: "SBP",
    220050: "SBP",
    220180: "DBP",
    220051: "DBP",
    223835: "FiO2",
    227009: "FiO2",
    227010: "FiO2",
}

# Blood-gas lab items per model variable (labevents, data_type 'abg').
LAB_ITEMS: dict[int, str] = {
    50820: "pH",
    50821: "PaO2",
    50818: "PaCO2",
    50882: "HCO3",
}

# The ten measured variables, in feature-table order.
VARIABLES: list[str] = ["HR", "RR", "SpO2", "SBP", "DBP", "FiO2", "pH", "PaO2", "PaCO2", "HCO3"]

# Derived indices computed on the wide table, in output order.
DERIVED: list[str] = ["MAP", "PP", "SHOCK_INDEX", "MSI", "PF_RATIO", "AA_GRADIENT", "ROX", "RDI"]

# The series summarised by the per-entity time-series statistics.
SERIES_VARIABLES: list[str] = ["HR", "RR", "SpO2", "SBP", "DBP", "MAP", "PP", "SHOCK_INDEX", "PF_RATIO"]

# Heart-rate and SpO2 items used by the simple bedside risk scores.
HEART_RATE_ITEM = 220045
SPO2_ITEM = 220277

# Chest-tube placement: the fixed procedure item and the ICD-9 procedure codes.
CHEST_TUBE_ITEM = 225433
CHEST_TUBE_ICD9 = ["3491", "3404"]


def _literal_map(mapping: dict[int, str]) -> Column:
    pairs: list[Column] = []
    for code, name in mapping.items():
        pairs += [F.lit(code), F.lit(name)]
    return F.create_map(*pairs)


def variable_of(itemid: str | Column = "itemid") -> Column:
    """Model variable of an item code; ``unknown_<itemid>`` for any other item."""
    c = F.col(itemid) if isinstance(itemid, str) else itemid
    known = _literal_map({**VITAL_ITEMS, **LAB_ITEMS})
    return F.coalesce(F.try_element_at(known, c), F.concat(F.lit("unknown_"), c.cast("string")))
