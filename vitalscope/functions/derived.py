"""Derived cardio-respiratory indices as column expressions.

Applied to the wide table in a fixed order: pressure indices first, then the
percent-to-fraction rule for FiO2/SpO2, then the oxygenation indices that use
the converted values.  Any null input or zero denominator gives null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Alveolar-arterial gradient constant: FiO2 * (760 - 47) mmHg.
AA_PRESSURE = 713.0


def _div(a, b):
    return F.try_divide(a, b)


def with_derived(wide: DataFrame) -> DataFrame:
    c = F.col
    out = (wide
           .withColumn("MAP", c("DBP") + (c("SBP") - c("DBP")) / 3)
           .withColumn("PP", c("SBP") - c("DBP"))
           .withColumn("SHOCK_INDEX", _div(c("HR"), c("SBP")))
           .withColumn("MSI", _div(c("HR"), c("MAP")))
           .withColumn("FiO2", F.when(c("FiO2") > 1, c("FiO2") / 100).otherwise(c("FiO2")))
           .withColumn("SpO2", F.when(c("SpO2") > 1, c("SpO2") / 100).otherwise(c("SpO2")))
           .withColumn("PF_RATIO", _div(c("PaO2"), c("FiO2")))
           .withColumn("AA_GRADIENT", c("FiO2") * AA_PRESSURE - c("PaCO2") / 0.8 - c("PaO2"))
           .withColumn("ROX", _div(_div(c("SpO2"), c("FiO2")), c("RR")))
           .withColumn("RDI", _div(c("RR"), c("SpO2")) * 100))
    return out
