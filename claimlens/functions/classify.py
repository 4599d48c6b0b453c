"""Payer classes and age bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payer classes, in the order the rules test them.
PAYER_TYPES = ("Uninsured", "Government", "Private")

# Age band labels and their exclusive upper edges; the last band is open.
AGE_BANDS = (("0-17", 18), ("18-34", 35), ("35-49", 50), ("50-64", 65))
OPEN_AGE_BAND = "65+"

# The ten sites of care (encounter classes) of a claims export.
ENCOUNTER_CLASSES = ("ambulatory", "wellness", "outpatient", "emergency", "inpatient",
                     "urgentcare", "home", "virtual", "hospice", "snf")


def payer_type(name: Column, ownership: Column) -> Column:
    """'Uninsured' for NAME 'NO_INSURANCE', else 'Government' for OWNERSHIP
    'GOVERNMENT', else 'Private'.

    The tests are exact and case-sensitive and the name test comes first.
    An unknown payer (NULL name and ownership) is 'Private'.
    """
    return (F.when(name == F.lit("NO_INSURANCE"), F.lit("Uninsured"))
            .when(ownership == F.lit("GOVERNMENT"), F.lit("Government"))
            .otherwise(F.lit("Private")))


def age_band(age: Column) -> Column:
    """Age band label.  A negative age falls in '0-17' and a NULL age in '65+'."""
    expr = None
    for label, upper in AGE_BANDS:
        cond = age < F.lit(upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OPEN_AGE_BAND))
