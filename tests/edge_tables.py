"""A tiny claims export with every edge case the reports must handle.

The rows are made up for the tests: an orphan encounter (p9), an unknown
payer (y9), blank money, coverage above cost, a patient without visits, a
patient without a birth date, an orphan condition and charge lines with and
without codes.
"""

from __future__ import annotations

import os

import pandas as pd

PATIENTS = [("p1", "F", "1959-06-30"), ("p2", "M", "2006-12-01"), ("p3", "F", ""), ("p4", "M", "1990-01-01")]
PAYERS = [("y0", "NO_INSURANCE", "GOVERNMENT"), ("y1", "PublicPlan", "GOVERNMENT"), ("y2", "Acme", "PRIVATE")]
ENCOUNTERS = [
    ("e1", "p1", "2024-06-30T12:00:00Z", "inpatient", "y1", "1000.50", "800.00"),
    ("e2", "p1", "2023-01-15T08:00:00Z", "ambulatory", "y2", "200.00", ""),
    ("e3", "p2", "2022-03-01T09:30:00Z", "ambulatory", "y0", "100.00", "0.00"),
    ("e4", "p3", "2021-07-04T00:00:00Z", "ambulatory", "y9", "", ""),
    ("e5", "p9", "2020-02-29T23:59:59Z", "wellness", "y2", "50.00", "60.00"),
]
CONDITIONS = [("p1", "e1", "111", "Alpha"), ("p1", "e1", "222", "Beta"), ("p1", "e2", "111", "Alpha"),
              ("p2", "e3", "111", "Alpha"), ("p2", "e9", "333", "Gamma")]
CLAIMS = [("CHARGE", "007", "Scan", "100.25", ""), ("CHARGE", "007", "scan, repeat", "200.25", ""),
          ("CHARGE", "", "No code", "50.00", ""), ("CHARGE", "900", "Visit", "", ""),
          ("PAYMENT", "007", "Scan", "999.00", "280.40")]


def write_edge_tables(folder: str) -> str:
    """Write the five tables as Parquet (all text columns) into ``folder``."""
    frames = {
        "patients": pd.DataFrame(PATIENTS, columns=["Id", "GENDER", "BIRTHDATE"]),
        "payers": pd.DataFrame(PAYERS, columns=["Id", "NAME", "OWNERSHIP"]),
        "encounters": pd.DataFrame(ENCOUNTERS, columns=["Id", "PATIENT", "START", "ENCOUNTERCLASS", "PAYER",
                                                        "TOTAL_CLAIM_COST", "PAYER_COVERAGE"]),
        "conditions": pd.DataFrame(CONDITIONS, columns=["PATIENT", "ENCOUNTER", "CODE", "DESCRIPTION"]),
        "claims_transactions": pd.DataFrame(CLAIMS, columns=["TYPE", "PROCEDURECODE", "NOTES", "AMOUNT",
                                                             "PAYMENTS"]),
    }
    for name, frame in frames.items():
        frame.to_parquet(os.path.join(folder, f"{name}.parquet"), index=False)
    return folder
