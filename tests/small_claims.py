"""A claims export small enough to work every report out by hand; all rows are made up.

Visit e1 has half a cent too much, e2 no coverage, e3 more coverage than cost,
and e4 an unknown patient and payer, no site and junk for a cost.
"""

from __future__ import annotations

TABLES = {
    "patients": ("Id string, GENDER string, BIRTHDATE string, DEATHDATE string",
                 [("p1", "F", "1950-03-01", None), ("p2", "M", "2010-06-15", ""), ("p3", None, "", None)]),
    "payers": ("Id string, NAME string, OWNERSHIP string",
               [("y1", "NO_INSURANCE", "NO_INSURANCE"), ("y2", "State", "GOVERNMENT"), ("y3", "Acme", None)]),
    "encounters": ("Id string, PATIENT string, START string, STOP string, ENCOUNTERCLASS string, PAYER string, TOTAL_CLAIM_COST string, PAYER_COVERAGE string",
                   [("e1", "p1", "2020-01-01T00:00:00Z", "2020-01-01T12:00:00Z", "inpatient", "y2", "100.005", "60"),
                    ("e2", "p1", "2021-03-01T00:00:00Z", "2021-03-03T00:00:00Z", "home", "y1", " 50.00 ", ""),
                    ("e3", "p2", "2021-05-05 10:00:00", None, "home", "y3", "10", "15.00"),
                    ("e4", "p9", "2020-02-02T00:00:00Z", "junk", None, "y9", "N/A", "1")]),
    "conditions": ("PATIENT string, ENCOUNTER string, START string, STOP string, CODE string, DESCRIPTION string",
                   [("p1", "e1", "2020-01-01", None, "7", "Ache"), ("p1", "e2", "2021-03-01", "", "7", "Ache"), ("p2", "e3", "2021-05-05", None, "7", "Ache"),
                    ("p2", "e3", "2021-05-05", None, "8", "Burn"), ("p2", "gone", "2021-05-05", None, "8", "Burn")]),
    "claims_transactions": ("ID string, CHARGEID long, PATIENTID string, APPOINTMENTID string, TYPE string, PROCEDURECODE string, NOTES string, AMOUNT string, PAYMENTS string, "
                            "ADJUSTMENTS string, TRANSFERS string, OUTSTANDING string, FROMDATE string, TODATE string",
                            [("t1", 1, "p1", "e1", "CHARGE", "01", "scan", "80.00", None, None, None, "80.00", "2020-01-01T00:00:00Z", "2020-01-01T00:00:00Z"),
                             ("t2", 1, "p1", "e1", "PAYMENT", "01", "Scan", None, "60.00", None, None, "20.00", "2020-01-01T00:00:00Z", "2020-02-01T00:00:00Z"),
                             ("t3", 2, "p1", "e2", "CHARGE", "", "visit", "20", None, None, None, "20", "2021-03-01T00:00:00Z", "2021-03-01T00:00:00Z"),
                             ("t4", 3, "p2", "e3", "CHARGE", None, "visit", "x", None, None, None, None, "2021-05-05T00:00:00Z", "2021-05-05T00:00:00Z"),
                             ("t5", 4, "p2", "e3", "CHARGE", "01", "scan", "20.00", None, None, None, "5.00", "2021-05-05T00:00:00Z", "2021-05-05T00:00:00Z")]),
}


def write_small_claims(spark, folder: str) -> str:
    """Write the five tables as Parquet into ``folder``."""
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
