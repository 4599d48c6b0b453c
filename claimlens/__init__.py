"""claimlens: healthcare claims cost and utilization analytics on Spark.

The package turns five raw claims tables (patients, payers, encounters,
conditions and claim-line transactions) into cleaned encounter- and
patient-level cost models, and reports where spend concentrates.  Every
operator is a plain function from DataFrames to a DataFrame built from
Spark's own expressions, so Catalyst plans it and the same code runs on a
laptop or a cluster.
"""

__version__ = "0.1.0"
