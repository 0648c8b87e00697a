"""centwise: bank-statement ledger analytics on Apache Spark.

Statement exports are cleaned and validated, their unseen transactions are
added to a multi-account ledger held as exact integer cents, and daily
series (net worth, income, expenses) and audits are computed from that
ledger, all as DataFrame plans that Catalyst optimises and Spark runs in
parallel.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
