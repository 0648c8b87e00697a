"""Jobs and queries: compositions of operators over the input tables.

``plans.ingest`` is the writing job (ledger, registry, quarantine);
``plans.queries`` holds one function per named query, each taking a
``SparkSession`` and the folder of input tables and returning a DataFrame.
"""
