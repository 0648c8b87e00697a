"""DataFrame -> DataFrame operators over statements, ledger and registry."""
