"""Jobs composed from the operators: the sales star schema, reports and ingestion flows."""
