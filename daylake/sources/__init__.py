"""Data sources and sinks: landing directories, the ingestion ledger, tables and the catalog."""
