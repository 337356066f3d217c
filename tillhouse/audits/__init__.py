"""Data quality reports for the feeds, the vault and the incremental marts."""
