"""Data ingestion: audits, data dictionary extracts, database copies and uploaded workbooks."""
