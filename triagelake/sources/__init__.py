"""Reading and writing session data: document exports, landed extraction
files, curated Parquet tables and JSON landings."""
