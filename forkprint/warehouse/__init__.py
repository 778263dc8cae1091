"""The star schema warehouse: four dimension tables, three fact tables, storage and data quality checks."""
