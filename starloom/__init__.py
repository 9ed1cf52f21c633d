"""Build a sales star schema from raw CRM and ERP extracts with Spark DataFrames."""
