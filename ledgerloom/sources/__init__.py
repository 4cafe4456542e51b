"""Reading ERP extracts: Parquet folders, JDBC range extracts, ledger conforming."""
