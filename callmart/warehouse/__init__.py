"""The star schema: deduplicated and priced call records, customer and date dimensions, and data quality checks."""
