"""Reports on data quality, privacy, star schema health and the insured portfolio."""
