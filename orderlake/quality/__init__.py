"""Data quality checks for rows that cleaning and joins would silently change, drop or duplicate."""
