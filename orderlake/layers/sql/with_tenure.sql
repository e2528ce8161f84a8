SELECT *, (DATE '2025-01-01' - registration_date)::INTEGER AS tenure FROM records
