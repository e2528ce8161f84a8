SELECT records.*, region FROM records LEFT JOIN state_regions USING (state)
