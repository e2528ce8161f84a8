SELECT * FROM literal_lines
