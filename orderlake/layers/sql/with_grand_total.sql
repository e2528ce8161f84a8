SELECT *, sum(total_amount) OVER () AS total_sales FROM literal_lines
