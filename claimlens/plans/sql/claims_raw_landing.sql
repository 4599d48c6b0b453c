SELECT * FROM {{load_row_counts}} t
