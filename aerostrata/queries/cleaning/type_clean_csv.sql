SELECT * FROM typed_rows
