SELECT CAST(max(length(description)) AS INTEGER) AS max_description_length FROM invoice_lines
