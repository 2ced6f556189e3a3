"""Column expressions: parsing delimited text, printing doubles, classifying keys."""
