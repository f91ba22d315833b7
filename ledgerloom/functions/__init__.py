"""Column expressions: keys, text cleansing, parsing, money and calendar."""
