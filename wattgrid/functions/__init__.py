"""Column expressions: time parsing and formatting, number and text
formatting, and reading-message encoding and decoding."""
