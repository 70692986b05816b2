"""Column expressions: typing raw text, rate arithmetic and JSON payload inspection."""
