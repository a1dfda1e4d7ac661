"""Column-level functions: dates, text, numbers and JSON payload access."""
