"""Parse delivered CSV files, each using its own header. The input has one row per file, with content in ``csv_text``."""
