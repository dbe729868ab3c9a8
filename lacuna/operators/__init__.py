"""Generic DataFrame operators that take column names as arguments and are not tied to a specific table."""
