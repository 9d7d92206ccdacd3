"""Reports and analyses built from the operators, each with the DuckDB
statement of its result where one can state it."""
