"""Reusable DataFrame-to-DataFrame operators: log parsing, lookup joins,
grouped counts, orders, unions, sessions, sequence maxima and quantiles."""
