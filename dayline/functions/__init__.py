"""Column-level expressions: parsing, calendar fields, event classes."""
