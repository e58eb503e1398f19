"""Column-expression helpers: text typing, dates, person attributes and gap trend codes."""
