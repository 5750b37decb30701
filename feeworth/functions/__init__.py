"""Column expressions: names, text parsing, calendar quarters, risk formulas and rates of return."""
