"""Column expressions: title rules, match keys, track field conversions."""
