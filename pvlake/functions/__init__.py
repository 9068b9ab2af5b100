"""Column expressions: lenient parsing of raw fields, time parts, referrer hosts and patterns."""
