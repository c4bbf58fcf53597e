"""DataFrame operators: cleaning, profiling, keys, dimensions, facts, checks, reports."""
