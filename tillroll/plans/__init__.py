"""Jobs that read inputs, run the operators and store their results."""
