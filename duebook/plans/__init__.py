"""Query plans built from the operators: the rule book, run handling and the
read-side reports."""
