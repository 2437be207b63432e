"""Relational operators of the engine: loading, dimensions, sales, scope,
parameters, exceptions and the rule book."""
