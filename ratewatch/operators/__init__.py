"""Relational building blocks and analytic operators, all DataFrame -> DataFrame."""
