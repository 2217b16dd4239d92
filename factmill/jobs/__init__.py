"""Ready-made jobs for a call centre's data, built from the package's recipes and operators.

A job takes a session and the folder of the raw tables, and returns its result. Its recipes are in
``recipes/``, and ``sql/`` states the same result independently, in plain SQL.
"""
