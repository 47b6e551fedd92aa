"""Generic DataFrame operators that do not depend on specific table or column names.

Temporary columns are prefixed with an underscore and never appear in the output.
"""
