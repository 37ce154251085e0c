"""Text corpus preprocessing for language-model training. Nothing else in the library imports this.

Operators that add columns preserve all input rows and columns, except that an input column with
the same name as an output column is overwritten. Operators that return a new table read only the
specified columns. Null text is treated as an empty string, and empty input produces empty
output.
"""
