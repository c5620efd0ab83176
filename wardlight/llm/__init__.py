"""Text corpus preprocessing for language model training.

Each operator takes DataFrames and reads only its documented columns, so other columns can have any name.
Null text is treated as empty. :mod:`wardlight.llm.queries` applies the operators to a directory of tables.
Nothing else in the library depends on this package.
"""
