"""Jobs of ``(spark, root)``: read the raw tables under ``root`` and run operators.

Each job returns the DataFrame of one result, with the columns named in
its docstring. Parameters such as dates and look-back windows are keyword
arguments with the defaults a scheduled run uses.
"""
