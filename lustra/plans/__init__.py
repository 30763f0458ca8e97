"""Jobs of ``(spark, folder)``: read the feeds of one folder and run an operator over them.

Each job module also states, as DuckDB SQL over the feeds registered as views under their own
names, what its jobs return. The tests run both and compare.
"""
