"""Ready-made queries. Each takes a session and a data folder, and returns a DataFrame.

The data folder holds the tables of `sources.tables.TABLES` and is only read. A query that runs a
whole job does so in a new lake inside the session's shared scratch folder.

Beside most queries stands a constant NAME_SQL, which states the same result independently, in
DuckDB's SQL over the same tables. The tests compare the two.
"""
