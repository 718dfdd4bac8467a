"""Jobs and named queries: each reads the tables under a root folder and
returns a DataFrame (or writes a table), composing the operators."""
