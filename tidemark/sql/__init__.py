"""SQL statements of what the jobs return, written for DuckDB over the raw tables.

Each constant states what one job returns, in plain SQL over views named
after the raw tables (``watchlist``, ``bars``, ``corp_actions``, ...). The
test suite runs them in DuckDB and compares the results with the Spark jobs.
They are independent restatements (window ranks, self-joins, inequality
joins), not translations of the Spark plans.
"""
