"""ledgerline: a Spark-native commerce lakehouse.

Raw operational tables, CSV feeds and clickstream lines are cleaned and
merged into Silver tables, modelled as a star schema (Gold) and reported on.
Every step is a DataFrame function, so Catalyst plans the whole chain.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "jobs"]
