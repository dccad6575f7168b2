"""DataFrame operators that Spark has no single built-in for.

Each is a composition of built-in relational operators: the binned range
join, the funnel aggregation, ranking helpers, keyed-table maintenance and
data-quality checks.
"""
