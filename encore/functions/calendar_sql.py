"""Calendar parts written in plain SQL (DuckDB dialect) for the reference SQL of the queries.

``{t}`` is the timestamp expression.  ISO week via ``weekofyear``; calendar year.
"""

CALENDAR_DUCK = (
    "CAST(hour({t}) AS INTEGER) AS hour, CAST(day({t}) AS INTEGER) AS day, "
    "CAST(weekofyear({t}) AS INTEGER) AS week, CAST(month({t}) AS INTEGER) AS month, "
    "CAST(year({t}) AS INTEGER) AS year"
)
