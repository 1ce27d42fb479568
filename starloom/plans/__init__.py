"""Query plans: profiling, the snowflake load, marts and the star."""
