"""starloom: a PySpark engine for dimensional sales analytics.

It loads a wide, denormalised sales feed (typed staging tables, CSV exports or
JSON messages), profiles and checks it, normalises it into snowflake and star
schemas with stable surrogate keys, keeps the star current with Structured
Streaming upserts, and computes and publishes sales marts.  Everything runs as
DataFrame plans so Catalyst and AQE choose the physical strategy.
"""

__version__ = "0.1.0"
