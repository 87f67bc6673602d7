"""Spark jobs for closed-trade journals.

Broker exports of closed trades are parsed, cleaned, tagged with an outcome and a
strategy, and reported as KPIs, profit by period, equity curves, box-plot statistics
and trade statements. Every operator is a ``DataFrame -> DataFrame`` transformation
built from Spark's own functions, so Catalyst plans and distributes the work.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
