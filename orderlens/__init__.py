"""orderlens: year-over-year sales reports over order lines, as Spark jobs.

Raw order text is cleaned into typed order lines; reports compare a year
with the year before by month, state, segment, ship mode, region and
category, rank members, and label values for display. Every job is a
DataFrame function made of built-in Spark expressions.
"""

__version__ = "0.1.0"
