"""paywatch: payment and game-event monitoring on Spark.

Raw payment attempts are rolled into five-minute KPIs, scored against
time-of-day baselines, merged into incidents, sliced by dimension and error
code, ranked into root-cause cards, matched to actions and written up as
incident reports. Every operator is a function from DataFrames to a
DataFrame; the jobs in :mod:`paywatch.plans` wire them to tables.
"""

__version__ = "0.1.0"
