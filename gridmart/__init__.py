"""gridmart: retail sales analytics under scheduled power cuts, on Spark.

The package validates and cleans raw sales, product, store and outage-calendar
feeds, builds a star schema with a monthly revenue mart, runs declarative data
quality checks, answers revenue and outage-impact reports and exports marts for
BI tools. Every operator is a function from DataFrames to a DataFrame, so a
caller can compose them into one logical plan and let Catalyst optimise it.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
