"""Sales-pipeline analytics on Spark.

Cleans raw CRM exports (deals, sales teams, product catalog, customer accounts and a
display-name recode table) into one closed-deal fact table, derives monthly revenue
series and deal features, backtests revenue forecasts and win classifiers with Spark
MLlib, and publishes BI tables. Every job is a DataFrame plan, so it runs the same on a
laptop and on a cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
