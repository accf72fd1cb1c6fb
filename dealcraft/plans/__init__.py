"""End-to-end plans: the closed-deal master, BI marts, reports, forecasts and classifiers.

Functions named like a table take ``(spark, data_dir)`` and return that table as a lazy
DataFrame; ``build_*`` functions take DataFrames and return DataFrames.
"""
