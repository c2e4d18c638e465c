"""Runnable jobs.

Each job takes a Spark session and the folder holding the raw inputs
(``<table>.parquet`` for each of order_lines, shoppers, coupon_offers,
ad_spend_daily and gst_rates), reads them with their declared schemas, cleans
them, and returns the report as a lazy DataFrame. Jobs that publish tables
write below the session's shared folder (``spark.checkpoint.dir``).
"""
