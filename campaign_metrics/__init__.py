"""Marketing analytics for an online shop, built on Spark DataFrames.

The library cleans five raw inputs (order lines, shoppers, coupon offers, daily
ad spend and tax rates) and answers the shop's marketing questions: return on
ad spend by month, location and customer segment, cost per order, coupon
redemption, coupon profit after delivery, tax and allocated ad spend, and a
remarketing audience.

Layout:

* ``sources``   - declared input schemas, readers and table publishing.
* ``functions`` - column expressions (date parsing, money, tenure segments).
* ``operators`` - DataFrame-to-DataFrame building blocks and reports.
* ``plans``     - runnable jobs: read the inputs from a folder, run a report.
* ``streaming`` - Structured Streaming versions of the incremental reports.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
