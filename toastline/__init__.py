"""toastline: retail analytics for a café chain, written as Spark DataFrame jobs.

Raw extracts (customers, orders, order items, stores, products, supplies) are
cleaned into bronze tables, enriched into order and customer marts, and rolled
up into business metrics, saved reports, data-quality checks and analyses.
Every operator is a plain function over DataFrames so that Spark plans and runs
the work; nothing is collected to the driver.
"""

__version__ = "0.1.0"
