"""adsift: paid-campaign audits for a classifieds marketplace, on Apache Spark.

From session, lead, listing and ad-spend tables it computes exact paid-traffic
funnels by vertical, channel and campaign over rolling, monthly, daily and
trailing periods; spend and cost per lead; goal tracking and month-over-month
diagnosis; and the share of each property segment's leads that paid traffic
supplies. Results are published by row-count-gated refresh jobs.
"""

__version__ = "0.1.0"
