"""greenledger: cloud cost and carbon analytics on Spark.

Reads a nested cloud billing export and a monthly carbon export and computes,
per account, service, project, location and month, gross and net-of-credit
cost, emissions by scope, project labels and usage per unit, plus the checks,
totals and incremental and streaming jobs built around that report.
"""

__version__ = "0.1.0"
