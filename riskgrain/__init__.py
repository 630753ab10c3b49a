"""riskgrain: loan-portfolio risk analytics on Spark.

Raw loan records land in a lake, are cleaned into a grade-partitioned silver
layer, aggregated into a per-segment risk summary (gold) and turned into
reporting tables, exports and portfolio answers.  Every operator is a lazy
DataFrame transformation; jobs that write take their paths as arguments.
"""

__version__ = "0.1.0"
