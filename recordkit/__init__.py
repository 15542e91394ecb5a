"""recordkit: batch analytics for line-oriented, delimited records on Apache Spark.

Read line files and whole files, split and validate records, count words, average the
numbers in mixed data, semi-join one table with another's keys, write sharded and sorted
output, and pick the highest or lowest values per group — as lazy DataFrame operators
that Catalyst plans and Spark executes at scale.
"""

__version__ = "0.1.0"
