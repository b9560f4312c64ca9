"""User-retention analytics on Spark.

Given an account table and activity logs of an interview-practice site, the
library selects an audience, builds monthly cohorts and reports lifetimes,
rolling retention, behaviour segments and the problems people try on their
first day, along with integrity audits and hygiene jobs for the inputs.
Every analysis is a DataFrame transformation made of Spark built-ins.
"""

__version__ = "0.1.0"
