"""staffwise: workforce analytics on Apache Spark.

Loads raw HR exports (employees, departments, titles, department assignments,
managers and salaries), types and checks them, answers questions about pay,
headcount, age, tenure and attrition, profiles the data and trains attrition
classifiers, all as DataFrame, SQL and MLlib jobs.

Layout:
    sources    table specifications, raw readers and versioned writers
    functions  column expressions: date parsing, ages, tenures, codes, hashing
    operators  generic DataFrame operators: dedup, checks, profiles, quantiles
    plans      the named jobs and reports over the workforce tables
    streaming  Structured Streaming versions of the loading and report jobs
"""

__version__ = "0.1.0"
