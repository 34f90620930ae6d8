"""Credit-risk modelling on Apache Spark: from a lender's raw tables to scored applicants."""

__version__ = "0.1.0"
