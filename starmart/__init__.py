"""starmart: a sales warehouse on Spark.

Loads CRM and ERP extracts into bronze tables, cleans them into silver
tables, builds a star schema (customer and product dimensions, sales fact)
in gold, and answers reporting questions over it - all as DataFrame plans.
"""

__version__ = "0.1.0"
