"""spendlens: card-payment and merchant-promotion analytics on Apache Spark.

The package turns daily card transactions, customer, store and promotion
tables into spending, interest, segment, activity, ranking, competition and
promotion datasets.  Every job is a function from DataFrames to a DataFrame;
``spendlens.jobs`` wires them to tables stored under a folder.
"""

from spendlens.settings import DEFAULT_SETTINGS, Settings

__all__ = ["Settings", "DEFAULT_SETTINGS"]
