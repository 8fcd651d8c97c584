"""holdwise: multi-currency holdings analytics on Spark.

The library turns a hand-entered trade ledger, daily asset prices, EUR
exchange rates and asset metadata into a star schema and a dense daily
valuation per asset that separates asset gains from currency gains.

Every operator is a function from DataFrames to a DataFrame; only the
modules in ``holdwise.sources`` and the jobs in ``holdwise.plans`` and
``holdwise.streaming`` touch storage.
"""

from holdwise.config import Params

__all__ = ["Params"]
