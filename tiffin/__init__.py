"""tiffin: an incremental food-delivery warehouse built on Spark DataFrames.

Landing data from three operational systems (an order system exporting
documents, a delivery service paged over HTTP and a bonus system with
relational tables and an outbox) flows through a staging layer, a detail
layer of dimensions and facts, and two marts: the daily restaurant
settlement report and the monthly courier ledger.
"""

__all__ = ["config"]
