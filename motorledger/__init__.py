"""Vehicle registration and financing analytics on Spark.

The library identifies the lender that financed each registered vehicle, joins dealer, site and
working-day data, and publishes market reports, a creditor audit and a cumulative lien ledger.
"""

from motorledger.settings import Settings
from motorledger.sinks.store import Store
from motorledger.sources.inputs import Inputs

__all__ = ["Inputs", "Settings", "Store"]
