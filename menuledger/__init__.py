"""Menu profitability analysis for any number of restaurants, built on Apache Spark."""

from menuledger.plans.analysis import Analysis
from menuledger.settings import Settings
from menuledger.sources.errors import InputError
from menuledger.sources.tables import Locations, Tables

__all__ = ["Analysis", "InputError", "Locations", "Settings", "Tables"]
