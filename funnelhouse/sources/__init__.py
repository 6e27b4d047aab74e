"""Reading the feed and the registry tables, and storing warehouse tables."""

from funnelhouse.sources.tables import Warehouse
from funnelhouse.sources.feed import read_feed, read_table

__all__ = ["Warehouse", "read_feed", "read_table"]
