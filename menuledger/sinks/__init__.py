"""Writers for export files and incrementally updated tables."""
