"""Models fitted across all venues to replace assumptions with estimates and to forecast. Fitting is deterministic."""
