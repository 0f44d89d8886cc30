"""Pipelines composed from the operators: the lazy :class:`~menuledger.plans.analysis.Analysis` and the jobs that write output."""
