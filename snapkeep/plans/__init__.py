"""Whole jobs: the generic extract-transform-load run and the case loads."""
