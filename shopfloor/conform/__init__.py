"""Conform data across source systems: canonical machine and order ids, standard units and codes, derived columns."""
