"""Spark jobs over a company registry.

The registry arrives as raw, multi-lot extracts (companies, establishments,
partners) plus three code lookups. This package cleans them into stored
tables, searches companies by tax id or name, assembles dossiers for one
company, a table of requests or the whole registry, audits the extracts and
downloaded archives, and computes registry-wide statistics. Every job is a
plain DataFrame plan, so Spark decides partitioning, pushdown and join
strategy.
"""

__version__ = "0.1.0"
