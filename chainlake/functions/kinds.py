"""Data kinds named in resync requests, and the index tables each one cleans."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings of each data kind, compared after trimming spaces and
# ignoring case.
KIND_ALIASES: dict[str, list[str]] = {
    "full": ["full", "f"],
    "headers": ["headers", "header", "h"],
    "uncles": ["uncles", "u"],
    "transactions": ["transactions", "transaction", "trxs", "txs", "trx", "tx", "t"],
    "receipts": ["receipts", "receipt", "rcts", "rct", "r"],
    "state": ["state"],
    "storage": ["storage"],
}

INDEX_TABLES = ["headers", "uncles", "transactions", "receipts", "state", "accounts", "storage"]

# Index tables removed by cleaning each kind (dependants included).
KIND_TABLES: dict[str, list[str]] = {
    "full": INDEX_TABLES,
    "headers": INDEX_TABLES,
    "uncles": ["uncles"],
    "transactions": ["transactions", "receipts"],
    "receipts": ["receipts"],
    "state": ["state", "accounts", "storage"],
    "storage": ["storage"],
}


def data_kind(text: Column) -> Column:
    """Canonical kind of a request's kind text, or null when unknown or empty."""
    pairs = [(alias, kind) for kind, aliases in KIND_ALIASES.items() for alias in aliases]
    lookup = F.create_map(*chain.from_iterable((F.lit(a), F.lit(k)) for a, k in pairs))
    return lookup[F.lower(F.trim(text))]


def kinds_cleaning(table: str) -> list[str]:
    """Kinds whose clean removes rows of ``table``."""
    return [k for k, tables in KIND_TABLES.items() if table in tables]
