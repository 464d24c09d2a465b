"""Shared column expressions for the domain's conventions: codes, flags, months and keys."""
