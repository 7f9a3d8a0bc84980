"""Deposit-to-install lead time and installation backlog."""
