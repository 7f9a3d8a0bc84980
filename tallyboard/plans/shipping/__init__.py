"""Freight cost reporting based on carrier invoices."""
