"""Warehouse layers: raw text staging, a core star schema with customer history, and a sales mart.

The mart contains only completed sales.
"""
