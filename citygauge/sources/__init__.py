"""Readers for raw tables, landed API pages and bulk exports."""
