"""Normalisation of staging data into a star schema: products, customers, invoices and invoice lines."""
