"""Batch jobs that move data through a warehouse and maintain its ledgers."""
