"""Batch jobs that read source deliveries and keep the warehouse tables up to date."""
