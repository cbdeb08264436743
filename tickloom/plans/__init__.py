"""Batch jobs that maintain stored tables: publish, build, refresh, repair and compact."""
