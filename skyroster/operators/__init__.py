"""Audits, rotations, reports and analytics over the stored tables."""
