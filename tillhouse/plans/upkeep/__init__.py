"""Maintenance jobs that clean, update and export the stored purchases."""
