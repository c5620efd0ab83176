"""Dashboards and reports on volume, outcomes and cost."""
