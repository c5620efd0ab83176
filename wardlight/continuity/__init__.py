"""Continuity of care: the share of standard visits attended by the patient's assigned primary care provider (PCP)."""
