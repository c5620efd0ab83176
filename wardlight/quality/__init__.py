"""Key and business rule audits for the star schema, and repairs to primary care assignments."""
