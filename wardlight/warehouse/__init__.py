"""Setup and incremental load jobs for the shared warehouse."""
