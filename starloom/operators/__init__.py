"""DataFrame operators shared by the plans: de-duplication, history, lookups and keys."""
