"""DataFrame operators: staging, marts, reconciliations, checks and reports."""
