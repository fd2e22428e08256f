"""DataFrame-to-DataFrame operators: flatten, latest per key, SCD2, checks, reports."""
