"""Column expressions and projections. None of them starts a job or shuffles."""
