"""Column expressions. None of them starts a job or depends on the session's time zone."""
