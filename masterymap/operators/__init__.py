"""DataFrame-to-DataFrame operators of the practice-analytics jobs."""
