"""DataFrame -> DataFrame operators of the review-analytics jobs."""
