"""DataFrame-to-DataFrame operators and the jobs that run them over a stored data set."""
