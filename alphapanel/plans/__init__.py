"""Job plans: each module turns raw feeds or written tables into one stage's tables."""
