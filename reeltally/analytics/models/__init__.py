"""Statistical models of revenue, theater counts and lookup success.

Predictive models are trained on data before a cutoff date and score data from that date onward,
so they can be evaluated on held-out data.
"""
