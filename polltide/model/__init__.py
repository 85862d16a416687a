"""The vote-share model: a Dirichlet random walk over days, observed through polls.

With K options and concentration c, day 1's shares are Dirichlet(c/K, ..., c/K), and each later day's are
Dirichlet(c * the previous day's shares). A poll of sample size n is Dirichlet(n * the mean shares of its field days).

A *run* is one race modelled up to one horizon date. A single Spark plan processes any number of runs:
``inputs`` aggregates the polls into daily evidence, ``walk`` converts that into daily Dirichlet weights, and
``posterior`` derives means, intervals, win probabilities and samples from those weights.
"""
