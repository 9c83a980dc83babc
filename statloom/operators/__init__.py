"""DataFrame-to-DataFrame operators.

``text``       word, token and letter counts and statistics.
``moments``    count/mean/population-std summaries, pooling of partial summaries, z-scores.
``sampling``   key hashing, exact and hashed key samples, first row per key.
``sets``       set unnesting and difference, dense-to-sparse matrix cells.
``inference``  per-word regression, t-tests, Bonferroni correction, extreme effects.
``recommend``  latest ratings, support filters, centred cosine, rating prediction.
``custom``     user-supplied record expanders and combinable per-key reducers.
"""
