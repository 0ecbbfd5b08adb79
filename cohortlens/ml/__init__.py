"""Training, tuning and scoring for placement and salary models.

Single fits use MLlib when it supports the model (``mllib``). Otherwise, and for every hyperparameter search, the
training rows are shuffled once into cached blocks of bounded size (``blocks``). All candidates and folds share each
pass over the blocks, so tuning takes a few scans rather than hundreds per fit.
"""
