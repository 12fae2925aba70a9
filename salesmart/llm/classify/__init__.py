"""Text classifiers over binary n-gram features scaled by naive Bayes log-count ratios.

`model` handles training and scoring, `solvers` contains the numerical solvers, and `quality` and
`toxicity` define each classifier's n-gram features.
"""
