"""Secret detection: broad regexes find candidates, and a random forest filters out false positives.

`candidates` defines the patterns and features, `forest` trains on labelled findings, `examples`
generates initial training data, and `scan` runs the detection. No Python runs on the executors.
"""
