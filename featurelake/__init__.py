"""featurelake: passenger classification and digit-image scoring on Spark.

Raw landed tables go through bronze, silver and gold layers, feature
preparation, reproducible sampling, model fitting, evaluation and run
tracking; digit images go through validation, augmentation, a small
convolutional network, and batch or streaming scoring over a message topic.
"""

__version__ = "0.1.0"
